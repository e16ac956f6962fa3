"""Ordering, ranking and dense numbering.

Per-group limits are written as a ranking function followed by a filter on the rank,
which Spark plans as ``WindowGroupLimit``: each map task keeps only the first rows of
every group before the shuffle, so a group holding a large share of the rows does not
send them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], max_rank: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose competition rank (ties share the lowest rank) is at most ``max_rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= max_rank)


def ordered_index(df: DataFrame, order: Sequence[Column], name: str = "idx", start: int = 0) -> DataFrame:
    """Numbers all rows consecutively in ``order``, starting at ``start``.

    A distributed replacement for a global ``row_number()``: the rows are range
    partitioned and sorted, the partition sizes (one small row per partition) give
    each partition its offset, and every row gets offset + its position in the
    partition. The sorted table is checkpointed so that both passes see the same
    partitioning. Ties in ``order`` are numbered in an arbitrary order.
    """
    tagged = (
        # The second key lets a frequent value spread over several partitions.
        df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: small by construction, so it is broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start)))
        .drop("_pid", "_mid", "_m0", "_off")
    )


def _kth_value(v: DataFrame, k: int, ranges: int) -> float:
    """The ``k``-th smallest value (from 1) of the column ``v``."""
    while True:
        probs = [i / ranges for i in range(1, ranges)]
        row = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.percentile_approx("v", probs, 20 * ranges).alias("q")).first()
        if row["lo"] == row["hi"]:
            return row["lo"]
        ends = sorted({row["lo"], *row["q"], row["hi"]})
        at = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("v")))
        for b, n in v.groupBy(at.alias("b")).count().orderBy("b").collect():
            if k <= n:
                break
            k -= n
        v = v.where(at == b)


def exact_median(df: DataFrame, col: str, ranges: int = 100) -> tuple[int, float | None]:
    """Exact median of a numeric column (NULL and NaN ignored) without sorting it.

    Approximate quantiles cut the values into ranges, counts tell which range holds the
    middle, and that range is cut again until it is a single value. Returns (number of
    values, median or None when there are none).
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")).persist()
    try:
        n = v.count()
        if n == 0:
            return 0, None
        low = _kth_value(v, (n + 1) // 2, ranges)
        if n % 2:
            return n, low
        above = v.agg(F.count(F.when(F.col("v") <= low, 1)).alias("n"), F.min(F.when(F.col("v") > low, F.col("v"))).alias("v")).first()
        return n, (low + (low if above["n"] > n // 2 else above["v"])) / 2
    finally:
        v.unpersist()
