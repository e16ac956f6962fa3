"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import materialize, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node; the root is the smallest node it reaches.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours of a node on the
    smallest of them, first the larger neighbours, then the smaller ones, until every
    component is a star. The number of rounds grows with the logarithm of its size, and all
    steps are grouped minima and joins, so a component may be of any size.
    """
    spark = links.sparkSession
    save = lambda df: materialize(df, run_dir(spark, "links"))

    def rehang(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` go from each node to its larger (or smaller) neighbours and to all others it knows."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.where("b > a" if larger else "b <= a").join(least, "a")
        own = least.where("m < a").select("a", "m")
        return moved.select("b", "m").unionAll(own).where("b != m").distinct().toDF("a", "b")

    edges, before = save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        after = rehang(both, larger=True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges = save(rehang(after, larger=False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
