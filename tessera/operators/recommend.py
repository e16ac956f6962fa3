"""Matrix-factorisation recommenders on top of ``pyspark.ml.recommendation.ALS``.

ALS needs 32-bit integer ids, so string codes are mapped through a dictionary table
built with a distributed sort (never a driver-side label list).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_index, top_n_per_group

# Largest number of items scored in one pass when their factors are inlined into a projection.
MAX_ITEMS_PER_PASS = 1024


def id_dictionary(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Distinct non-null values of ``col`` numbered 0.. in ascending order, as ``id_col`` (int)."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    d = ordered_index(values, [F.col(col).asc()], name=id_col)
    return d.select(col, F.col(id_col).cast("int").alias(id_col))


def fit_als(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 10, max_iter: int = 5,
            reg: float = 0.01, implicit: bool = False, alpha: float = 1.0, seed: int = 42,
            cold_start: str = "nan", blocks: int | None = None, item_blocks: int | None = None) -> ALSModel:
    """Explicit or implicit-feedback (confidence 1 + alpha * r) ALS on integer ids.

    The user and item factors are split into ``blocks`` blocks each, by default as many
    as the session's default parallelism (at least 10), so that the factorisation uses
    the whole cluster rather than a fixed handful of tasks. ``item_blocks`` sets another number
    for the items; the random start of a fit depends on the blocks of the users alone.
    """
    n = blocks or max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha, seed=seed,
              userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy=cold_start,
              numUserBlocks=n, numItemBlocks=item_blocks or n)
    return als.fit(ratings)


def rmse_of(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """RMSE over rows with a prediction, plus the counts of scored and unscored rows."""
    p = F.col(prediction)
    ok = p.isNotNull() & ~F.isnan(p)
    err = F.col(label) - p
    return scored.agg(
        F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
        F.count(F.when(ok, 1)).alias("scored"),
        F.count(F.when(~ok | p.isNull(), 1)).alias("unscored"),
    )


def top_users_per_item(user_factors: DataFrame, item_factors: Sequence[tuple[object, Sequence[float]]],
                       user_key: str, n: int, item_col: str = "item") -> DataFrame:
    """For each given item, the ``n`` users with the highest predicted score.

    Every task multiplies its block of user factors by the items' factor matrix (a
    bounded list, at most ``MAX_ITEMS_PER_PASS`` items per pass) with NumPy and keeps,
    per item, its ``n`` best users plus any ties at the cut. Spark's per-item top-n
    then merges the task winners, so only about tasks x items x n rows are shuffled.
    Ties order by ``user_key`` ascending; scores are float predictions as ALS gives them.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    items = list(item_factors)
    key_type = user_factors.schema[user_key].dataType
    item_type = T.LongType() if items and not isinstance(items[0][0], str) else T.StringType()
    schema = T.StructType([T.StructField(item_col, item_type), T.StructField(user_key, key_type),
                           T.StructField("prediction", T.FloatType())])
    if not items:
        return user_factors.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0).cast("int"))
    out = None
    for start in range(0, len(items), MAX_ITEMS_PER_PASS):
        chunk = items[start:start + MAX_ITEMS_PER_PASS]
        codes = [c for c, _ in chunk]
        matrix = np.array([np.asarray(v, dtype=np.float64) for _, v in chunk]).T

        def best(batches, codes=codes, matrix=matrix):
            # Running candidates per item: the best n seen so far plus ties at the cut.
            # Each Arrow batch is scored on its own, so memory stays at one batch of
            # scores plus n candidates per item.
            keep_keys = [None] * len(codes)
            keep_scores = [None] * len(codes)
            for b in batches:
                if len(b) == 0:
                    continue
                key = b[user_key].to_numpy()
                scores = (np.vstack(b["features"].to_numpy()).astype(np.float64) @ matrix).astype(np.float32)
                for j in range(len(codes)):
                    k = key if keep_keys[j] is None else np.concatenate([keep_keys[j], key])
                    sc = scores[:, j] if keep_scores[j] is None else np.concatenate([keep_scores[j], scores[:, j]])
                    if len(sc) > n:
                        cut = np.partition(sc, len(sc) - n)[len(sc) - n]
                        pick = sc >= cut
                        k, sc = k[pick], sc[pick]
                    keep_keys[j], keep_scores[j] = k, sc
            for j, code in enumerate(codes):
                if keep_keys[j] is not None:
                    yield pd.DataFrame({item_col: [code] * len(keep_keys[j]), user_key: keep_keys[j],
                                        "prediction": keep_scores[j]})

        partial = user_factors.select(user_key, "features").mapInPandas(best, schema)
        part = top_n_per_group(partial, [item_col], [F.col("prediction").desc(), F.col(user_key).asc()], n)
        out = part if out is None else out.unionByName(part)
    return out
