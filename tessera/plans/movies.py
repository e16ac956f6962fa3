"""Movie-rating jobs: validation, the time-modulo split, summaries, the mean baseline,
explicit factor models with a fixed-split grid search, and recommendations."""

from __future__ import annotations

import itertools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import dot_literal
from tessera.operators.recommend import fit_als, id_dictionary, rmse_of
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_dir, write_report

SPLITS = ("train", "validation", "test")
# Grid of the explicit models: ranks, regularisation values and iteration counts.
GRID_RANKS = (8, 12)
GRID_REGS = (0.1, 10.0)
GRID_ITERATIONS = (10, 20)
# Ratings in one block of movies of a model of the grid, about.
RATINGS_PER_BLOCK = 20_000_000


def _ratings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def valid_only(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & (F.col("rating") > 0) & ~F.isnan("rating"))


def valid_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings above zero; raises when none remain instead of returning nothing."""
    v = valid_only(_ratings(spark, data_dir)).select("user_id", "movie_id", "rating", "ts")
    if v.isEmpty():
        raise ValueError("no valid movie rating (rating > 0) remains")
    return v


VALID_MOVIE_RATINGS_SQL = "SELECT user_id, movie_id, rating, ts FROM movie_ratings WHERE rating > 0"


def split_column(ts: str = "ts", cuts: tuple[int, int] = (6, 8)):
    """'train' for ts mod 10 below 6, 'validation' below 8, else 'test'."""
    m = F.pmod(F.col(ts), F.lit(10))
    return F.when(m < cuts[0], "train").when(m < cuts[1], "validation").otherwise("test")


def ratings_split_by_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid_only(_ratings(spark, data_dir))
    return v.select("user_id", "movie_id", "rating", "ts", split_column().alias("split"))


RATINGS_SPLIT_BY_MODULO_SQL = """
SELECT user_id, movie_id, rating, ts,
  CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
FROM movie_ratings WHERE rating > 0
"""


def movie_ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, distinct users and movies: overall and per split, in one grouping-sets pass."""
    v = valid_only(_ratings(spark, data_dir)).select("user_id", "movie_id", split_column().alias("split"))
    view = f"valid_split_ratings_{uuid.uuid4().hex[:8]}"
    v.createOrReplaceTempView(view)
    agg = spark.sql(f"""
        SELECT COALESCE(split, 'all') AS split, COUNT(*) AS n_ratings,
               COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies
        FROM {view} GROUP BY GROUPING SETS ((split), ())""")
    labels = spark.createDataFrame([(s,) for s in ("all",) + SPLITS], "split string")
    return labels.join(agg, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_ratings", "n_users", "n_movies")])


MOVIE_RATINGS_SUMMARY_SQL = """
WITH v AS (SELECT user_id, movie_id,
  CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
  FROM movie_ratings WHERE rating > 0),
s AS (SELECT * FROM (VALUES ('all'), ('train'), ('validation'), ('test')) t(split))
SELECT s.split,
  (SELECT COUNT(*) FROM v WHERE s.split = 'all' OR v.split = s.split) AS n_ratings,
  (SELECT COUNT(DISTINCT user_id) FROM v WHERE s.split = 'all' OR v.split = s.split) AS n_users,
  (SELECT COUNT(DISTINCT movie_id) FROM v WHERE s.split = 'all' OR v.split = s.split) AS n_movies
FROM s
"""


def unrated_movies(spark: SparkSession, data_dir: str, user_id: int = 0) -> DataFrame:
    seen = _ratings(spark, data_dir).where(F.col("user_id") == user_id).select("movie_id")
    return read_table(spark, data_dir, "movies").join(seen, "movie_id", "left_anti").select("movie_id", "title")


UNRATED_MOVIES_SQL = """
SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings WHERE user_id = 0)
"""


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    per = valid_only(_ratings(spark, data_dir)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    top = per.orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(k)
    named = top.join(read_table(spark, data_dir, "movies").select("movie_id", "title"), "movie_id", "left")
    # At most k rows reach this window.
    ranked = named.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("movie_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n", "avg_rating")


MOST_RATED_MOVIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, p.movie_id) AS INTEGER) AS rank, p.movie_id, m.title, n, avg_rating
FROM (SELECT movie_id, COUNT(*) AS n, AVG(rating) AS avg_rating FROM movie_ratings WHERE rating > 0 GROUP BY movie_id) p
LEFT JOIN movies m ON m.movie_id = p.movie_id ORDER BY n DESC, p.movie_id LIMIT 10
"""


def rating_sum_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid_only(_ratings(spark, data_dir))
    return v.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.avg("rating").alias("mean"))


RATING_SUM_MEAN_SQL = "SELECT COUNT(*) AS n, SUM(rating) AS total, AVG(rating) AS mean FROM movie_ratings WHERE rating > 0"


def baseline_rmse(split_ratings: DataFrame) -> DataFrame:
    """Mean of train and validation ratings, and its RMSE on the test rows, in one pass.

    sum((r - m)^2) over the test rows is expanded to sum r^2 - 2 m sum r + n m^2, so the
    mean need not be known before the test rows are read.
    """
    r = F.col("rating")
    known = F.col("split") != "test"
    test = F.col("split") == "test"
    s = split_ratings.agg(
        F.avg(F.when(known, r)).alias("m"), F.count(F.when(test, 1)).alias("n"),
        F.sum(F.when(test, r)).alias("s1"), F.sum(F.when(test, r * r)).alias("s2"))
    mse = (F.col("s2") - 2 * F.col("m") * F.col("s1") + F.col("n") * F.col("m") * F.col("m")) / F.col("n")
    return s.select(F.col("m").alias("baseline_mean"), F.col("n").alias("test_rows"),
                    F.when(F.col("n") > 0, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("baseline_rmse"))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_rmse(ratings_split_by_modulo(spark, data_dir))


MEAN_BASELINE_RMSE_SQL = """
WITH v AS (SELECT rating, ts % 10 AS m FROM movie_ratings WHERE rating > 0),
b AS (SELECT AVG(rating) AS mu FROM v WHERE m < 8)
SELECT b.mu AS baseline_mean, (SELECT COUNT(*) FROM v WHERE m >= 8) AS test_rows,
  (SELECT SQRT(AVG((rating - b.mu) * (rating - b.mu))) FROM v WHERE m >= 8) AS baseline_rmse FROM b
"""


# ---------------------------------------------------------------- factor models

def _model_input(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with dense 32-bit numbers ``user`` and ``item``, as the factorisation needs them, and
    the tables that tell the ids behind the numbers."""
    users, items = id_dictionary(df, "user_id", "user"), id_dictionary(df, "movie_id", "item")
    numbered = df.join(users, "user_id").join(items, "movie_id")
    return numbered.select("user", "item", "rating", *[c for c in ("split",) if c in df.columns]), users, items


def movie_factor_model(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                       seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Explicit ALS factors as ``(kind, id, features)`` rows; written as two tables too."""
    out = output_dir or run_dir(spark, "movie_factor_model")
    ratings, users, items = _model_input(valid_only(_ratings(spark, data_dir)))
    model = fit_als(ratings, "user", "item", "rating", rank, iterations, reg, False, 1.0, seed)
    u = materialize(model.userFactors.join(users, F.col("id") == F.col("user")).select(F.col("user_id").alias("id"), "features"), f"{out}/users")
    i = materialize(model.itemFactors.join(items, F.col("id") == F.col("item")).select(F.col("movie_id").alias("id"), "features"), f"{out}/items")
    return u.select(F.lit("user").alias("kind"), "id", "features").unionByName(i.select(F.lit("item").alias("kind"), "id", "features"))


def _split_ratings(spark, data_dir, pin_user=None) -> DataFrame:
    v = ratings_split_by_modulo(spark, data_dir)
    if pin_user is not None:
        v = v.withColumn("split", F.when(F.col("user_id") == pin_user, "train").otherwise(F.col("split")))
    return v


def grid_search(split: DataFrame, seed: int = 42, parallelism: int = 8):
    """Fits every grid configuration on train and scores validation (rows whose user and
    movie occur in train). Returns the result rows, the chosen model, which is the
    lowest validation RMSE, first in (rank, reg, iterations) order on a tie, its test RMSE, and
    the tables of user and movie numbers that the model uses.

    The fits are independent Spark jobs, submitted from ``parallelism`` threads so that
    the cluster runs several of them at once. Every iteration sends the users' factors to each
    block of movies that needs them, so a model has no more of these than a quarter of the
    cluster can work on at once, unless its ratings need more.
    """
    data, users, items = _model_input(split)
    data = data.persist()
    try:
        cores = split.sparkSession.sparkContext.defaultParallelism
        item_blocks = max(4, -(-cores // min(4, max(1, parallelism))), -(-data.count() // RATINGS_PER_BLOCK))
        train = data.where(F.col("split") == "train")
        val = data.where(F.col("split") == "validation")
        test = data.where(F.col("split") == "test")
        grid = list(itertools.product(GRID_RANKS, GRID_REGS, GRID_ITERATIONS))

        def fit_one(cfg):
            rank, reg, iters = cfg
            model = fit_als(train, "user", "item", "rating", rank, iters, reg, False, 1.0, seed, cold_start="drop", item_blocks=item_blocks)
            return model, rmse_of(model.transform(val)).first()["rmse"]

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(fit_one, grid))
        rows, best = [], None
        for (rank, reg, iters), (model, v) in zip(grid, fitted):
            rows.append([rank, reg, iters, v])
            if v is not None and (best is None or v < best[1]):
                best = (len(rows) - 1, v, model)
        test_rmse = None
        if best is not None:
            test_rmse = rmse_of(best[2].transform(test)).first()["rmse"]
        out = [(r[0], float(r[1]), r[2], r[3], best is not None and i == best[0],
                test_rmse if best is not None and i == best[0] else None) for i, r in enumerate(rows)]
        return out, (best[2] if best else None), test_rmse, users, items
    finally:
        data.unpersist()


GRID_SCHEMA = "rank int, reg double, iterations int, validation_rmse double, chosen boolean, test_rmse double"


def als_grid_search(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows, *_ = grid_search(_split_ratings(spark, data_dir), seed)
    return spark.createDataFrame(rows, GRID_SCHEMA)


def movie_recommendations(spark: SparkSession, data_dir: str, user_id: int = 0, n: int = 10, seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Best ``n`` catalogue movies the user has not rated, from the grid-search winner.

    The user's own ratings always go to training. A report holds every model's
    validation RMSE, the winner's test RMSE (no refit) and its gain over the
    mean-rating baseline in percent.
    """
    out = output_dir or run_dir(spark, "movie_recommendations")
    split = _split_ratings(spark, data_dir, pin_user=user_id)
    rows, model, test_rmse, users, items = grid_search(split, seed)
    base = baseline_rmse(split).first()
    gain = None
    if test_rmse is not None and base["baseline_rmse"]:
        gain = (base["baseline_rmse"] - test_rmse) / base["baseline_rmse"] * 100.0
    write_report(spark, f"{out}/report", [
        {"rank": r[0], "reg": r[1], "iterations": r[2], "validation_rmse": r[3], "chosen": r[4],
         "test_rmse": r[5], "baseline_rmse": base["baseline_rmse"], "gain_percent": gain if r[4] else None}
        for r in rows])
    schema = "rank int, movie_id long, title string, prediction float"
    if model is None:
        return spark.createDataFrame([], schema)
    me = model.userFactors.join(users.where(F.col("user_id") == user_id), F.col("id") == F.col("user")).select("features").first()
    if me is None:
        return spark.createDataFrame([], schema)
    seen = _ratings(spark, data_dir).where(F.col("user_id") == user_id).select("movie_id")
    items = model.itemFactors.join(items, F.col("id") == F.col("item")).select("movie_id", "features")
    cand = (read_table(spark, data_dir, "movies").select("movie_id", "title")
            .join(seen, "movie_id", "left_anti").join(items, "movie_id"))
    scored = cand.select("movie_id", "title", dot_literal(F.col("features"), me["features"]).cast("float").alias("prediction"))
    top = scored.orderBy(F.col("prediction").desc(), F.col("movie_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("prediction").desc(), F.col("movie_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "prediction")
