"""Jobs over the labelled training feed: parsing, statistics, k-means, least squares,
PCA and SVD.

The feed carries three layouts (``linear`` and ``logistic``: ``y<TAB>x1,...,x100``;
``iris``: ``x1,x2,x3,x4,label``). Heavy numeric work is a single distributed pass
that produces d x d statistics; only those model-sized values reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot_literal
from tessera.operators import linalg, stats
from tessera.operators.learning import fit_kmeans, nearest_center
from tessera.sources.feeds import parse_training_lines, training_topic
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_dir, write_report

# Centres used when none are given: three typical points of the four iris measurements
# (sepal length, sepal width, petal length, petal width).
DEFAULT_IRIS_CENTERS = [[5.0, 3.4, 1.5, 0.2], [5.9, 2.8, 4.3, 1.3], [6.6, 3.0, 5.6, 2.0]]


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "training_events")


def iris_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_topic(_events(spark, data_dir), "iris")


def linear_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_topic(_events(spark, data_dir), "linear")


def training_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_training_lines(_events(spark, data_dir))


# ---------------------------------------------------------------- statistics

def feature_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stats.column_stats(iris_points(spark, data_dir), "features", width=4)
    return s.select("dim", "n", "max", "min", "mean", "variance", "l1", "l2")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(iris_points(spark, data_dir), "features", "pearson", width=4)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(iris_points(spark, data_dir), "features", "spearman", width=4)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = iris_points(spark, data_dir).select(F.col("features")[0].alias("x"), F.col("features")[1].alias("y"))
    return stats.pair_correlation(p, "x", "y")


def chi_square_fit(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    """Topic counts of the feed against expected shares (equal by default)."""
    counts = _events(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("o"))
    return stats.chi_square_goodness(counts, "topic", "o", expected).select("k", "statistic", "dof", "p_value")


# ---------------------------------------------------------------- k-means

def _assign(points: DataFrame, centers) -> DataFrame:
    cluster, d2 = nearest_center("features", centers)
    return points.withColumn("cluster", cluster).withColumn("distance2", d2)


def nearest_center_assignment(spark: SparkSession, data_dir: str, centers: Sequence[Sequence[float]] | None = None) -> DataFrame:
    return _assign(iris_points(spark, data_dir), centers or DEFAULT_IRIS_CENTERS).select(
        "arrived", "features", "cluster", "distance2")


def kmeans_cost(spark: SparkSession, data_dir: str, centers: Sequence[Sequence[float]] | None = None) -> DataFrame:
    a = _assign(iris_points(spark, data_dir), centers or DEFAULT_IRIS_CENTERS)
    return a.agg(F.count(F.lit(1)).alias("n_points"), F.sum("distance2").alias("cost"))


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 20, seed: int = 1,
                    output_dir: str | None = None) -> DataFrame:
    """Fits k-means, then writes every point with its cluster and reports the total cost."""
    out = output_dir or run_dir(spark, "kmeans_clusters")
    points = iris_points(spark, data_dir)
    centers = fit_kmeans(points, "features", k, max_iter, seed)
    assigned = materialize(_assign(points, centers.tolist()).select("arrived", "features", "cluster", "distance2"),
                           f"{out}/assigned")
    assigned.select(F.concat_ws(",", F.array_join("features", " "), F.col("cluster").cast("string")).alias("value")) \
        .write.text(f"{out}/points")
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance2").alias("cost"))
    table = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                  "cluster int, center array<double>")
    result = table.join(per, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0).cast("long")).alias("size"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))
    total = assigned.agg(F.sum("distance2")).first()[0]
    write_report(spark, f"{out}/report", [{"total_cost": float(total or 0.0), "k": k}])
    return result


# ---------------------------------------------------------------- least squares, PCA, SVD

def gd_linear_regression(spark: SparkSession, data_dir: str, iterations: int = 100, step: float = 1.0,
                         output_dir: str | None = None) -> DataFrame:
    """Least squares by full-batch gradient descent without intercept.

    One distributed pass collects X^T X and X^T y; the (at most ``iterations``) steps
    then run on the d x d statistics. Training MSE, RMSE and the number of steps are
    written as a report.
    """
    out = output_dir or run_dir(spark, "gd_linear_regression")
    g = linalg.gram_statistics(linear_points(spark, data_dir), "features", "label", width=100)
    w, steps = linalg.gradient_descent_least_squares(g, iterations, step)
    mse = linalg.mean_squared_error(g, w)
    write_report(spark, f"{out}/report", [{"mse": mse, "rmse": float(np.sqrt(max(mse, 0.0))), "steps": steps,
                                           "rows": g.n}])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)], "feature int, weight double")


def _components(spark, data_dir, k):
    g = linalg.gram_statistics(linear_points(spark, data_dir), "features", width=100)
    return linalg.principal_components(g, k)


def principal_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    vecs, share = _components(spark, data_dir, k)
    rows = [(i + 1, [float(x) for x in vecs[:, i]], float(share[i])) for i in range(vecs.shape[1])]
    return spark.createDataFrame(rows, "component int, vector array<double>, explained_variance double")


def pca_projection(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Raw (uncentred) feature vectors projected on the top ``k`` components."""
    vecs, _ = _components(spark, data_dir, k)
    proj = F.array(*[dot_literal("features", vecs[:, i]) for i in range(vecs.shape[1])])
    return linear_points(spark, data_dir).select("arrived", proj.alias("projected"))


def truncated_svd(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Largest ``k`` singular values and right singular vectors of the uncentred matrix.

    U = A V / sigma is written with one row per input row, keyed by its arrival time
    and line (identical repeated rows have identical U rows).
    """
    out = output_dir or run_dir(spark, "truncated_svd")
    events = _events(spark, data_dir)
    points = training_topic(events, "linear")
    g = linalg.gram_statistics(points, "features", width=100)
    sigma, v = linalg.right_singular(g, k)
    u = F.array(*[dot_literal("features", v[:, i] / sigma[i]) for i in range(len(sigma))])
    keyed = parse_training_lines(events, ("linear",), keep=("line",))
    keyed.select("arrived", "line", u.alias("u")).write.parquet(f"{out}/u")
    rows = [(i + 1, float(sigma[i]), [float(x) for x in v[:, i]]) for i in range(len(sigma))]
    return spark.createDataFrame(rows, "index int, sigma double, v array<double>")


# ---------------------------------------------------------------- SQL statements of the exact results

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_ALL_NUMBERS = f"list_bool_and(list_transform(f, lambda v: regexp_full_match(trim(v), {_NUMBER})))"

# Valid iris rows of the feed: four features then the label, every field a plain number.
_IRIS_CTE = f"""
iris AS (
  SELECT row_number() OVER () AS id, arrived, list_transform(f[1:4], lambda v: CAST(trim(v) AS DOUBLE)) AS x
  FROM (SELECT arrived, string_split(line, ',') AS f FROM training_events WHERE topic = 'iris' AND line <> '')
  WHERE len(f) = 5 AND {_ALL_NUMBERS})
"""

FEATURE_COLUMN_STATS_SQL = f"""
WITH {_IRIS_CTE},
e AS (SELECT d.i AS dim, x[d.i] AS v FROM iris, range(1, 5) AS d(i))
SELECT CAST(dim AS INTEGER) AS dim, COUNT(v) AS n, MAX(v) AS max, MIN(v) AS min, AVG(v) AS mean,
       VAR_SAMP(v) AS variance, SUM(ABS(v)) AS l1, SQRT(SUM(v * v)) AS l2
FROM e GROUP BY dim
"""

PEARSON_MATRIX_SQL = f"""
WITH {_IRIS_CTE}
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j,
       CASE WHEN stddev_samp(x[a.i]) = 0 OR stddev_samp(x[b.j]) = 0 THEN NULL ELSE corr(x[a.i], x[b.j]) END AS corr
FROM iris, range(1, 5) AS a(i), range(1, 5) AS b(j) GROUP BY a.i, b.j
"""

SPEARMAN_MATRIX_SQL = f"""
WITH {_IRIS_CTE},
e AS (SELECT id, d.i AS dim, x[d.i] AS v FROM iris, range(1, 5) AS d(i)),
r AS (SELECT id, dim, rank() OVER (PARTITION BY dim ORDER BY v) + (COUNT(*) OVER (PARTITION BY dim, v) - 1) / 2.0 AS rk
      FROM e)
SELECT CAST(a.dim AS INTEGER) AS i, CAST(b.dim AS INTEGER) AS j,
       CASE WHEN stddev_samp(a.rk) = 0 OR stddev_samp(b.rk) = 0 THEN NULL ELSE corr(a.rk, b.rk) END AS corr
FROM r a JOIN r b ON a.id = b.id GROUP BY a.dim, b.dim
"""

PAIR_CORRELATION_SQL = f"""
WITH {_IRIS_CTE}
SELECT COUNT(*) AS n, CASE WHEN stddev_samp(x[1]) = 0 OR stddev_samp(x[2]) = 0 THEN NULL
                           ELSE covar_samp(x[1], x[2]) / (stddev_samp(x[1]) * stddev_samp(x[2])) END AS corr
FROM iris
"""


def _distance_sql(center) -> str:
    return " + ".join(f"(x[{i + 1}] - ({float(c)!r})) * (x[{i + 1}] - ({float(c)!r}))" for i, c in enumerate(center))


_D = [f"({_distance_sql(c)})" for c in DEFAULT_IRIS_CENTERS]

NEAREST_CENTER_ASSIGNMENT_SQL = f"""
WITH {_IRIS_CTE}, d AS (SELECT arrived, x, {_D[0]} AS d0, {_D[1]} AS d1, {_D[2]} AS d2 FROM iris)
SELECT arrived, x AS features,
       CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster, least(d0, d1, d2) AS distance2
FROM d
"""

KMEANS_COST_SQL = f"""
WITH {_IRIS_CTE}
SELECT COUNT(*) AS n_points, SUM(least({_D[0]}, {_D[1]}, {_D[2]})) AS cost FROM iris
"""

TRAINING_FEED_PARSE_SQL = f"""
WITH tab AS (
  SELECT arrived, topic, string_split(line, chr(9)) AS parts FROM training_events
  WHERE topic IN ('linear', 'logistic') AND line <> ''),
lab AS (SELECT arrived, topic, parts[1] AS y, string_split(parts[2], ',') AS f FROM tab WHERE len(parts) = 2),
iris AS (SELECT arrived, string_split(line, ',') AS f FROM training_events WHERE topic = 'iris' AND line <> '')
SELECT arrived, topic, CAST(trim(y) AS DOUBLE) AS label, list_transform(f, lambda v: CAST(trim(v) AS DOUBLE)) AS features
FROM lab WHERE regexp_full_match(trim(y), {_NUMBER}) AND len(f) = 100 AND {_ALL_NUMBERS}
UNION ALL
SELECT arrived, 'iris', CAST(trim(f[5]) AS DOUBLE), list_transform(f[1:4], lambda v: CAST(trim(v) AS DOUBLE))
FROM iris WHERE len(f) = 5 AND {_ALL_NUMBERS}
"""
