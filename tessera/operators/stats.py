"""Column statistics, correlation matrices and chi-square tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_stats(df: DataFrame, features: str, width: int | None = None) -> DataFrame:
    """Per dimension (1-based ``dim``): n, max, min, mean, sample variance, L1 and L2 norm.

    Exploding by position and grouping by ``dim`` is combined map-side, so each task
    sends one partial row per dimension. With ``width`` given, every dimension gets a
    row even when there are no rows (n = 0, the rest NULL).
    """
    x = df.select(F.posexplode(features).alias("p", "x")).select((F.col("p") + 1).cast("int").alias("dim"), "x")
    out = x.groupBy("dim").agg(
        F.count("x").alias("n"), F.max("x").alias("max"), F.min("x").alias("min"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"), F.sum(F.abs("x")).alias("l1"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("l2"),
    )
    if width is None:
        return out
    dims = df.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("dim"))
    return dims.join(out, "dim", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def correlation_matrix(df: DataFrame, features: str, method: str = "pearson", width: int | None = None) -> DataFrame:
    """All ordered pairs (i, j), 1-based, with their correlation; NULL where undefined
    (a constant dimension, or fewer than two rows)."""
    spark = df.sparkSession
    data = df.select(array_to_vector(features).alias("v"))
    n = data.count()
    if width is None:
        width = int(df.select(F.size(features)).first()[0]) if n else 0
    m = np.asarray(Correlation.corr(data, "v", method).first()[0].toArray()) if n >= 2 else np.full((width, width), np.nan)
    if n >= 2:
        ends = data.agg(Summarizer.metrics("min", "max").summary(F.col("v")).alias("s")).first()["s"]
        constant = np.asarray(ends["min"].toArray()) == np.asarray(ends["max"].toArray())
        m[constant, :] = m[:, constant] = np.nan
    rows = [(i + 1, j + 1, None if math.isnan(m[i, j]) else float(m[i, j])) for i in range(width) for j in range(width)]
    return spark.createDataFrame(rows, "i int, j int, corr double")


def pair_correlation(df: DataFrame, x, y) -> DataFrame:
    """Pearson correlation of two aligned columns; NULL (never an error) when undefined."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("corr"),
    )


def chi2_upper_tail(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom.

    With h = statistic / 2 the tail is a sum of Poisson-like terms exp(-h) h^a / gamma(a + 1)
    for a = dof/2 - 1, dof/2 - 2, ... (plus erfc(sqrt(h)) for odd ``dof``), and its complement is
    the sum for a = dof/2, dof/2 + 1, ... Each is added up on the side where terms shrink.
    """
    if statistic is None or dof is None or dof <= 0:
        return None
    h, a, total = statistic / 2.0, dof / 2.0, 0.0
    if h <= 0:
        return 1.0
    term = lambda a: math.exp(a * math.log(h) - h - math.lgamma(a + 1))
    if h < a:
        t = term(a)
        while t > total * 1e-17:
            total, a = total + t, a + 1
            t *= h / a
        return 1.0 - total
    total = math.erfc(math.sqrt(h)) if dof % 2 else 0.0
    a -= 1
    t = term(a) if a >= 0 else 0.0
    while a >= 0 and t > total * 1e-17:
        total, t, a = total + t, t * a / h, a - 1
    return total


def with_p_value(df: DataFrame, statistic: str = "statistic", dof: str = "dof") -> DataFrame:
    """Adds ``p_value`` to a table of test results."""

    @F.pandas_udf("double")
    def p_value(x: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(a) or pd.isna(b) else chi2_upper_tail(a, int(b)) for a, b in zip(x, k, strict=True)], dtype="float64")

    return df.withColumn("p_value", p_value(F.col(statistic).cast("double"), F.col(dof).cast("long")))


def chi_square_goodness(counts: DataFrame, category: str, observed: str, expected: dict | None = None) -> DataFrame:
    """Goodness of fit of observed counts per category against expected shares.

    Shares (equal by default) are rescaled so that the expected counts sum to the
    observed total. Returns k, statistic, dof = k - 1 and the p-value.
    """
    spark: SparkSession = counts.sparkSession
    if expected:
        shares = spark.createDataFrame([(k, float(v)) for k, v in expected.items()], f"{category} string, share double")
        c = counts.join(shares, category, "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    else:
        c = counts.withColumn("share", F.lit(1.0))
    tot = c.agg(F.sum(observed).alias("total"), F.sum("share").alias("shares"), F.count(F.lit(1)).alias("k"))
    e = c.join(F.broadcast(tot), how="inner", on=F.lit(True)).withColumn(
        "e", F.col("share") / F.col("shares") * F.col("total"))
    res = e.groupBy("k").agg(F.sum((F.col(observed) - F.col("e")) ** 2 / F.col("e")).alias("statistic"))
    res = res.select(F.col("k").cast("long").alias("k"), "statistic", (F.col("k") - 1).cast("int").alias("dof"))
    return with_p_value(res)


def chi_square_independence(long_values: DataFrame, feature: str, value: str, label: str) -> DataFrame:
    """Independence test of each feature's values against the label.

    ``long_values`` holds one row per (row, feature): its value and label. With
    expected counts E = row total * column total / n, the statistic
    sum (O - E)^2 / E equals n * sum over observed cells of O^2 / (row * column) - n,
    so only observed cells are visited and no value x label grid is built.
    """
    cells = long_values.groupBy(feature, value, label).agg(F.count(F.lit(1)).alias("o"))
    by_value = cells.groupBy(feature, value).agg(F.sum("o").alias("rv"))
    # Per-feature label totals: one row per (feature, label), tiny by construction.
    by_label = cells.groupBy(feature, label).agg(F.sum("o").alias("cl"))
    totals = cells.groupBy(feature).agg(F.sum("o").alias("n"), F.count_distinct(value).alias("nv"),
                                        F.count_distinct(label).alias("nl"))
    terms = (cells.join(by_value, [feature, value]).join(F.broadcast(by_label), [feature, label])
             .groupBy(feature).agg(F.sum(F.col("o") * F.col("o") / (F.col("rv") * F.col("cl"))).alias("s")))
    res = terms.join(F.broadcast(totals), feature).select(
        feature, (F.col("n") * F.col("s") - F.col("n")).alias("statistic"),
        ((F.col("nv") - 1) * (F.col("nl") - 1)).cast("int").alias("dof"))
    return with_p_value(res)
