"""Jobs over labelled web pages: feature vectors, standardisation, a logistic
classifier and chi-square feature screening."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot_literal, sigmoid
from tessera.operators import stats
from tessera.operators.features import category_levels, clean_numeric_fields, one_hot, standardize
from tessera.operators.learning import logistic_gradient_descent
from tessera.sources.tables import read_table
from tessera.workspace import run_dir, write_report


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def page_vectors(pages: DataFrame) -> DataFrame:
    """Cleaned numeric fields followed by the one-hot block of the unquoted category."""
    cat = F.regexp_replace(F.col("category"), '"', "")
    levels = category_levels(pages, cat)
    feats = F.concat(clean_numeric_fields(F.col("fields")), one_hot(cat, levels))
    return pages.select("page_id", feats.alias("features"), "label")


def page_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_vectors(_pages(spark, data_dir))


def standardized_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(page_vectors(_pages(spark, data_dir)), "features").select("page_id", "features")


def gd_logistic_classifier(spark: SparkSession, data_dir: str, iterations: int = 10, step: float = 1.0,
                           output_dir: str | None = None) -> DataFrame:
    """Standardised page vectors, logistic gradient descent, predictions on the training pages.

    Accuracy (share of pages whose prediction equals the label) is written as a report.
    """
    out = output_dir or run_dir(spark, "gd_logistic_classifier")
    data = standardize(page_vectors(_pages(spark, data_dir)), "features").persist()
    try:
        w, steps = logistic_gradient_descent(data, "features", "label", iterations, step, persist=False)
        pred = F.when(sigmoid(dot_literal("features", w)) > 0.5, 1.0).otherwise(0.0)
        scored = data.select("page_id", "label", pred.alias("prediction"))
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double"))).first()[0]
        write_report(spark, f"{out}/report", [{"accuracy": float(acc or 0.0), "steps": steps}])
        return scored
    finally:
        data.unpersist()


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw field (1-22) and the category (0), as text with its quotes removed (and
    nothing else changed), against the label."""
    p = _pages(spark, data_dir)

    def strip_quotes(c):
        return F.regexp_replace(c, '"', "")

    values = F.concat(F.array(strip_quotes(F.col("category"))), F.transform("fields", strip_quotes))
    long_values = p.select("label", F.posexplode(values).alias("feature", "value"))
    res = stats.chi_square_independence(long_values, "feature", "value", "label")
    return res.select(F.col("feature").cast("int").alias("feature"), "statistic", "dof", "p_value")
