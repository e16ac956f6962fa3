"""Feature preparation: cleaning quoted fields, one-hot blocks and standardisation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal


def unquote(col: Column) -> Column:
    return F.trim(F.regexp_replace(col, '"', ""))


def clean_numeric_fields(fields: Column, missing: str = "?", fill: float = 0.0) -> Column:
    """Quoted text fields to doubles: quotes and surrounding blanks removed, the missing
    marker read as ``fill``."""
    return F.transform(fields, lambda x: F.when(unquote(x) == missing, F.lit(fill)).otherwise(parse_decimal(unquote(x))))


def category_levels(df: DataFrame, col: Column) -> list[str]:
    """Distinct levels of a category column in ascending order (width of the one-hot block)."""
    return [r[0] for r in df.select(col.alias("c")).distinct().orderBy("c").collect()]


def one_hot(col: Column, levels: list[str]) -> Column:
    """Full 1-of-k block over ``levels`` (no level dropped)."""
    return F.array(*[F.when(col == F.lit(v), 1.0).otherwise(0.0) for v in levels])


def standardize(df: DataFrame, features: str) -> DataFrame:
    """(x - mean) / sample standard deviation per dimension; a constant dimension gives 0."""
    row = df.select(array_to_vector(features).alias("v")).agg(
        Summarizer.metrics("mean", "variance").summary(F.col("v")).alias("s")).first()
    mean = np.asarray(row["s"]["mean"].toArray())
    std = np.sqrt(np.asarray(row["s"]["variance"].toArray()))
    mu = F.array(*[F.lit(float(m)) for m in mean])
    sd = F.array(*[F.lit(float(s)) for s in std])
    scaled = F.transform(features, lambda x, i: F.when(F.element_at(sd, i + 1) > 0,
                                                        (x - F.element_at(mu, i + 1)) / F.element_at(sd, i + 1))
                         .otherwise(F.lit(0.0)))
    return df.withColumn(features, scaled)
