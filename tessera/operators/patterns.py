"""Frequent itemsets and association rules (parallel FP-growth from ``pyspark.ml.fpm``)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _model(baskets: DataFrame, items: str, min_support: float, min_confidence: float = 0.8):
    data = baskets.select(F.array_distinct(F.filter(F.col(items), lambda x: x.isNotNull())).alias("items"))
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(data)


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """Itemsets contained in at least ceil(min_support * baskets) baskets, items sorted."""
    sets = _model(baskets, items, min_support).freqItemsets
    return sets.select(F.sort_array("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("freq"))


def association_rules(baskets: DataFrame, items: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules X => y with one consequent and confidence freq(X u y) / freq(X) >= min_confidence."""
    rules = _model(baskets, items, min_support, min_confidence).associationRules
    return rules.select(F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                        "confidence", "lift", "support")
