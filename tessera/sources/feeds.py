"""Parsers for the line feeds: labelled training examples and purchase records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import all_present, parse_decimal, parse_decimal_array
from tessera.sources.tables import utc_timestamp

# Feature count of each training topic.
TOPIC_WIDTH = {"linear": 100, "logistic": 100, "iris": 4}


def _label_tab_features(line: Column, width: int):
    parts = F.split(line, "\t", -1)
    label = parse_decimal(parts.getItem(0))
    feats = parse_decimal_array(F.split(F.get(parts, 1), ",", -1))
    ok = (F.size(parts) == 2) & label.isNotNull() & (F.size(feats) == width) & all_present(feats)
    return label, feats, ok


def _features_then_label(line: Column, width: int):
    parts = parse_decimal_array(F.split(line, ",", -1))
    ok = (F.size(parts) == width + 1) & all_present(parts)
    return F.element_at(parts, -1), F.slice(parts, 1, width), ok


def parse_training_lines(events: DataFrame, topics: tuple[str, ...] = ("linear", "logistic", "iris"),
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Training lines to ``(arrived, topic, label, features)``; malformed lines drop out.

    ``linear`` and ``logistic`` lines read ``label<TAB>x1,...,x100``; ``iris`` lines read
    ``x1,x2,x3,x4,label``. Every piece must be a plain decimal number and the feature
    count must match the topic. Columns named in ``keep`` are passed through.
    Works on batch and streaming DataFrames alike.
    """
    line = F.col("line")
    out = None
    for topic in topics:
        width = TOPIC_WIDTH[topic]
        label, feats, ok = (_features_then_label if topic == "iris" else _label_tab_features)(line, width)
        part = (events.where((F.col("topic") == topic) & (line != ""))
                .select(utc_timestamp("arrived").alias("arrived"), "topic",
                        label.alias("label"), feats.alias("features"), *keep, ok.alias("_ok"))
                .where("_ok").drop("_ok"))
        out = part if out is None else out.unionByName(part)
    return out


def training_topic(events: DataFrame, topic: str) -> DataFrame:
    return parse_training_lines(events, (topic,))
