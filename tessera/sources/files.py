"""Readers and writers for delimited text exports.

Plain JSON-lines and text files need no helper (``spark.read.json`` and
``spark.read.text`` with an explicit schema). These cover what the built-in readers
cannot: CSV files whose columns are found by name, multi-character separators such as ``::``, positional
records that carry extra fields, whitespace-separated vectors, and headerless
output with chosen columns.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import jvm_split, parse_decimal_array


def read_delimited(spark: SparkSession, path: str, separator: str, columns: Sequence[tuple[str, str]],
                   strict: bool = False) -> DataFrame:
    """Headerless records split on a literal ``separator`` (any length), fields by position.

    ``columns`` lists ``(name, spark type)`` for the leading fields; further fields are
    ignored. Fields are cast with ``try_cast``, so text that does not fit becomes NULL;
    with ``strict`` a record whose fields do not all convert is dropped instead.
    """
    parts = jvm_split(F.col("value"), separator)
    cols = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(columns)]
    out = spark.read.text(path).select(*cols)
    if strict:
        out = out.where(F.greatest(*[F.col(n).isNull().cast("int") for n, _ in columns]) == 0)
    return out


def read_csv_by_name(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Quoted CSV files with a header line each, as the columns that ``schema`` names.

    The order of columns may differ between the files, and further columns are ignored. Text
    keeps its white space, line breaks, commas, backslashes and (doubled) quotes. An empty field is null, a
    quoted empty one is empty text. Where lines end in ``\\r\\n``, line breaks within text come back as ``\\n``. A file that lacks a column, or a value that doesn't fit its type, is an error.
    """
    wanted = spark.createDataFrame([], schema).schema
    if not spark.read.format("binaryFile").load(path).select("path").head(1):
        return spark.createDataFrame([], wanted)
    first = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("at"))
             .where("block = 0").groupBy("path").agg(F.min_by("value", "at").alias("header")))
    # One short row for each file; files with the same header are read together.
    layouts: dict[str, list[str]] = {}
    for r in first.collect():
        layouts.setdefault(r["header"], []).append(r["path"])
    # No field is this text, so only fields without quotes and content are null.
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST"}
    parts = []
    for header, paths in layouts.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        raw = spark.read.options(**options).schema(T.StructType([T.StructField(name, T.StringType()) for name in names])).csv(paths)
        parts.append(raw.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in wanted)))
    return reduce(DataFrame.unionAll, parts)


def read_vectors(spark: SparkSession, path: str, column: str = "features") -> DataFrame:
    """Lines of whitespace-separated numbers as ``array<double>``; blank lines are skipped."""
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    arr = parse_decimal_array(F.split(F.trim(F.col("value")), r"\s+"))
    return lines.select(arr.alias(column))


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], separator: str = ",") -> None:
    """Writes the chosen columns as headerless lines; fails if ``path`` exists."""
    line = F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
