"""Access to the project's Parquet tables.

Tables are read lazily with Spark's native Parquet reader, so column pruning and
filter push-down reach the scan; callers select and filter as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def utc_timestamp(col: Column | str) -> Column:
    """A zone-less timestamp (stored as UTC wall-clock time) as a Spark TIMESTAMP.

    The instant is rebuilt from the wall-clock fields with an explicit UTC zone, so it
    does not depend on the session time zone and has no daylight-saving ambiguity.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def text_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Lines of the text files of one kind (``words``, ``amounts``, ...).

    ``text_lines`` holds one row per line of each file, with its 1-based ``line_no``;
    the prefix filter on ``file`` is pushed down to the Parquet scan.
    """
    return read_table(spark, data_dir, "text_lines").where(F.col("file").startswith(f"{kind}/"))
