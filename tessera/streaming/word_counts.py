"""Streaming word counts over files dropped into a folder.

Three ways of counting, as the jobs need them:

* per arrival window, no carry-over (tumbling event-time windows of ``arrived``);
* running counts since the stream began (aggregation state in the checkpoint);
* sliding windows of arrival time (window state in the checkpoint).

Tokens follow Java's ``String.split`` rule (see :func:`tessera.functions.text.jvm_split`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.sources.tables import utc_timestamp
from tessera.streaming.runner import read_epochs, run, table_stream, write_epoch
from tessera.workspace import run_dir

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, count long"


def tokens(lines: DataFrame, kind: str | None, separator: str) -> DataFrame:
    """(arrived, word) for every token of the lines of one kind of file, or of all lines."""
    return ((lines if kind is None else lines.where(F.col("file").startswith(f"{kind}/")))
            .select(utc_timestamp("arrived").alias("arrived"), F.explode(jvm_split("line", separator)).alias("word")))


def windowed_counts(words: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    w = F.window("arrived", size, slide) if slide else F.window("arrived", size)
    return (words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def batch_window_word_count(lines: DataFrame, out: str, checkpoint: str, size: str = "10 seconds",
                            kind: str | None = "words", separator: str = " ", trigger: dict | None = None) -> DataFrame:
    """Counts per tumbling arrival window, without carry-over between windows.

    Each micro-batch counts only its own files and writes the partial counts to its
    epoch folder; a file landing late still counts in its own window. The result sums
    the partial counts, so no aggregation state is held between batches.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(windowed_counts(tokens(batch, kind, separator), size), out, epoch)

    run(lines, handle, checkpoint, trigger=trigger)
    parts = read_epochs(lines.sparkSession, out, COUNT_SCHEMA)
    return parts.groupBy("window_start", "window_end", "word").agg(F.sum("count").cast("long").alias("count"))


def running_counts(lines: DataFrame, out: str, checkpoint: str, kind: str = "people", separator: str = ",",
                   trigger: dict | None = None) -> DataFrame:
    """Counts since the stream began; the state store in ``checkpoint`` carries them over
    stops and restarts. Every batch writes the counts it updated; the result holds the
    latest count of each word."""
    counts = tokens(lines, kind, separator).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, epoch)

    run(counts, handle, checkpoint, output_mode="update", trigger=trigger)
    parts = read_epochs(lines.sparkSession, out, "word string, count long")
    return parts.groupBy("word").agg(F.max("count").alias("count"))


def sliding_counts(lines: DataFrame, out: str, checkpoint: str, size: str = "30 seconds", slide: str = "10 seconds",
                   kind: str = "people", separator: str = ",",
                   trigger: dict | None = None) -> DataFrame:
    """Counts over sliding arrival windows, with window state in the checkpoint.

    Late files still count, so the state keeps all windows.
    """
    counts = windowed_counts(tokens(lines, kind, separator), size, slide)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, epoch)

    run(counts, handle, checkpoint, output_mode="update", trigger=trigger)
    parts = read_epochs(lines.sparkSession, out, COUNT_SCHEMA)
    return parts.groupBy("window_start", "window_end", "word").agg(F.max("count").alias("count"))


def _paths(spark: SparkSession, name: str, output_dir: str | None):
    base = output_dir or run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def file_stream_word_count(spark: SparkSession, data_dir: str, window: str = "10 seconds",
                           output_dir: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "file_stream_word_count", output_dir)
    return batch_window_word_count(table_stream(spark, data_dir, "text_lines"), out, ckpt, window, "words", " ")


def running_word_count(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "running_word_count", output_dir)
    return running_counts(table_stream(spark, data_dir, "text_lines"), out, ckpt, "people", ",")


def sliding_window_word_count(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "10 seconds",
                              output_dir: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "sliding_window_word_count", output_dir)
    return sliding_counts(table_stream(spark, data_dir, "text_lines"), out, ckpt, size, slide, "people", ",")


# What the streams converge to over the whole feed, stated as batch SQL over ``text_lines``.
# Tokens follow the Java split rule: trailing separators are ignored, an empty line is one
# empty token and a line made only of separators has none.
FILE_STREAM_WORD_COUNT_SQL = """
WITH t AS (
  SELECT epoch_us(arrived) AS us, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                          ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE file LIKE 'words/%')
SELECT make_timestamp(CAST(floor(us / 10000000) * 10000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(us / 10000000) * 10000000 + 10000000 AS BIGINT)) AS window_end,
       word, COUNT(*) AS count
FROM t GROUP BY ALL
"""

RUNNING_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END) AS word
  FROM text_lines WHERE file LIKE 'people/%')
GROUP BY word
"""

SLIDING_WINDOW_WORD_COUNT_SQL = """
WITH t AS (
  SELECT epoch_us(arrived) AS us, unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                                          ELSE string_split(rtrim(line, ','), ',') END) AS word
  FROM text_lines WHERE file LIKE 'people/%'),
w AS (SELECT CAST(floor(us / 10000000) * 10000000 AS BIGINT) - k * 10000000 AS s, word
      FROM t, (VALUES (0), (1), (2)) AS ks(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end, word, COUNT(*) AS count
FROM w GROUP BY ALL
"""


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of newline-delimited text from a TCP server, stamped with their arrival time.

    A socket source cannot be replayed, so counts from it are lost on a restart; use a
    file source where that matters.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    return raw.select(F.lit("words/socket").alias("file"), F.current_timestamp().alias("arrived"),
                      F.col("value").alias("line"))


def per_second_counts(lines: DataFrame, out: str, checkpoint: str, separator: str = " ",
                      trigger: dict | None = None) -> DataFrame:
    """Word counts per one-second arrival window, for any stream of (arrived, line)."""
    return batch_window_word_count(lines, out, checkpoint, "1 second", None, separator, trigger)


def socket_word_count(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-second word counts of a line feed. In production the feed is
    :func:`socket_lines`; here it is every line of ``text_lines`` read as a stream."""
    out, ckpt = _paths(spark, "socket_word_count", output_dir)
    return per_second_counts(table_stream(spark, data_dir, "text_lines"), out, ckpt)

SOCKET_WORD_COUNT_SQL = """
WITH t AS (
  SELECT epoch_us(arrived) AS us, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                          ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
SELECT make_timestamp(CAST(floor(us / 1000000) * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(us / 1000000) * 1000000 + 1000000 AS BIGINT)) AS window_end,
       word, COUNT(*) AS count
FROM t GROUP BY ALL
"""
