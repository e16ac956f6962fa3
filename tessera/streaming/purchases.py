"""Purchase feed: per-window sales totals and replay-safe ingestion of typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split, parse_decimal
from tessera.sources.tables import utc_timestamp
from tessera.streaming.runner import read_epochs, run, table_stream, write_epoch
from tessera.workspace import run_dir

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
RECORD_SCHEMA = ("txn_id string, event_time timestamp, shop string, card_no string, item string, amount double, "
                 "arrived timestamp, line string")


def fields_of(lines: DataFrame) -> DataFrame:
    return lines.select(utc_timestamp("arrived").alias("arrived"), "line", jvm_split("line", ",").alias("f"))


def window_sales(batch: DataFrame, size: str) -> DataFrame:
    f = fields_of(batch).where(F.size("f") == 6).select("arrived", parse_decimal(F.get(F.col("f"), 5)).alias("amount"))
    f = f.where(F.col("amount").isNotNull())
    return (f.groupBy(F.window("arrived", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("total_amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_lines", "total_amount"))


def sales_per_window(lines: DataFrame, out: str, checkpoint: str, size: str = "5 seconds",
                     trigger: dict | None = None) -> DataFrame:
    """Line count and amount total of well-formed six-field lines per arrival window."""
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(window_sales(batch, size), out, epoch)

    run(lines, handle, checkpoint, trigger=trigger)
    parts = read_epochs(lines.sparkSession, out, "window_start timestamp, window_end timestamp, n_lines long, total_amount double")
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("total_amount").alias("total_amount"))


def parse_purchases(lines: DataFrame) -> DataFrame:
    """Typed records plus ``problem`` (NULL for a valid line)."""
    f = fields_of(lines)
    time_text = F.get(F.col("f"), 1)
    amount = parse_decimal(F.get(F.col("f"), 5))
    problem = (F.when(F.size("f") != 6, "field_count")
               .when(F.get(F.col("f"), 0) == "", "empty_txn_id")
               .when(~time_text.rlike(TIME_PATTERN), "bad_event_time")
               .when(amount.isNull(), "bad_amount"))
    event_time = F.try_to_timestamp(F.concat(time_text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return f.select(
        F.get(F.col("f"), 0).alias("txn_id"), event_time.alias("event_time"), F.get(F.col("f"), 2).alias("shop"),
        F.get(F.col("f"), 3).alias("card_no"), F.get(F.col("f"), 4).alias("item"), amount.alias("amount"),
        "arrived", "line", F.when(event_time.isNull() & problem.isNull(), "bad_event_time").otherwise(problem).alias("problem"))


def ingest_purchases(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> DataFrame:
    """Appends valid, first-seen purchase lines to ``table`` and malformed lines to ``quarantine``.

    A line sent again with identical text counts once, with its earliest arrival. A batch
    leaves out lines of which a copy that arrived no later is stored already; should an
    earlier copy come in a later file, both are stored and the earlier one is returned.
    Outputs are written per batch id, so a replayed batch rewrites exactly what it wrote before.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_purchases(batch).persist()
        try:
            write_epoch(parsed.where(F.col("problem").isNotNull()).select("arrived", "line", "problem"), quarantine, epoch)
            good = parsed.where(F.col("problem").isNull()).drop("problem")
            first = good.withColumn("_r", F.row_number().over(Window.partitionBy("line").orderBy("arrived"))) \
                .where(F.col("_r") == 1).drop("_r")
            earlier = read_epochs(spark, table, RECORD_SCHEMA).where(F.col("epoch") < epoch)
            stored = earlier.select("line", F.col("arrived").alias("stored_at"))
            new = first.alias("n").join(stored.alias("s"), (F.col("n.line") == F.col("s.line")) & (F.col("s.stored_at") <= F.col("n.arrived")), "left_anti")
            write_epoch(new.select(*[c.split()[0] for c in RECORD_SCHEMA.split(",")]), table, epoch)
        finally:
            parsed.unpersist()

    run(lines, handle, checkpoint, trigger=trigger)
    kept = read_epochs(spark, table, RECORD_SCHEMA)
    record = F.struct("arrived", *(c for c in kept.columns if c not in ("arrived", "epoch", "line")))
    names = [c for c in kept.columns if c not in ("epoch", "line")]
    return kept.groupBy("line").agg(F.min(record).alias("r")).select(*(f"r.{c}" for c in names))


def sales_amount_per_window(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                            output_dir: str | None = None) -> DataFrame:
    base = output_dir or run_dir(spark, "sales_amount_per_window")
    return sales_per_window(table_stream(spark, data_dir, "purchase_log"), f"{base}/out", f"{base}/checkpoint", size)


def purchase_feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    base = output_dir or run_dir(spark, "purchase_feed_ingest")
    return ingest_purchases(table_stream(spark, data_dir, "purchase_log"), f"{base}/table", f"{base}/quarantine",
                            f"{base}/checkpoint")


def hourly_sales(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Purchases and amounts of each shop by hour of purchase, each distinct line counted once.

    The lines seen so far lie in the state of the stream, by key, so a micro-batch costs as much as
    its own lines, however long the stream has run. They are kept without limit, as a line may be sent
    again at any time; with much history the RocksDB state store keeps them out of memory
    (``spark.sql.streaming.stateStore.providerClass``). Late lines count in their own hour.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = parse_purchases(batch).where(F.col("problem").isNull() & F.col("event_time").isNotNull())
        # Hours start alike in every time zone when counted from the epoch.
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
        write_epoch(valid.groupBy("shop", hour.alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("total_amount")), out, epoch)

    run(lines.dropDuplicates(["line"]), handle, checkpoint, trigger=trigger)
    return (read_epochs(spark, out, "shop string, hour_start timestamp, n_purchases long, total_amount double")
            .groupBy("shop", "hour_start").agg(F.sum("n_purchases").alias("n_purchases"), F.sum("total_amount").alias("total_amount")))


def shop_hourly_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    base = output_dir or run_dir(spark, "shop_hourly_sales")
    return hourly_sales(table_stream(spark, data_dir, "purchase_log"), f"{base}/out", f"{base}/checkpoint")


# What the streams converge to over the whole feed, as batch SQL over ``purchase_log``.
SALES_AMOUNT_PER_WINDOW_SQL = """
WITH p AS (
  SELECT epoch_us(arrived) AS us, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM purchase_log),
v AS (SELECT us, CAST(trim(f[6]) AS DOUBLE) AS amount FROM p
      WHERE len(f) = 6 AND regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT make_timestamp(CAST(floor(us / 5000000) * 5000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(us / 5000000) * 5000000 + 5000000 AS BIGINT)) AS window_end,
       COUNT(*) AS n_lines, SUM(amount) AS total_amount
FROM v GROUP BY ALL
"""

PURCHASE_FEED_INGEST_SQL = """
WITH p AS (
  SELECT arrived, line, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM purchase_log),
v AS (SELECT * FROM p
      WHERE len(f) = 6 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      QUALIFY row_number() OVER (PARTITION BY line ORDER BY arrived) = 1)
SELECT f[1] AS txn_id, strptime(f[2], '%Y-%m-%d %H:%M:%S') AS event_time, f[3] AS shop, f[4] AS card_no,
       f[5] AS item, CAST(trim(f[6]) AS DOUBLE) AS amount, arrived
FROM v
"""

SHOP_HOURLY_SALES_SQL = """
WITH p AS (
  SELECT DISTINCT line, string_split(rtrim(line, ','), ',') AS f FROM purchase_log),
v AS (SELECT f[3] AS shop, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS event_time, CAST(trim(f[6]) AS DOUBLE) AS amount FROM p
      WHERE len(f) = 6 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT shop, date_trunc('hour', event_time) AS hour_start, COUNT(*) AS n_purchases, SUM(amount) AS total_amount
FROM v WHERE event_time IS NOT NULL GROUP BY ALL
"""
