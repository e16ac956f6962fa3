import pytest
from pyspark.sql import functions as F

from tessera.functions.text import blank_tokens, jvm_split, parse_decimal, parse_long
from tessera.operators.ranking import ordered_index, rank_per_group, top_n_per_group


@pytest.mark.parametrize("text,sep,expected", [
    ("a,,b,,", ",", ["a", "", "b"]),
    ("", ",", [""]),
    (",,,", ",", []),
    (" a b", " ", ["", "a", "b"]),
    ("a\tb  c ", " ", ["a\tb", "", "c"]),
    ("x.y", ".", ["x", "y"]),
])
def test_jvm_split_follows_java_rule(spark, text, sep, expected):
    got = spark.createDataFrame([(text,)], "s string").select(jvm_split("s", sep)).first()[0]
    assert got == expected


def test_blank_tokens_drop_empties(spark):
    got = spark.createDataFrame([("  Ka ka,\t ka  ",)], "s string").select(blank_tokens("s")).first()[0]
    assert got == ["Ka", "ka,", "ka"]


def test_number_parsing(spark):
    rows = [(" 12.5 ",), ("1e3",), ("n/a",), ("",), ("-7",), ("NaN",), ("99999999999999999999",), ("+4",)]
    df = spark.createDataFrame(rows, "s string").select(parse_decimal("s").alias("d"), parse_long("s").alias("l"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(12.5, None), (1000.0, None), (None, None), (None, None), (-7.0, -7), (None, None),
                   (1e20, None), (4.0, None)]


def test_ordered_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    rows = ordered_index(df, [F.col("v").desc()], name="i").collect()
    assert sorted(r["i"] for r in rows) == list(range(5000))
    assert all(r["v"] == 4999 - r["i"] for r in rows)


def test_top_n_and_rank_per_group(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 1.0, "y"), ("a", 2.0, "z"), ("b", 5.0, "q")],
                               "g string, s double, k string")
    top = top_n_per_group(df, ["g"], [F.col("s").desc(), F.col("k")], 2).collect()
    assert sorted((r.g, r.k, r["rank"]) for r in top) == [("a", "x", 2), ("a", "z", 1), ("b", "q", 1)]
    ranked = rank_per_group(df, ["g"], [F.col("s")], 1).collect()
    assert sorted((r.g, r.k) for r in ranked) == [("a", "x"), ("a", "y"), ("b", "q")]


def test_exact_median_with_a_hot_value_and_against_numpy(spark):
    import numpy as np
    from tessera.operators.ranking import exact_median
    rng = np.random.default_rng(2)
    for values in (rng.normal(size=5001), rng.normal(size=4000),
                   np.concatenate([np.full(3000, 7.25), rng.normal(size=6001)]),
                   np.array([1.0, 1.0, 1.0, 2.0])):
        df = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "a double").repartition(5)
        n, med = exact_median(df, "a", ranges=8)
        assert n == len(values) and med == float(np.median(values))
    assert exact_median(spark.createDataFrame([], "a double"), "a") == (0, None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_zone_less_times_read_as_utc_in_any_session_zone(spark, zone):
    import datetime as dt

    from tessera.sources.tables import utc_timestamp
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:07.250000' AS a")
        micros = df.select(F.unix_micros(utc_timestamp("a"))).first()[0]
        start = df.select(F.unix_seconds(F.window(utc_timestamp("a"), "10 seconds").start)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = dt.datetime(2026, 3, 8, 2, 30, 7, 250000, tzinfo=dt.timezone.utc)
    assert micros == int(utc.timestamp()) * 1_000_000 + 250000
    assert start == int(utc.timestamp()) // 10 * 10
