"""Inputs at the edge: folder tables, constant dimensions, loads without clean rows, late copies."""

import datetime as dt
import os

import pyarrow as pa

from tessera.operators.ranking import ordered_index
from tessera.operators.stats import chi2_upper_tail, correlation_matrix
from tessera.plans import cards
from tessera.streaming import purchases, word_counts
from tests.tables import T0, text_lines, write_table


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_dir):
    text_lines(tmp_dir, {"people/a.txt": ["up,down", "up"], "people/b.txt": ["down"]})
    one_file = sorted(map(str, word_counts.running_word_count(spark, tmp_dir).collect()))
    parts = f"{tmp_dir}/parts"
    spark.read.parquet(f"{tmp_dir}/text_lines.parquet").repartition(3).write.parquet(f"{parts}/text_lines.parquet")
    assert one_file == sorted(map(str, word_counts.running_word_count(spark, parts).collect())) and one_file


def test_a_constant_dimension_has_no_correlation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([4.0, 5.0],)], "f array<double>")
    for method in ("pearson", "spearman"):
        got = {(r.i, r.j): r["corr"] for r in correlation_matrix(df, "f", method).collect()}
        assert got == {(1, 1): 1.0, (1, 2): None, (2, 1): None, (2, 2): None}


def test_card_load_without_clean_or_rejected_rows(spark, tmp_dir):
    for card, clean in (("", 0), ("12", 1)):
        folder = f"{tmp_dir}/{clean}"
        os.makedirs(folder)
        write_table(folder, "card_ratings", pa.table({"card_no": [card], "mchnt_cd": ["7"], "rating": [2.0]}))
        assert cards.card_ratings_load(spark, folder, f"{folder}/out").count() == clean
        assert cards.read_quarantine(spark, f"{folder}/out").count() == 1 - clean


def test_the_earliest_copy_of_a_purchase_wins_even_in_a_later_file(spark, tmp_dir):
    line = "T1,2026-03-02 00:00:00,S1,C1,pen,2.5"  # made up for this test
    for i, late in enumerate((9, 3)):
        folder = f"{tmp_dir}/feed/purchase_log.parquet"
        os.makedirs(folder, exist_ok=True)
        schema = pa.schema([("arrived", pa.timestamp("us")), ("line", pa.string())])
        write_table(folder, f"part-{i}", pa.table({"arrived": [T0 + dt.timedelta(seconds=late)], "line": [line]}, schema=schema))
        got = purchases.purchase_feed_ingest(spark, f"{tmp_dir}/feed", f"{tmp_dir}/out").collect()
        assert len(got) == 1
    assert got[0].arrived == T0 + dt.timedelta(seconds=3)


def test_chi_square_tail_of_many_degrees(spark):
    assert abs(chi2_upper_tail(1e8, 10**8) - 0.5) < 1e-4 and chi2_upper_tail(0.0, 3) == 1.0


def test_frequent_value_is_spread_when_numbering(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 5, id) AS v")
    assert ordered_index(df, [df.v.asc()]).selectExpr("count(distinct idx) n", "max(idx) m").first() == (30_000, 29_999)
