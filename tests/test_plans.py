"""Physical-plan properties that matter at scale."""

import re

import pytest

from tessera.plans import cards, follow_graph, movies, text_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cards.target_merchant_top_cards, cards.lowest_score_ranks, cards.merchant_join_kinds,
    text_files.word_count, text_files.inverted_index, text_files.distinct_day_tags, text_files.wide_column_view,
    follow_graph.member_degrees, follow_graph.oldest_follower, follow_graph.grandparent_follows,
    movies.movie_ratings_summary, movies.most_rated_movies,
], ids=lambda f: f.__name__)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_group_limits_run_before_the_shuffle(spark, sf001):
    for job in (cards.target_merchant_top_cards, cards.lowest_score_ranks):
        plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(text_files.xor_odd_value(spark, sf001))
    assert "StringStartsWith(file,numbers/)" in plan
    assert "ReadSchema: struct<file:string,line:string>" in plan
    plan = _plan(follow_graph.older_members(spark, sf001))
    assert "GreaterThan(age,30)" in plan


def test_graph_rounds_do_not_move_edges_when_vertices_cannot_be_broadcast(spark, sf001):
    from pyspark.sql import functions as F

    from tessera.operators.graph import _by_source

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.read.parquet(f"{sf001}/follows.parquet")
        links = _by_source(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
        ranks = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("r")).withColumnRenamed("dst", "src")
        plan = links.join(ranks, "src").groupBy("dst").agg(F.sum("r"))._jdf.queryExecution().executedPlan().toString()
        # The only exchange on src is the one that laid the links out, inside the cache.
        assert "SortMergeJoin" in plan
        assert not re.search(r"Exchange hashpartitioning\(src#\d+L?, \d+\), ENSURE_REQUIREMENTS", plan)
        links.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
