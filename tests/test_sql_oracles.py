"""Every job that SQL can state exactly, against DuckDB, on the regular and the odd tables."""

import pytest

from tessera.plans import cards, follow_graph, movies, text_files, training
from tessera.streaming import purchases, word_counts
from tests.oracle import assert_matches, duck

CASES = [
    (cards.card_ratings_load, cards.CARD_RATINGS_LOAD_SQL),
    (cards.card_merchant_profile, cards.CARD_MERCHANT_PROFILE_SQL),
    (cards.distinct_card_merchant_pairs, cards.DISTINCT_CARD_MERCHANT_PAIRS_SQL),
    (cards.merchant_index, cards.MERCHANT_INDEX_SQL),
    (cards.target_merchant_ratings, cards.TARGET_MERCHANT_RATINGS_SQL),
    (cards.target_merchant_top_cards, cards.TARGET_MERCHANT_TOP_CARDS_SQL),
    (cards.lowest_score_ranks, cards.LOWEST_SCORE_RANKS_SQL),
    (cards.merchant_join_kinds, cards.MERCHANT_JOIN_KINDS_SQL),
    (cards.similar_merchants, cards.SIMILAR_MERCHANTS_SQL),
    (cards.card_value_segments, cards.CARD_VALUE_SEGMENTS_SQL),
    (follow_graph.follow_suggestions, follow_graph.FOLLOW_SUGGESTIONS_SQL),
    (follow_graph.follow_clustering, follow_graph.FOLLOW_CLUSTERING_SQL),
    (text_files.cell_history, text_files.CELL_HISTORY_SQL),
    (purchases.shop_hourly_sales, purchases.SHOP_HOURLY_SALES_SQL),
    (text_files.word_count, text_files.WORD_COUNT_SQL),
    (text_files.inverted_index, text_files.INVERTED_INDEX_SQL),
    (text_files.sorted_amounts, text_files.SORTED_AMOUNTS_SQL),
    (text_files.median_amount, text_files.MEDIAN_AMOUNT_SQL),
    (text_files.xor_odd_value, text_files.XOR_ODD_VALUE_SQL),
    (text_files.young_people_sql, text_files.YOUNG_PEOPLE_SQL),
    (text_files.teen_people_json, text_files.TEEN_PEOPLE_JSON_SQL),
    (text_files.nested_json_cities, text_files.NESTED_JSON_CITIES_SQL),
    (text_files.distinct_day_tags, text_files.DISTINCT_DAY_TAGS_SQL),
    (text_files.grandparent_pairs, text_files.GRANDPARENT_PAIRS_SQL),
    (text_files.city_code_table, text_files.CITY_CODE_TABLE_SQL),
    (text_files.wide_column_view, text_files.WIDE_COLUMN_VIEW_SQL),
    (follow_graph.graph_vertices_completed, follow_graph.GRAPH_VERTICES_COMPLETED_SQL),
    (follow_graph.older_members, follow_graph.OLDER_MEMBERS_SQL),
    (follow_graph.shifted_member_ages, follow_graph.SHIFTED_MEMBER_AGES_SQL),
    (follow_graph.doubled_follow_weights, follow_graph.DOUBLED_FOLLOW_WEIGHTS_SQL),
    (follow_graph.heavy_follow_triplets, follow_graph.HEAVY_FOLLOW_TRIPLETS_SQL),
    (follow_graph.member_degrees, follow_graph.MEMBER_DEGREES_SQL),
    (follow_graph.max_degree_members, follow_graph.MAX_DEGREE_MEMBERS_SQL),
    (follow_graph.balanced_members, follow_graph.BALANCED_MEMBERS_SQL),
    (follow_graph.adult_subgraph, follow_graph.ADULT_SUBGRAPH_SQL),
    (follow_graph.oldest_follower, follow_graph.OLDEST_FOLLOWER_SQL),
    (follow_graph.grandparent_follows, follow_graph.GRANDPARENT_FOLLOWS_SQL),
    (training.training_feed_parse, training.TRAINING_FEED_PARSE_SQL),
    (training.feature_column_stats, training.FEATURE_COLUMN_STATS_SQL),
    (training.pearson_matrix, training.PEARSON_MATRIX_SQL),
    (training.spearman_matrix, training.SPEARMAN_MATRIX_SQL),
    (training.pair_correlation, training.PAIR_CORRELATION_SQL),
    (training.nearest_center_assignment, training.NEAREST_CENTER_ASSIGNMENT_SQL),
    (training.kmeans_cost, training.KMEANS_COST_SQL),
    (movies.valid_movie_ratings, movies.VALID_MOVIE_RATINGS_SQL),
    (movies.ratings_split_by_modulo, movies.RATINGS_SPLIT_BY_MODULO_SQL),
    (movies.movie_ratings_summary, movies.MOVIE_RATINGS_SUMMARY_SQL),
    (movies.unrated_movies, movies.UNRATED_MOVIES_SQL),
    (movies.most_rated_movies, movies.MOST_RATED_MOVIES_SQL),
    (movies.rating_sum_mean, movies.RATING_SUM_MEAN_SQL),
    (movies.mean_baseline_rmse, movies.MEAN_BASELINE_RMSE_SQL),
    (word_counts.file_stream_word_count, word_counts.FILE_STREAM_WORD_COUNT_SQL),
    (word_counts.running_word_count, word_counts.RUNNING_WORD_COUNT_SQL),
    (word_counts.sliding_window_word_count, word_counts.SLIDING_WINDOW_WORD_COUNT_SQL),
    (word_counts.socket_word_count, word_counts.SOCKET_WORD_COUNT_SQL),
    (purchases.sales_amount_per_window, purchases.SALES_AMOUNT_PER_WINDOW_SQL),
    (purchases.purchase_feed_ingest, purchases.PURCHASE_FEED_INGEST_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, which, job, sql):
    data_dir = f"{data_root}/{which}"
    assert_matches(job(spark, data_dir), duck(data_dir), sql)
