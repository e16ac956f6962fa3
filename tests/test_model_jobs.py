"""Card, page and movie model jobs: laws, fixtures and brute force."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import patterns
from tessera.operators.recommend import top_users_per_item
from tessera.plans import card_models, cards, movies, pages
from tests.tables import write_table

# Invented shopping: bread goes with butter, tea with milk.
BASKETS = ["bread butter jam", "bread butter", "tea milk", "tea milk bread", "bread butter tea milk", "jam", "soap", "tea milk soap"]


def test_frequent_itemsets_and_rules(spark):
    df = spark.createDataFrame([(b.split(),) for b in BASKETS], "items array<string>")
    sets = {tuple(r["items"]): r.freq for r in patterns.frequent_itemsets(df, "items", 0.25).collect()}
    held = lambda combo: sum(set(combo) <= set(b.split()) for b in BASKETS)
    universe = sorted({i for b in BASKETS for i in b.split()})
    every = [c for size in range(1, 5) for c in itertools.combinations(universe, size) if held(c) >= 2]
    assert sets == {c: held(c) for c in every}
    sure = sum(held(c) >= 0.8 * held(set(c) - {i}) for c in every if len(c) > 1 for i in c)
    assert len(patterns.association_rules(df, "items", 0.25, 0.8).collect()) == sure > 3


def test_card_load_splits_every_row(spark, odd, tmp_dir):
    clean = cards.card_ratings_load(spark, odd, output_dir=f"{tmp_dir}/out")
    bad = cards.read_quarantine(spark, f"{tmp_dir}/out")
    total = spark.read.parquet(f"{odd}/card_ratings.parquet").count()
    assert clean.count() + bad.count() == total
    assert clean.where(F.col("card_no").rlike("^\\s|\\s$") | (F.col("rating") <= 0)).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"null_code", "bad_card", "bad_rating"}


def test_random_split_is_reproducible(spark, sf001):
    a = cards.random_holdout_split(spark, sf001, seed=7)
    b = cards.random_holdout_split(spark, sf001, seed=7).repartition(3)
    key = ["card_no", "mchnt_cd", "rating", "split"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    share = a.where(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) < 0.01
    assert a.groupBy("card_no", "mchnt_cd", "rating").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_top_users_per_item_against_brute_force(spark):
    rng = np.random.default_rng(1)
    users = [(f"c{i:03d}", rng.normal(size=3).astype(np.float32).tolist()) for i in range(60)]
    users += [("c900", users[0][1]), ("c901", users[0][1])]
    items = [("m1", [0.5, -1.0, 2.0]), ("m2", [1.0, 1.0, 1.0])]
    uf = spark.createDataFrame(users, "card_no string, features array<float>")
    got = top_users_per_item(uf, items, "card_no", 7, item_col="mchnt_cd").collect()
    for code, vec in items:
        scores = sorted(((np.float32(sum(float(a) * b for a, b in zip(f, vec))), c) for c, f in users),
                        key=lambda t: (-t[0], t[1]))[:7]
        mine = sorted([r for r in got if r.mchnt_cd == code], key=lambda r: r["rank"])
        assert [r.card_no for r in mine] == [c for _, c in scores]


def test_audience_and_feedback_laws(spark, odd, tmp_dir):
    aud = card_models.merchant_audience(spark, odd, output_dir=f"{tmp_dir}/out")
    r = spark.read.parquet(f"{odd}/card_ratings.parquet")
    valid = cards.valid_ratings(r)
    n_cards = valid.select("card_no").distinct().count()
    targets = {t.mchnt_cd for t in spark.read.parquet(f"{odd}/target_merchants.parquet").collect()}
    known = {m.mchnt_cd for m in valid.select("mchnt_cd").distinct().collect()}
    per = {row.mchnt_cd: row.n for row in aud.groupBy("mchnt_cd").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {t: min(99, n_cards) for t in targets & known}
    lines = spark.read.text(f"{tmp_dir}/out/lines").count()
    assert lines == aud.count()
    fb = {row.model: row for row in card_models.feedback_model_rmse(spark, odd).collect()}
    assert fb["explicit"].scored + fb["explicit"].unscored == fb["implicit"].scored + fb["implicit"].unscored


def test_page_vectors_and_classifier(spark, tmp_dir):
    rows = {
        "page_url": [f"u{i}" for i in range(6)], "page_id": pa.array(range(6), pa.int64()),
        "boilerplate": ["{}"] * 6, "category": ['"a"', '"b"', '"?"', '"a"', '"b"', '"a"'],
        "fields": [['"1"', '" 2 "', '"?"'], ['"0"', '"1"', '"3"'], ['"2"', '"?"', '"1"'],
                   ['"1"', '"1"', '"1"'], ['"0"', '"4"', '"2"'], ['"3"', '"1"', '"0"']],
        "label": pa.array([1, 0, 1, 1, 0, 1], pa.int32()),
    }
    write_table(tmp_dir, "site_pages", pa.table(rows))
    vec = {r.page_id: r.features for r in pages.page_feature_vectors(spark, tmp_dir).collect()}
    assert vec[0] == [1.0, 2.0, 0.0, 0.0, 1.0, 0.0] and vec[2] == [2.0, 0.0, 1.0, 1.0, 0.0, 0.0]
    std = np.array([r.features for r in pages.standardized_page_features(spark, tmp_dir).orderBy("page_id").collect()])
    raw = np.array([vec[i] for i in range(6)])
    sd = raw.std(axis=0, ddof=1)
    assert np.allclose(std, np.where(sd > 0, (raw - raw.mean(axis=0)) / np.where(sd > 0, sd, 1), 0))
    pred = pages.gd_logistic_classifier(spark, tmp_dir).collect()
    assert len(pred) == 6 and {p.prediction for p in pred} <= {0.0, 1.0}
    chi = {r.feature: r for r in pages.chi_square_independence(spark, tmp_dir).collect()}
    # Category against label: contingency [[a: 0,3], [b: 2,0], [?: 0,1]].
    assert chi[0].dof == 2 and math.isclose(chi[0].statistic, 6.0)


def test_movie_models(spark, sf001, tmp_dir):
    grid = movies.als_grid_search(spark, sf001).collect()
    assert len(grid) == 8 and sum(r.chosen for r in grid) == 1
    chosen = next(r for r in grid if r.chosen)
    assert chosen.validation_rmse == min(r.validation_rmse for r in grid) and chosen.test_rmse is not None
    recs = movies.movie_recommendations(spark, sf001, output_dir=f"{tmp_dir}/out").collect()
    rated = {r.movie_id for r in spark.read.parquet(f"{sf001}/movie_ratings.parquet").where("user_id = 0").collect()}
    assert len(recs) == 10 and not rated & {r.movie_id for r in recs}
    assert [r["rank"] for r in recs] == list(range(1, 11))
    assert spark.read.json(f"{tmp_dir}/out/report").count() == 8


def _blocks_of_fits(monkeypatch):
    """The number of blocks of movies of each model fitted from now on."""
    seen, fit = [], movies.fit_als
    monkeypatch.setattr(movies, "fit_als", lambda *a, **k: seen.append(k.get("item_blocks")) or fit(*a, **k))
    return seen


def test_grid_models_share_the_cluster(spark, sf001, monkeypatch):
    blocks = _blocks_of_fits(monkeypatch)
    movies.als_grid_search(spark, sf001)
    share = max(4, -(-spark.sparkContext.defaultParallelism // 4))
    assert blocks == [share] * 8


def test_recommendations_come_from_models_that_share_the_cluster(spark, sf001, tmp_dir, monkeypatch):
    blocks = _blocks_of_fits(monkeypatch)
    assert movies.movie_recommendations(spark, sf001, output_dir=f"{tmp_dir}/out").count() == 10
    assert blocks == [max(4, -(-spark.sparkContext.defaultParallelism // 4))] * 8


def test_valid_ratings_fail_when_none_remain(spark, tmp_dir):
    t = pa.table({"user_id": pa.array([1], pa.int64()), "movie_id": pa.array([2], pa.int64()),
                  "rating": pa.array([0.0]), "ts": pa.array([5], pa.int64())})
    write_table(tmp_dir, "movie_ratings", t)
    with pytest.raises(ValueError):
        movies.valid_movie_ratings(spark, tmp_dir)


def test_explicit_model_recovers_planted_ratings(spark, tmp_dir):
    rng = np.random.default_rng(4)
    users, items = rng.uniform(0.5, 1.5, size=(40, 2)), rng.uniform(0.5, 1.5, size=(25, 2))
    far = 1 << 40  # ids need all of their 64 bits
    rows = [(u + far, i - far, float(users[u] @ items[i]), 1_700_000_000 + u * 100 + i)
            for u in range(40) for i in range(25) if rng.random() < 0.7]
    t = pa.table({"user_id": pa.array([r[0] for r in rows], pa.int64()),
                  "movie_id": pa.array([r[1] for r in rows], pa.int64()),
                  "rating": pa.array([r[2] for r in rows]), "ts": pa.array([r[3] for r in rows], pa.int64())})
    write_table(tmp_dir, "movie_ratings", t)
    factors = movies.movie_factor_model(spark, tmp_dir, output_dir=f"{tmp_dir}/out").collect()
    u = {r.id: np.array(r.features) for r in factors if r.kind == "user"}
    v = {r.id: np.array(r.features) for r in factors if r.kind == "item"}
    err = [(u[a] @ v[b] - r) ** 2 for a, b, r, _ in rows]
    assert math.sqrt(sum(err) / len(err)) < 0.05


def test_implicit_model_prefers_rated_merchants(spark, sf001, tmp_dir):
    f = card_models.card_factor_model(spark, sf001, output_dir=f"{tmp_dir}/out").collect()
    cards_ = {r.code: np.array(r.features) for r in f if r.kind == "card"}
    merch = {r.code: np.array(r.features) for r in f if r.kind == "merchant"}
    names = sorted(merch)
    m = np.array([merch[k] for k in names])
    rated = {}
    for r in cards.valid_ratings(spark.read.parquet(f"{sf001}/card_ratings.parquet")).collect():
        rated.setdefault(r.card_no, set()).add(r.mchnt_cd)
    wins = total = 0
    for card, seen in list(rated.items())[:300]:
        scores = m @ cards_[card]
        inside = [scores[i] for i, k in enumerate(names) if k in seen]
        outside = [scores[i] for i, k in enumerate(names) if k not in seen]
        wins += sum(a > b for a in inside for b in outside)
        total += len(inside) * len(outside)
    assert wins / total > 0.7


def test_itemsets_on_card_baskets_against_brute_force(spark, sf001):
    support = 0.02
    got = {tuple(r["items"]): r.freq for r in card_models.merchant_itemsets(spark, sf001, support).collect()}
    baskets = {}
    for r in spark.read.parquet(f"{sf001}/card_ratings.parquet").collect():
        baskets.setdefault(r.card_no, set())
        if r.mchnt_cd is not None:
            baskets[r.card_no].add(r.mchnt_cd)
    need = math.ceil(support * len(baskets))
    counts = {}
    for b in baskets.values():
        items = sorted(b)
        for size in (1, 2, 3):
            for combo in itertools.combinations(items, size):
                counts[combo] = counts.get(combo, 0) + 1
    expected = {k: v for k, v in counts.items() if v >= need}
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    rules = card_models.merchant_rules(spark, sf001, support, 0.3).collect()
    for r in rules:
        z = tuple(sorted(r.antecedent + [r.consequent]))
        assert math.isclose(r.confidence, got[z] / got[tuple(r.antecedent)])


def test_pair_scores_mark_unknown_codes(spark, odd):
    rows = card_models.card_pair_scores(spark, odd).collect()
    valid = cards.valid_ratings(spark.read.parquet(f"{odd}/card_ratings.parquet")).collect()
    known_cards = {r.card_no for r in valid}
    known_merchants = {r.mchnt_cd for r in valid}
    for r in rows:
        unknown = r.card_no not in known_cards or r.mchnt_cd not in known_merchants
        assert math.isnan(r.model_score) == unknown
    assert len(rows) == spark.read.parquet(f"{odd}/scored_pairs.parquet").count()


def test_top_users_with_no_items(spark):
    uf = spark.createDataFrame([("c1", [1.0, 2.0])], "card_no string, features array<float>")
    got = top_users_per_item(uf, [], "card_no", 5, item_col="mchnt_cd")
    assert got.count() == 0 and set(got.columns) == {"mchnt_cd", "card_no", "prediction", "rank"}


def test_audience_holdout_recall(spark, sf001):
    got = {r.mchnt_cd: r for r in card_models.audience_holdout_recall(spark, sf001).collect()}
    split = cards.random_holdout_split(spark, sf001, seed=42).collect()
    targets = {t.mchnt_cd for t in spark.read.parquet(f"{sf001}/target_merchants.parquet").collect()}
    train = {(r.card_no, r.mchnt_cd) for r in split if r.split == "train"}
    visitors = {}
    for r in split:
        if r.split == "test" and r.mchnt_cd in targets and (r.card_no, r.mchnt_cd) not in train:
            visitors.setdefault(r.mchnt_cd, set()).add(r.card_no)
    assert {k: v.holdout_visitors for k, v in got.items()} == {k: len(v) for k, v in visitors.items()}
    for r in got.values():
        assert 0 <= r.model_hits <= min(r.holdout_visitors, 99) and 0.0 <= r.model_recall <= 1.0
        assert 0 <= r.baseline_hits <= min(r.holdout_visitors, 99)


def test_join_kinds_on_small_tables(spark, tmp_dir):
    def codes(xs):
        return pa.array([str(x) for x in xs])

    write_table(tmp_dir, "target_merchants", pa.table({"mchnt_cd": codes([1, 2, 3, 4, 5, 6, 7])}))
    write_table(tmp_dir, "scored_pairs", pa.table({
        "mchnt_cd": codes([1, 2, 4, 6, 9, 10, 11, 13]), "card_no": codes(range(8)),
        "prediction": pa.array([0.5] * 8)}))
    write_table(tmp_dir, "card_ratings", pa.table({
        "card_no": codes(range(7)), "mchnt_cd": codes([1, 2, 3, 2, 3, 6, 2]), "rating": pa.array([1.0] * 7)}))
    got = {r.kind: r.n_rows for r in cards.merchant_join_kinds(spark, tmp_dir).collect()}
    assert got == {"inner": 4, "left": 7, "right": 8, "full": 11, "inner3": 5}
