"""Model-based card jobs: implicit and explicit factor models of card ratings, the
merchant audience job, and frequent merchant sets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import patterns
from tessera.operators.recommend import MAX_ITEMS_PER_PASS, fit_als, id_dictionary, rmse_of, top_users_per_item
from tessera.plans.cards import distinct_targets, hash_split, valid_ratings
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_dir


# Most target merchants scored in one audience run (their factors are sent to every task).
MAX_TARGETS = 50 * MAX_ITEMS_PER_PASS


def _encode(r: DataFrame):
    """Rating rows with integer card and merchant ids, plus both dictionaries (each
    already written once by the distributed numbering, so it is not cached again)."""
    cards = id_dictionary(r, "card_no", "card_id")
    merchants = id_dictionary(r, "mchnt_cd", "mchnt_id")
    enc = r.join(cards, "card_no").join(merchants, "mchnt_cd")
    return r, enc, cards, merchants


def _encoded(spark, data_dir):
    """Valid rating rows with integer card and merchant ids, plus both dictionaries."""
    return _encode(valid_ratings(read_table(spark, data_dir, "card_ratings")))


def _audience(enc: DataFrame, cards: DataFrame, merchants: DataFrame, targets: DataFrame, n: int,
              rank: int, iterations: int, reg: float, alpha: float, seed: int) -> DataFrame:
    """Top-n cards per target merchant from an implicit model fitted on ``enc``."""
    model = fit_als(enc, "card_id", "mchnt_id", "rating", rank, iterations, reg, True, alpha, seed)
    known = targets.join(merchants, "mchnt_cd")
    target_factors = (known.join(model.itemFactors.withColumnRenamed("id", "mchnt_id"), "mchnt_id")
                      .select("mchnt_cd", "features").limit(MAX_TARGETS + 1).collect())
    if len(target_factors) > MAX_TARGETS:
        raise ValueError("too many target merchants for one audience run; split the target list")
    card_factors = model.userFactors.join(cards.withColumnRenamed("card_id", "id"), "id").select("card_no", "features")
    return top_users_per_item(card_factors, [(r["mchnt_cd"], r["features"]) for r in target_factors],
                              "card_no", n, item_col="mchnt_cd")


def _factor_rows(factors: DataFrame, dictionary: DataFrame, id_col: str, code_col: str) -> DataFrame:
    return factors.join(dictionary.withColumnRenamed(id_col, "id"), "id").select(
        F.col(code_col).alias("code"), "features")


def card_factor_model(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                      alpha: float = 1.0, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Implicit-feedback factors of cards and merchants, written as two tables and
    returned as one ``(kind, code, features)`` table."""
    out = output_dir or run_dir(spark, "card_factor_model")
    _, enc, cards, merchants = _encoded(spark, data_dir)
    model = fit_als(enc, "card_id", "mchnt_id", "rating", rank, iterations, reg, True, alpha, seed)
    c = materialize(_factor_rows(model.userFactors, cards, "card_id", "card_no"), f"{out}/cards")
    m = materialize(_factor_rows(model.itemFactors, merchants, "mchnt_id", "mchnt_cd"), f"{out}/merchants")
    return c.select(F.lit("card").alias("kind"), "*").unionByName(m.select(F.lit("merchant").alias("kind"), "*"))


def merchant_audience(spark: SparkSession, data_dir: str, n: int = 99, rank: int = 10, iterations: int = 5,
                      reg: float = 0.01, alpha: float = 1.0, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """For each target merchant, the ``n`` cards an implicit factor model scores highest.

    Existing customers are not excluded; unknown, blank and padded target codes drop
    out. The result is also written as ``mchnt_cd,card_no,prediction`` text lines.
    """
    out = output_dir or run_dir(spark, "merchant_audience")
    _, enc, cards, merchants = _encoded(spark, data_dir)
    targets = distinct_targets(read_table(spark, data_dir, "target_merchants"))
    top = _audience(enc, cards, merchants, targets, n, rank, iterations, reg, alpha, seed)
    result = materialize(top.select("mchnt_cd", "card_no", "prediction", F.col("rank").cast("int").alias("rank")),
                         f"{out}/table")
    (result.orderBy("mchnt_cd", "rank")
     .select(F.concat_ws(",", "mchnt_cd", "card_no", F.col("prediction").cast("string")).alias("value"))
     .write.text(f"{out}/lines"))
    return result


def feedback_model_rmse(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                        alpha: float = 1.0, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Explicit and implicit models fitted on an 80/20 hash split; holdout RMSE of each.

    Holdout rows whose card or merchant is absent from the training part get no score
    and are counted as unscored. The implicit model scores preferences (about 0..1),
    so its RMSE against raw ratings is reported but not comparable.
    """
    out = output_dir or run_dir(spark, "feedback_model_rmse")
    _, enc, cards, merchants = _encoded(spark, data_dir)
    split = hash_split(enc, ["card_no", "mchnt_cd", "rating"], (0.8, 0.2), ("train", "test"), seed).persist()
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")

    def evaluate(kind):
        name, implicit = kind
        model = fit_als(train, "card_id", "mchnt_id", "rating", rank, iterations, reg, implicit, alpha, seed)
        scored = model.transform(test)
        if implicit:
            (scored.select(F.concat_ws(",", "mchnt_cd", "card_no", F.col("prediction").cast("string")).alias("value"))
             .write.text(f"{out}/implicit_predictions"))
        m = rmse_of(scored).first()
        return name, m["rmse"], int(m["scored"]), int(m["unscored"])

    try:
        # The two fits are independent jobs and run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            results = list(pool.map(evaluate, (("explicit", False), ("implicit", True))))
    finally:
        split.unpersist()
    return spark.createDataFrame(results, "model string, rmse double, scored long, unscored long")


# ---------------------------------------------------------------- frequent merchant sets

def card_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per card: its distinct merchant codes (empty when all are null)."""
    r = read_table(spark, data_dir, "card_ratings")
    return r.groupBy("card_no").agg(F.collect_set("mchnt_cd").alias("items"))


def merchant_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.5,
                      output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_dir(spark, "merchant_itemsets")
    sets = materialize(patterns.frequent_itemsets(card_baskets(spark, data_dir), "items", min_support), f"{out}/table")
    sets.select(F.concat(F.lit("["), F.array_join("items", ","), F.lit("],"), F.col("freq").cast("string")).alias("value")) \
        .write.text(f"{out}/lines")
    return sets


def merchant_rules(spark: SparkSession, data_dir: str, min_support: float = 0.5,
                   min_confidence: float = 0.8) -> DataFrame:
    return patterns.association_rules(card_baskets(spark, data_dir), "items", min_support, min_confidence)


def card_pair_scores(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                     alpha: float = 1.0, seed: int = 42) -> DataFrame:
    """Rescores the stored (merchant, card) pairs with a fresh implicit factor model.

    Each pair of ``scored_pairs`` keeps its stored score and gets the dot product of
    the card's and the merchant's factors; a code the model has never seen scores NaN.
    """
    _, enc, cards, merchants = _encoded(spark, data_dir)
    model = fit_als(enc, "card_id", "mchnt_id", "rating", rank, iterations, reg, True, alpha, seed)
    cf = _factor_rows(model.userFactors, cards, "card_id", "card_no").withColumnRenamed("code", "card_no") \
        .withColumnRenamed("features", "cf")
    mf = _factor_rows(model.itemFactors, merchants, "mchnt_id", "mchnt_cd").withColumnRenamed("code", "mchnt_cd") \
        .withColumnRenamed("features", "mf")
    pairs = read_table(spark, data_dir, "scored_pairs")
    j = pairs.join(mf, "mchnt_cd", "left").join(cf, "card_no", "left")
    score = F.aggregate(F.zip_with("cf", "mf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, v: s + v)
    return j.select("mchnt_cd", "card_no", F.col("prediction").alias("stored_score"),
                    F.when(F.col("cf").isNull() | F.col("mf").isNull(), F.lit(float("nan")))
                    .otherwise(score.cast("float")).alias("model_score"))


def audience_holdout_recall(spark: SparkSession, data_dir: str, n: int = 99, rank: int = 10, iterations: int = 5,
                            reg: float = 0.01, alpha: float = 1.0, seed: int = 42) -> DataFrame:
    """How well the audience job finds a target merchant's future customers.

    Valid ratings are split 80/20 by hash. The audience (top ``n`` cards per target) is
    built from the training part only. A holdout visitor of a target is a card that
    rates it in the holdout part but never in training. Per target: the number of
    holdout visitors, how many of them the model's audience contains (``model_hits``,
    ``model_recall``), and the same for a baseline audience of the ``n`` most active
    training cards (highest summed rating over all merchants, ties by card number).
    """
    r = hash_split(valid_ratings(read_table(spark, data_dir, "card_ratings")),
                   ["card_no", "mchnt_cd", "rating"], (0.8, 0.2), ("train", "test"), seed).persist()
    try:
        train = r.where(F.col("split") == "train").drop("split")
        targets = distinct_targets(read_table(spark, data_dir, "target_merchants"))
        _, enc, cards, merchants = _encode(train)
        model_top = _audience(enc, cards, merchants, targets, n, rank, iterations, reg, alpha, seed) \
            .select("mchnt_cd", "card_no", F.lit(True).alias("in_model"))
        active = (train.groupBy("card_no").agg(F.sum("rating").alias("activity"))
                  .orderBy(F.col("activity").desc(), F.col("card_no").asc()).limit(n)
                  .select("card_no", F.lit(True).alias("in_baseline")))
        seen = train.select("card_no", "mchnt_cd").distinct()
        visitors = (r.where(F.col("split") == "test").join(targets, "mchnt_cd", "left_semi")
                    .select("mchnt_cd", "card_no").distinct().join(seen, ["card_no", "mchnt_cd"], "left_anti"))
        scored = (visitors.join(model_top, ["mchnt_cd", "card_no"], "left")
                  .join(F.broadcast(active), "card_no", "left"))
        per = scored.groupBy("mchnt_cd").agg(
            F.count(F.lit(1)).alias("holdout_visitors"),
            F.count(F.col("in_model")).alias("model_hits"),
            F.count(F.col("in_baseline")).alias("baseline_hits"))
        result = per.select(
            "mchnt_cd", "holdout_visitors", "model_hits",
            (F.col("model_hits") / F.col("holdout_visitors")).alias("model_recall"),
            "baseline_hits", (F.col("baseline_hits") / F.col("holdout_visitors")).alias("baseline_recall"))
        # Written once so that the persisted split can be released safely.
        return materialize(result, run_dir(spark, "audience_holdout_recall"))
    finally:
        r.unpersist()
