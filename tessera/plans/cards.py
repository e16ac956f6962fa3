"""Card-to-merchant rating jobs: loading, profiling, targeting and ranking.

Merchant codes are heavily skewed (one code holds about a tenth of the rows), so
every job here either pre-aggregates before it shuffles, keys its shuffle on
(merchant, card) rather than merchant alone, or uses per-group limits that Spark
applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.overlap import most_shared
from tessera.operators.ranking import ordered_index, rank_per_group, top_n_per_group
from tessera.operators.sparse import principal_axes, project_rows
from tessera.sources.tables import read_table
from tessera.streaming.purchases import parse_purchases
from tessera.workspace import materialize, run_dir

WHITE_EDGES = r"^\s+|\s+$"


def _strip(c):
    return F.regexp_replace(F.col(c), WHITE_EDGES, "")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows usable for model fitting: both codes and the rating present."""
    return ratings.where(F.col("card_no").isNotNull() & F.col("mchnt_cd").isNotNull() & F.col("rating").isNotNull())


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Distinct target codes, compared exactly as stored."""
    return targets.where(F.col("mchnt_cd").isNotNull()).select("mchnt_cd").distinct()


# ---------------------------------------------------------------- load and validate

def tag_card_ratings(ratings: DataFrame) -> DataFrame:
    """Adds ``outcome`` ('clean' or 'rejected') and the first failing ``reason``.

    Checks in order: a code null or empty after trimming ('null_code'), a card number
    that is not all ASCII digits ('bad_card'), a rating that is null, NaN or not above 0
    ('bad_rating'). Clean rows carry trimmed codes; rejected rows keep their raw text.
    """
    card, merchant = _strip("card_no"), _strip("mchnt_cd")
    rating = F.col("rating")
    reason = (
        F.when(F.col("card_no").isNull() | F.col("mchnt_cd").isNull() | (card == "") | (merchant == ""), "null_code")
        .when(~card.rlike("^[0-9]+$"), "bad_card")
        .when(rating.isNull() | F.isnan(rating) | (rating <= 0), "bad_rating")
    )
    tagged = ratings.withColumn("reason", reason)
    clean = F.col("reason").isNull()
    return tagged.select(
        F.when(clean, card).otherwise(F.col("card_no")).alias("card_no"),
        F.when(clean, merchant).otherwise(F.col("mchnt_cd")).alias("mchnt_cd"),
        "rating",
        "reason",
        F.when(clean, "clean").otherwise("rejected").alias("outcome"),
    )


def card_ratings_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the clean ratings table and the quarantine in one pass and returns the clean rows.

    Output layout: ``<output_dir>/outcome=clean`` (card_no, mchnt_cd, rating) and
    ``<output_dir>/outcome=rejected`` (raw row plus ``reason``).
    """
    out = output_dir or run_dir(spark, "card_ratings_load")
    tag_card_ratings(read_table(spark, data_dir, "card_ratings")).write.partitionBy("outcome").parquet(out)
    return _loaded(spark, out, "clean").select("card_no", "mchnt_cd", "rating")


def _loaded(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    """The rows of one outcome; none when the load wrote no such row."""
    schema = "card_no string, mchnt_cd string, rating double, reason string, outcome string"
    return spark.read.schema(schema).parquet(output_dir).where(F.col("outcome") == outcome).drop("outcome")


CARD_RATINGS_LOAD_SQL = """
WITH t AS (
  SELECT regexp_replace(card_no, '^\\s+|\\s+$', '', 'g') AS card, regexp_replace(mchnt_cd, '^\\s+|\\s+$', '', 'g') AS merchant,
         rating FROM card_ratings)
SELECT card AS card_no, merchant AS mchnt_cd, rating FROM t
WHERE card IS NOT NULL AND merchant IS NOT NULL AND card <> '' AND merchant <> ''
  AND regexp_full_match(card, '[0-9]+') AND rating IS NOT NULL AND NOT isnan(rating) AND rating > 0
"""


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return _loaded(spark, output_dir, "rejected")


# ---------------------------------------------------------------- profiles

def card_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "card_ratings")
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("card_no").alias("n_cards"),
        F.count_distinct("mchnt_cd").alias("n_merchants"),
    )


CARD_MERCHANT_PROFILE_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT card_no) AS n_cards, COUNT(DISTINCT mchnt_cd) AS n_merchants
FROM card_ratings
"""


def distinct_card_merchant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "card_ratings")
    return r.where(F.col("mchnt_cd").isNotNull()).select("card_no", "mchnt_cd").distinct()


DISTINCT_CARD_MERCHANT_PAIRS_SQL = """
SELECT DISTINCT card_no, mchnt_cd FROM card_ratings WHERE mchnt_cd IS NOT NULL
"""


def merchant_index_of(ratings: DataFrame) -> DataFrame:
    """Dense 0-based merchant index, most rated first, ties by code."""
    counts = ratings.where(F.col("mchnt_cd").isNotNull()).groupBy("mchnt_cd").agg(F.count(F.lit(1)).alias("n"))
    indexed = ordered_index(counts, [F.col("n").desc(), F.col("mchnt_cd").asc()], name="idx")
    return indexed.select("mchnt_cd", "n", F.col("idx").cast("int").alias("idx"))


def merchant_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_index_of(read_table(spark, data_dir, "card_ratings"))


MERCHANT_INDEX_SQL = """
SELECT mchnt_cd, n, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, mchnt_cd) - 1 AS INTEGER) AS idx
FROM (SELECT mchnt_cd, COUNT(*) AS n FROM card_ratings WHERE mchnt_cd IS NOT NULL GROUP BY mchnt_cd)
"""


# ---------------------------------------------------------------- targeting

def target_merchant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of target merchants. A semi-join: repeated targets never multiply rows;
    Spark broadcasts the target side only when its measured size is under the threshold."""
    r = read_table(spark, data_dir, "card_ratings")
    t = distinct_targets(read_table(spark, data_dir, "target_merchants"))
    return r.join(t, "mchnt_cd", "left_semi").select("card_no", "mchnt_cd", "rating")


TARGET_MERCHANT_RATINGS_SQL = """
SELECT card_no, mchnt_cd, rating FROM card_ratings r
WHERE mchnt_cd IN (SELECT mchnt_cd FROM target_merchants WHERE mchnt_cd IS NOT NULL)
"""


def target_merchant_top_cards(spark: SparkSession, data_dir: str, n: int = 99) -> DataFrame:
    """Per target merchant, the ``n`` cards with the highest summed observed rating."""
    r = read_table(spark, data_dir, "card_ratings").where(F.col("rating").isNotNull())
    t = distinct_targets(read_table(spark, data_dir, "target_merchants"))
    scores = (
        r.join(t, "mchnt_cd", "left_semi")
        .groupBy("mchnt_cd", "card_no")
        .agg(F.sum("rating").alias("score"))
    )
    top = top_n_per_group(scores, ["mchnt_cd"], [F.col("score").desc(), F.col("card_no").asc()], n)
    return top.select("mchnt_cd", "card_no", "score", "rank")


TARGET_MERCHANT_TOP_CARDS_SQL = """
WITH s AS (
  SELECT mchnt_cd, card_no, SUM(rating) AS score FROM card_ratings
  WHERE rating IS NOT NULL AND mchnt_cd IN (SELECT mchnt_cd FROM target_merchants)
  GROUP BY mchnt_cd, card_no)
SELECT mchnt_cd, card_no, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mchnt_cd ORDER BY score DESC, card_no) AS rank FROM s)
WHERE rank <= 99
"""


def lowest_score_ranks(spark: SparkSession, data_dir: str, max_rank: int = 19) -> DataFrame:
    """Per merchant, scored pairs ranked by ascending score (ties share a rank), rank <= max_rank."""
    s = read_table(spark, data_dir, "scored_pairs").where(
        F.col("prediction").isNotNull() & ~F.isnan("prediction")
    )
    ranked = rank_per_group(s, ["mchnt_cd"], [F.col("prediction").asc()], max_rank)
    return ranked.select("mchnt_cd", "card_no", "prediction", "rank")


LOWEST_SCORE_RANKS_SQL = """
SELECT mchnt_cd, card_no, prediction, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, RANK() OVER (PARTITION BY mchnt_cd ORDER BY prediction) AS rank
  FROM scored_pairs WHERE prediction IS NOT NULL AND NOT isnan(prediction))
WHERE rank <= 19
"""


# ---------------------------------------------------------------- splits and join sizes

def hash_split(df: DataFrame, cols: Sequence[str], weights: Sequence[float] = (0.8, 0.2),
               labels: Sequence[str] = ("train", "test"), seed: int = 42) -> DataFrame:
    """Adds ``split`` from a hash of the row's values and the seed.

    Unlike ``randomSplit``, the outcome does not depend on partitioning or row order,
    and identical rows always land together.
    """
    total = float(sum(weights))
    u = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    expr = None
    edge = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        edge += w / total
        expr = F.when(u < edge, label) if expr is None else expr.when(u < edge, label)
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])
    return df.withColumn("split", expr)


def random_holdout_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    r = valid_ratings(read_table(spark, data_dir, "card_ratings"))
    return hash_split(r, ["card_no", "mchnt_cd", "rating"], weights, ("train", "test"), seed)


def merchant_join_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the joins of targets t, scored pairs s and ratings r on the merchant code.

    The joins are never materialised: per-code row counts (pre-aggregated before the
    shuffle, so a hot code costs one row per map task) are joined on the distinct codes
    and the products summed.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("mchnt_cd").agg(F.count(F.lit(1)).alias(name))

    t = counts(read_table(spark, data_dir, "target_merchants"), "nt")
    s = counts(read_table(spark, data_dir, "scored_pairs"), "ns")
    r = counts(read_table(spark, data_dir, "card_ratings").where(F.col("mchnt_cd").isNotNull()), "nr")
    j = t.join(s, "mchnt_cd", "full").join(r, "mchnt_cd", "left")
    nt, ns, nr = F.col("nt"), F.col("ns"), F.col("nr")
    both = nt.isNotNull() & ns.isNotNull()
    sums = j.agg(
        F.sum(F.when(both, nt * ns).otherwise(0)).alias("inner"),
        F.sum(F.when(both, nt * ns).when(nt.isNotNull(), nt).otherwise(0)).alias("left"),
        F.sum(F.when(both, nt * ns).when(ns.isNotNull(), ns).otherwise(0)).alias("right"),
        F.sum(F.when(both, nt * ns).otherwise(F.coalesce(nt, ns))).alias("full"),
        F.sum(F.when(both & nr.isNotNull(), nt * ns * nr).otherwise(0)).alias("inner3"),
    )
    return sums.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("n_rows"))
                for k in ("inner", "left", "right", "full", "inner3")
            ])
        ).alias("x")
    ).select("x.kind", "x.n_rows")


MERCHANT_JOIN_KINDS_SQL = """
SELECT 'inner' AS kind, COUNT(*) AS n_rows FROM target_merchants t JOIN scored_pairs s ON t.mchnt_cd = s.mchnt_cd
UNION ALL SELECT 'left', COUNT(*) FROM target_merchants t LEFT JOIN scored_pairs s ON t.mchnt_cd = s.mchnt_cd
UNION ALL SELECT 'right', COUNT(*) FROM target_merchants t RIGHT JOIN scored_pairs s ON t.mchnt_cd = s.mchnt_cd
UNION ALL SELECT 'full', COUNT(*) FROM target_merchants t FULL JOIN scored_pairs s ON t.mchnt_cd = s.mchnt_cd
UNION ALL SELECT 'inner3', COUNT(*) FROM target_merchants t JOIN scored_pairs s ON t.mchnt_cd = s.mchnt_cd
  JOIN card_ratings r ON r.mchnt_cd = t.mchnt_cd
"""


# ---------------------------------------------------------------- merchants with the same customers

def similar_merchants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` merchants whose customers overlap most with those of each merchant, by Jaccard similarity.

    Merchants are numbered in the order of their codes, and the merchants of each card are a list of numbers.
    """
    visits = materialize(read_table(spark, data_dir, "card_ratings").where(F.col("mchnt_cd").isNotNull()).select("card_no", "mchnt_cd").distinct(),
                         run_dir(spark, "visits"))
    merchants = ordered_index(visits.groupBy("mchnt_cd").agg(F.count(F.lit(1)).alias("size")), [F.col("mchnt_cd").asc()], "id").withColumn("id", F.col("id").cast("int"))
    held = materialize(visits.join(merchants, "mchnt_cd").select(F.col("card_no").alias("via"), "id", "size", F.lit(n).alias("keep")), run_dir(spark, "numbered-visits"))
    similarity = lambda shared, size, other: shared / (size + other - shared)
    found = most_shared(held, held.select("via", F.col("id").alias("item"), F.col("size").alias("item_size")), similarity)
    scored = found.select("id", "item", F.col("shared").alias("shared_cards"), similarity(F.col("shared"), F.col("size"), F.col("item_size")).alias("similarity"))
    ranked = top_n_per_group(scored, ["id"], [F.col("similarity").desc(), F.col("item").asc()], n)
    return (ranked.join(merchants.select("id", "mchnt_cd"), "id")
            .join(merchants.select(F.col("id").alias("item"), F.col("mchnt_cd").alias("similar_cd")), "item")
            .select("mchnt_cd", "similar_cd", "rank", "shared_cards", "similarity"))


SIMILAR_MERCHANTS_SQL = """
WITH v AS (SELECT DISTINCT card_no, mchnt_cd FROM card_ratings WHERE mchnt_cd IS NOT NULL),
s AS (SELECT mchnt_cd, COUNT(*) AS size FROM v GROUP BY 1),
p AS (SELECT a.mchnt_cd, b.mchnt_cd AS similar_cd, COUNT(*) AS shared_cards
      FROM v a JOIN v b ON a.card_no = b.card_no AND a.mchnt_cd <> b.mchnt_cd GROUP BY 1, 2),
j AS (SELECT p.*, shared_cards / (a.size + b.size - shared_cards) AS similarity
      FROM p JOIN s a ON a.mchnt_cd = p.mchnt_cd JOIN s b ON b.mchnt_cd = p.similar_cd)
SELECT mchnt_cd, similar_cd, row_number() OVER (PARTITION BY mchnt_cd ORDER BY similarity DESC, similar_cd) AS rank,
       shared_cards, similarity
FROM j QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- habits of cards

def merchant_rows(ratings: DataFrame) -> tuple[DataFrame, int]:
    """A sparse row per card, with a 1 for each merchant that it was used at, and the number of merchants."""
    spark = ratings.sparkSession
    visits = ratings.where(F.col("mchnt_cd").isNotNull()).select("card_no", "mchnt_cd").distinct()
    merchants = merchant_index_of(ratings)
    rows = (visits.join(merchants.select("mchnt_cd", "idx"), "mchnt_cd").groupBy("card_no")
            .agg(F.sort_array(F.collect_list("idx")).alias("indices")))
    return (materialize(rows.withColumn("values", F.transform("indices", lambda _: F.lit(1.0))), run_dir(spark, "merchant-rows")),
            merchants.count())


def card_visit_axes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The place of each card on the ``k`` main axes of merchant choice.

    The axes are the principal components of the merchants that cards were used at, whatever the
    rating and however often. Cards with the same merchants have the same place.
    """
    rows, width = merchant_rows(read_table(spark, data_dir, "card_ratings"))
    axes, _ = principal_axes(rows, width, k)
    return project_rows(rows, axes, "card_no")


def card_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each card buys.

    A card's score is the share of cards whose value is at most its own, in fifths, rounded up.
    Lines of the purchase feed that aren't valid, or name no card, are left out, and lines with
    identical text count once.
    """
    lines = read_table(spark, data_dir, "purchase_log").groupBy("line").agg(F.min("arrived").alias("arrived"))
    bought = parse_purchases(lines).where("problem is null and card_no != ''")
    values = {"recency_score": "last_purchase", "frequency_score": "n_purchases", "amount_score": "total_amount"}
    segments = materialize(bought.groupBy("card_no").agg(
        F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("n_purchases"), F.round(F.sum("amount"), 2).alias("total_amount")),
        run_dir(spark, "card-values"))
    n = segments.count()
    for score, value in values.items():
        # Cards are counted by value first, and numbered in order without bringing them together in one task.
        up_to = (ordered_index(segments.select(value), [F.col(value).asc()], "place", start=1)
                 .groupBy(value).agg(F.max("place").alias("place")))
        fifths = F.floor((5 * F.col("place") + (n - 1)) / F.lit(max(n, 1))).cast("int")
        segments = segments.join(up_to.select(value, fifths.alias(score)), value)
    return segments.select("card_no", *values.values(), *values)


CARD_VALUE_SEGMENTS_SQL = """
WITH p AS (SELECT DISTINCT line, string_split(rtrim(line, ','), ',') AS f FROM purchase_log),
v AS (SELECT f[4] AS card_no, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS event_time, CAST(trim(f[6]) AS DOUBLE) AS amount FROM p
      WHERE len(f) = 6 AND f[1] <> '' AND f[4] <> '' AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
c AS (SELECT card_no, MAX(event_time) AS last_purchase, COUNT(*) AS n_purchases, round(SUM(amount), 2) AS total_amount
      FROM v WHERE event_time IS NOT NULL GROUP BY card_no)
SELECT *, CAST(ceil(5 * cume_dist() OVER (ORDER BY last_purchase) - 1e-9) AS INTEGER) AS recency_score,
       CAST(ceil(5 * cume_dist() OVER (ORDER BY n_purchases) - 1e-9) AS INTEGER) AS frequency_score,
       CAST(ceil(5 * cume_dist() OVER (ORDER BY total_amount) - 1e-9) AS INTEGER) AS amount_score
FROM c
"""
