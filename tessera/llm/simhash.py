"""SimHash fingerprints of documents, and the search for close ones.

Every word votes on each of 120 bits with its hash; a vote weighs more the longer the word
is, as long words are the rarer ones. Three vote counters share a 64-bit sum, which keeps
the counting to 40 plain sums per document.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF = 60
BITS = 2 * HALF
#: Counters start at bits 0, 21 and 42 of a sum, so ``LANE`` of them hold a half.
LANE = 20
_ONES = 1 | 1 << 21 | 1 << 42
#: A counter holds this many words; longer texts are counted in parts.
PART_WORDS = 1 << 17


def _weight(word: Column) -> Column:
    """0 for the empty string, at most 15."""
    n = F.least(F.char_length(word), F.lit(15))
    return F.ceil(n * n / 15.0).cast("long")


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each text as two 60-bit numbers ``high`` and ``low``, by ``keys``.

    ``keys`` must identify a row. Texts without words, null included, get 0 and 0.
    """
    spaced = F.translate(F.coalesce(text_col, F.lit("")), "\t\n\v\f\r", "     ")
    words = texts.select(*keys, F.posexplode(F.split(spaced, " ")).alias("word_at", "word"))
    votes = words.select(*keys, F.floor(F.col("word_at") / PART_WORDS).alias("part"), _weight(F.col("word")).alias("weight"),
                         F.xxhash64("word").alias("h0"), F.xxhash64(F.lit(1), "word").alias("h1"))
    packed = votes.groupBy(*keys, "part").agg(F.sum("weight").alias("all"), *(
        F.sum(F.shiftrightunsigned(f"h{half}", k).bitwiseAND(F.lit(_ONES)) * F.col("weight")).alias(f"s{half}_{k}")
        for half in (0, 1) for k in range(LANE)))
    counter = lambda half, bit: F.shiftrightunsigned(f"s{half}_{bit % LANE}", 21 * (bit // LANE)).bitwiseAND(F.lit((1 << 21) - 1))
    counted = packed.groupBy(*keys).agg(F.sum("all").alias("all"), *(
        F.sum(counter(half, bit)).alias(f"c{half}_{bit}") for half in (0, 1) for bit in range(HALF)))
    number = lambda half: sum((F.when(2 * F.col(f"c{half}_{bit}") > F.col("all"), F.lit(1 << bit)).otherwise(F.lit(0))
                               for bit in range(HALF)), F.lit(0).cast("long"))
    return counted.select(*keys, number(0).alias("high"), number(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 15, "0"), F.lpad(F.hex(low), 15, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits that differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    The edited text replaces the last quarter of the characters by the first as many of the
    next document in ascending ``id_col`` (after the last comes the first). Returns one row
    per input row: ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the share of equal bits ``near_edited`` and ``near_next``.

    Ids are numbers; null comes first, equal ids are ordered by their text, null text is
    empty. The documents are cut into ranges of ids, and each range is closed by a copy of
    the first document of the next one, so that every document finds its successor at hand.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array(F.lit(0))
    rows = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("id"))))

    heads = rows.groupBy("range").agg(F.min(F.struct("id")).alias("head"))
    in_order = Window.orderBy("range")  # one short row per range
    circle = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", "head", F.coalesce(F.lag("range").over(in_order), F.last("range").over(circle)).alias("before"))
    guests = (rows.alias("r").join(heads.alias("h"), (F.col("r.range") == F.col("h.range")) & F.col("r.id").eqNullSafe(F.col("h.head.id")))
              .groupBy("r.id", "h.before").agg(F.min("text").alias("text")).select("id", "text", F.col("before").alias("range")))
    order = Window.partitionBy("range").orderBy("guest", F.col("id").asc_nulls_first(), "text")
    placed = (rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
              .withColumns({"at": F.row_number().over(order), "next": F.lead("text").over(order)}))
    n = F.char_length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring(F.coalesce("next", F.lit("")), F.lit(1), tail))
    about = placed.select("range", "at", "id", "guest", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    both = placed.select("range", "at", F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("text").alias("text")), F.struct(F.lit(1).alias("kind"), edited.alias("text")))))
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.struct("high", "low")))
    pairs = fingerprints(both, ["range", "at", "kind"]).groupBy("range", "at").agg(of(0).alias("own"), of(1).alias("edited"))
    halves = lambda name: (F.col(f"{name}.high"), F.col(f"{name}.low"))
    near = lambda name: 1 - distance(halves("own"), halves(name)) / F.lit(float(BITS))
    return (pairs.withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("at")))
            .join(about, ["range", "at"]).where(~F.col("guest"))
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text(*halves("own")).alias("fingerprint"),
                    as_text(*halves("edited")).alias("edited_fingerprint"), near("edited").alias("near_edited"), near("next").alias("near_next")))


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (``query``, ``match``, ``distance``) of different fingerprints within ``radius`` bits.

    Both tables have the columns ``high`` and ``low``; equal rows count once. The bits are cut
    into blocks. Two fingerprints within the radius agree on all but ``radius`` blocks, so for
    each choice of the other blocks a table keyed by them finds every such pair.
    """
    if not 0 < radius < blocks or BITS % blocks:
        raise ValueError("blocks must divide the fingerprint and outnumber the radius")
    width = BITS // blocks
    bits = F.concat(F.lpad(F.bin("high"), HALF, "0"), F.lpad(F.bin("low"), HALF, "0"))
    keys = F.array(*(
        F.xxhash64(F.lit(i), *(F.substring("bits", b * width + 1, width) for b in chosen))
        for i, chosen in enumerate(combinations(range(blocks), blocks - radius))))
    table = lambda df, name: (df.select("high", "low").distinct().withColumn("bits", bits)
                              .select(F.explode(keys).alias("key"), F.struct("high", "low").alias(name)))
    pairs = table(queries, "query").join(table(prints, "match"), "key").where("query != match")
    gap = distance((F.col("query.high"), F.col("query.low")), (F.col("match.high"), F.col("match.low")))
    return pairs.withColumn("distance", gap).where(F.col("distance") <= radius).select("query", "match", "distance").distinct()
