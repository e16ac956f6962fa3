"""Near duplicates by exact Jaccard similarity of word shingles.

Two sets that are similar enough share one of their first shingles, in any order of all
shingles that both follow. A join on these few finds every pair that has to be looked at. In
the order used here, shingles that many documents share come last, so a common passage does
not bring together documents that are otherwise different. Two sets have nothing in common
before the first shingle that they share, so what is left of both from there on bounds their
overlap; pairs that this rules out never leave the join.

For each set, the number of shingles in each of some groups of hashes is a point in space.
The sum of the smaller coordinates of two points bounds the overlap of their sets, and only
pairs that pass are compared shingle by shingle. Sets that share a shingle are first compared
with a neighbour or two only; that links most copies, and pairs that are already in one
component need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import free_name, own_columns
from tessera.llm.components import connected_components
from tessera.llm.words import hashed_words, mix, release_memory, small_batches
from tessera.workspace import materialize, run_dir

#: A shingle of this many documents is common; so many of the most common ones are put last.
COMMON, MOST_COMMON = 20, 1_000_000
#: Coordinates of the points that bound the overlap, a byte each.
DIMENSIONS = 256


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for words in hashed_words(texts, lower=True):
        grams, _ = words.ngrams(n)
        for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if end - begin >= n:
                yield np.unique(grams[begin : end - n + 1])
            elif end > begin:
                place = np.arange(1, end - begin + 1, dtype=np.uint64)
                yield mix(np.bitwise_xor.reduce(mix(words.hashes[begin:end] + place), keepdims=True))
            else:
                yield np.empty(0, np.uint64)


def _key(hashes: np.ndarray) -> np.ndarray:
    return mix(np.add.reduce(mix(hashes), keepdims=True) + np.uint64(len(hashes))).view(np.int64)


def _sign(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col).cast("string"))


def _point(hashes: np.ndarray) -> bytes:
    return np.minimum(np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=DIMENSIONS), 255).astype(np.uint8).tobytes()


def _most_common(a: pa.Array, b: pa.Array, a_n: np.ndarray, b_n: np.ndarray) -> np.ndarray:
    """The most shingles that each pair of sets can share, from their points and sizes."""
    x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, DIMENSIONS) for side in (a, b))
    beyond = [n - side.sum(1, dtype=np.int64) for n, side in ((a_n, x), (b_n, y))]  # what did not fit into the bytes
    return np.minimum(x, y).sum(1, dtype=np.int64) + np.minimum(*beyond)


def _first_of_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(``id``, ``sign``, ``n``, ``first``) for each row: a hash of its text, its number of shingles,
    and the first document of its group as (``unknown``, ``id``, ``sign``); null without words.

    A document is known by its id and text together, as ids may be null or repeated. Null ids come last.
    """
    spark = docs.sparkSession
    signed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), _sign(text_col).alias("sign"))
    rows = signed.select("id", "text")
    document = [F.col("id").isNull().alias("unknown"), "id", "sign"]
    id_type = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, keys, points = zip(*((len(s), _key(s)[0] if len(s) else None, _point(s)) for s in shingle_sets(batch.column("text"), shingle)), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("sign"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(points)],
                                             ["id", "sign", "n", "key", "point"])

    def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2500):
            hashes, n = np.unique(np.concatenate([*shingle_sets(batch.column("text"), shingle)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    sets = materialize(signed.mapInArrow(describe, f"id {id_type}, sign long, n long, key long, point binary"), run_dir(spark, "shingle-sets"))
    found = (rows.select("text").mapInArrow(count_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toArrow())
    found = found["shingle"].to_numpy().view(np.uint64)  # the most common first
    common = spark.sparkContext.broadcast((np.sort(found), -np.argsort(found)))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = np.append(common.value[0], np.uint64(2**64 - 1)), np.append(common.value[1], 1)
        for batch in small_batches(batches):
            shingles, keys, sizes, left = [], [], [], []
            for hashes in shingle_sets(batch.column("text"), shingle):
                n = len(hashes)
                if n:
                    at = np.searchsorted(last, hashes)
                    is_common = last[at] == hashes
                    ordered = np.concatenate([hashes[~is_common], hashes[is_common][np.argsort(place[at[is_common]])]])
                    enough_of_it = n - -(-percent * n // 100) + 1
                    shingles.append(ordered[:enough_of_it])
                    keys.append(np.full(enough_of_it, _key(hashes)[0]))
                    sizes.append(np.full(enough_of_it, n))
                    left.append(n - np.arange(enough_of_it))  # shingles from this one on
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in ([s.view(np.int64) for s in shingles], keys, sizes, left)], ["shingle", "key", "n", "rest"])

    def may_link(rest: Column, n: Column, other_n: Column) -> Column:
        """Whether ``rest`` common shingles are enough for sets of these sizes."""
        return (100 + percent) * rest >= percent * (n + other_n)

    together = Window.partitionBy("shingle")
    prefixes = (rows.select("text").mapInArrow(first_shingles, "shingle long, key long, n long, rest long")
                .repartition("shingle")  # one shuffle serves the grouping and the windows below
                .groupBy("shingle", "key").agg(F.first("n").alias("n"), F.first("rest").alias("rest")))
    groups = materialize(
        prefixes.withColumn("smallest", F.min("n").over(together)).where(may_link(F.col("rest"), F.col("n"), F.col("smallest")))
        .withColumns({"least": F.min("key").over(together), "most": F.max("key").over(together),
                      "meet": F.bool_or(may_link(F.col("rest"), F.col("n"), F.col("n"))).over(together)})  # the smaller set of a pair
        .where("least < most and meet").select("shingle", "key", "n", "rest"), run_dir(spark, "shingle-groups"))

    # Each set that has to be compared is known by the first document that has it.
    owners = materialize(sets.join(groups.select("key").distinct(), "key").groupBy("key").agg(F.min(F.struct(*document, "n", "point")).alias("o"))
                         .select("key", "o.*"), run_dir(spark, "shingle-owners"))

    enough = lambda common, a, b: 100 * common >= percent * (a + b - common)

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array, a_n: pa.Array, b_n: pa.Array) -> pa.Array:
        a_n, b_n = a_n.to_numpy(), b_n.to_numpy()
        return pa.array(enough(_most_common(a, b, a_n, b_n), a_n, b_n))

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out, held, known = [], None, None
        for i in range(len(a)):
            if known is None or b[i] != held:  # pairs arrive in the order of b
                held = b[i]
                known = next(shingle_sets(b.slice(i, 1), shingle))
            other = next(shingle_sets(a.slice(i, 1), shingle))
            out.append(enough(len(other) + len(known) - len(np.union1d(other, known)), len(other), len(known)))
        release_memory()
        return pa.array(out, pa.bool_())

    def linked(pairs: DataFrame) -> DataFrame:
        end = lambda name: owners.select(F.col("key").alias(name), F.col("point").alias(f"{name}_point"), F.col("n").alias(f"{name}_n"))
        pairs = materialize(pairs.distinct().join(end("a"), "a").join(end("b"), "b")
                            .where(close("a_point", "b_point", "a_n", "b_n")).select("a", "b"), run_dir(spark, "close-sets"))
        paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = owners.join(paired, "key", "left_semi").select("key", F.col("id").alias("owner"), F.col("sign").alias("owner_sign"))
        texts = (signed.join(wanted, F.col("id").eqNullSafe(F.col("owner")) & (F.col("sign") == F.col("owner_sign")))
                 .groupBy("key").agg(F.first("text").alias("text")))  # a repeated row counts once
        side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"{name}_text"))
        return materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(similar("a_text", "b_text")).select("a", "b"),
                           run_dir(spark, "similar-sets"))

    def with_roots(links: DataFrame | None) -> DataFrame:
        if links is None:
            return groups.withColumn("root", F.col("key"))
        roots = connected_components(links).toDF("key", "found")
        return groups.join(roots, "key", "left").withColumn("root", F.coalesce("found", "key")).drop("found")

    links = None
    neighbour = lambda *order: F.lag(F.struct("key", "root")).over(together.orderBy(*order))
    # In between, all sets meet the one that has the most in common with others, as the original of many copies does.
    for other in (neighbour("n", "key"), F.max(F.struct("rest", "key", "root")).over(together), neighbour(F.xxhash64("key", "shingle"))):
        more = linked(with_roots(links).withColumn("other", other).where("root != other.root")
                      .select(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b")))
        links = more if links is None else links.unionAll(more)

    # What is still apart is searched for at each shingle: linked groups with groups, then the sets of
    # one with the other group, then sets with sets.
    placed = materialize(with_roots(links), run_dir(spark, "placed-sets"))
    heads = placed.groupBy("shingle", "root").agg(F.min("n").alias("n"), F.max("rest").alias("rest"))
    side = lambda df, name: df.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "shingle"))
    meet = may_link(F.least("a_rest", "b_rest"), F.col("a_n"), F.col("b_n"))
    near = side(heads, "a").join(side(heads, "b"), "shingle").where((F.col("a_root") < F.col("b_root")) & meet)
    entered = near.drop("a_n", "a_rest").join(side(placed, "a"), ["shingle", "a_root"]).where(meet)
    met = entered.drop("b_n", "b_rest").join(side(placed, "b"), ["shingle", "b_root"]).where(meet)
    rest = linked(met.select(F.col("a_key").alias("a"), F.col("b_key").alias("b")))
    roots = connected_components(links.unionAll(rest))

    named = (sets.where("key is not null").groupBy("key").agg(F.min(F.struct(*document)).alias("first"))
             .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    names = named.select("key", "root").join(named.groupBy("root").agg(F.min("first").alias("first")), "root").select("key", "first")
    return sets.join(names, "key", "left").select("id", "sign", "n", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents that are linked, directly or through others, by a similarity of
    at least ``percent`` hundredths.

    Returns one row per input row: ``id_col``, ``n_shingles`` and ``component_id``, the smallest
    id of the group. A text without words, null included, has no shingles and stands alone.
    Equal texts are always linked. A null id names a group only if all its ids are null.
    """
    return _first_of_groups(docs, id_col, text_col, shingle, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    The columns stay the same. Rows that repeat an id, or have none, are told apart by their text;
    rows equal in both are copies, of which one stays. Documents without words all stay.
    """
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("sign") == F.col("first.sign"))
    kept = (_first_of_groups(docs, id_col, text_col, **options).where(F.col("first").isNull() | is_first)
            .select(F.col("id").alias("its id"), F.col("sign").alias("its sign")).distinct())
    name = free_name(docs, "text sign")
    signed = docs.withColumn(name, _sign(text_col))
    first = signed.join(kept, signed[f"`{id_col}`"].eqNullSafe(kept["`its id`"]) & (signed[f"`{name}`"] == kept["`its sign`"]), "left_semi")
    return first.dropDuplicates([id_col, name]).select(*own_columns(docs))
