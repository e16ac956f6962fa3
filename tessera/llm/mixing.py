"""Mixing sources to target weights by systematic sampling.

Each document expects ``target / size of its source`` copies. These expectations are summed
up along the source, one random offset is added, and a document is taken once for every
whole number that the sum crosses at it. Along the source, documents of similar size stand
together, so the words taken stay close to the target however uneven the sizes are.

A source may hold most of the corpus, so it is cut into pieces by size class and a hash of
the document id; each piece is numbered on its own and continues where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_index
from tessera.workspace import cut_lineage

#: Documents of one source and size class that are numbered in one piece, on average.
PIECE_ROWS = 100_000
#: No source contributes more than this many times its own size.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    solid = F.translate(text, "\t\n\v\f\r", "     ")
    return F.coalesce(F.size(F.filter(F.split(solid, " "), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating. They share the total
    size by weight, but none gets more than ``MAX_REPEATS`` times its own size; what is above
    that is shared among the others until none is above.
    """
    index = ordered_index(sizes, [F.col("source").asc_nulls_last()], "position")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = cut_lineage(index.select("source", "source_size", weight.cast("double").alias("weight"),
                                       (MAX_REPEATS * F.col("source_size")).cast("double").alias("most")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:  # ends: each round fills at least one more source
        is_full = F.col("weight") * share >= F.col("most")
        n, taken, open_weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        full, share = n, (total - (taken or 0.0)) / open_weight
    return sources.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """Adds the column ``mix`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document: 0 to ``MAX_REPEATS`` times, the
    same in every run. Rows with a null source form one source; a source without words has
    target 0. Repeated rows count as documents of their own. An existing column ``mix`` is replaced.
    """
    size = word_count(F.col(f"`{text_col}`").cast("string"))
    source = F.col(f"`{source_col}`").cast("string")
    light = docs.select(source.alias("source"), size.alias("size"), F.xxhash64(F.col(f"`{id_col}`")).alias("hash"))
    n_docs = docs.count()
    parts = n_docs // PIECE_ROWS + 1
    # A null source has a key of its own, so that plain equality joins it.
    piece = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("source"),
                     F.floor(F.log2(F.col("size") + 1)).alias("class"), F.pmod("hash", F.lit(parts)).alias("part"))
    pieces = cut_lineage(light.groupBy(piece.alias("piece")).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")))
    name = F.when(~F.col("piece.none"), F.col("piece.source"))
    targets = source_targets(pieces.groupBy(name.alias("source")).agg(F.sum("size").alias("source_size")))
    before = Window.partitionBy("piece.none", "piece.source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    known = (pieces.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("size")
             .join(targets.select(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target"),
                   (F.col("piece.none") == F.col("none")) & (F.col("piece.source") == F.col("name")))
             .select("piece", "before", "source_size", "target"))

    columns = [c for c in docs.columns if c != "mix"]
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    order = Window.partitionBy("piece").orderBy("size", "hash")
    placed = (docs.select(row, source.alias("source"), size.alias("size"), F.xxhash64(F.col(f"`{id_col}`")).alias("hash"))
              .select("row", "size", "hash", piece.alias("piece"))
              .withColumn("rank", F.row_number().over(order)).join(known, "piece"))
    # The offset is a multiple of 2^-20, so that sums of whole expectations stay exact.
    offset = F.pmod(F.xxhash64("piece.none", "piece.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda k: F.floor(k * expected + offset)
    end = F.col("before") + F.col("rank")
    return placed.select("row.*", F.struct("size", "source_size", "target", (crossed(end) - crossed(end - 1)).alias("copies")).alias("mix"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    return (mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))))
            .select(*(f"`{c}`" for c in docs.columns)))
