"""Removal of long passages that already occurred in an earlier document.

Every word position begins a suffix of its document. Suffixes are grouped the way a
prefix-partitioned suffix tree groups them, level by level:

1. A short prefix. Each window of ``window`` words is represented by the smallest hash
   among the word n-grams inside it, so equal windows get the same representative, and
   neighbouring windows mostly share one: one row stands for about a dozen suffixes.
   Representatives found in a single text are leaves and are dropped here.
2. The full depth. Only the remaining suffixes are extended to ``window`` words. A node
   at that depth that holds several texts is a repeat; overlapping repeats of a document
   join into its maximal repeated spans.

Every group is a grouped sum or a join, so no branch has to fit in one task. Exact copies
of a text are found by a digest first and pass through the tree once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, hashed_words, small_batches


def _representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window that lies in one document: its first word, its hash, its representative."""
    full, inside = words.ngrams(window)
    if not len(full):
        return np.empty(0, np.int64), full, full
    grams, _ = words.ngrams(max(1, window * 2 // 5))
    width, least = len(grams) - len(full) + 1, grams
    span = 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = np.flatnonzero(inside)
    return at, full[at], least[at]


def _document_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, at, "right") - 1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Drops each word covered by ``window`` consecutive words that also occur, word for
    word, in a document with a smaller id.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed``, ``kept_text``
    (the remaining words joined by one space). Windows are judged on the input texts, so the
    order of removal does not matter. A null text has no words. Rows with equal ids never
    remove from each other; a null id is neither smaller nor larger than any other. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumns(
        # Never null, so that both joins below can share one shuffle of the texts.
        {"text_key": F.coalesce(F.unhex(F.md5("text")), F.lit(b"")), "id_key": F.xxhash64("id")}
    )

    def short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for words in hashed_words(batch.column("text")):
                at, _, rep = _representatives(words, window)
                doc = _document_of(words, at)
                new = np.flatnonzero(np.append(True, (rep[1:] != rep[:-1]) | (doc[1:] != doc[:-1]))) if len(at) else at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rep[new].view(np.int64)), batch.column("text_key").take(pa.array(words.first + doc[new]))],
                    ["prefix", "text_key"])

    texts = rows.groupBy("text_key").agg(F.min("id").alias("first_id"))
    prefixes = rows.select("text", "text_key").mapInArrow(short_prefixes, "prefix long, text_key binary")
    branching = (prefixes.groupBy("prefix").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
                 .where("a < b").select("prefix"))
    to_extend = (prefixes.join(branching, "prefix").groupBy("text_key").agg(F.collect_set("prefix").alias("prefixes"))
                 .join(texts, "text_key")
                 .select(F.coalesce("text_key", F.lit(b"")).alias("text_key"), F.xxhash64("first_id").alias("id_key"), "prefixes"))

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(batch.column("prefixes").is_valid())
            wanted = batch.column("prefixes")
            for words in hashed_words(batch.column("text")):
                at, full, rep = _representatives(words, window)
                doc = _document_of(words, at)
                ends = np.searchsorted(doc, np.arange(len(words) + 1))
                keep = np.zeros(len(at), bool)
                for i in range(len(words)):
                    known = wanted[words.first + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    keep[ends[i] : ends[i + 1]] = np.isin(rep[ends[i] : ends[i + 1]], known)
                row = pa.array(words.first + doc[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full[keep].view(np.int64)), batch.column("id").take(row), batch.column("text_key").take(row),
                     pa.array((at[keep] - words.bounds[doc[keep]]).astype(np.int32))],
                    ["node", "id", "text_key", "start"])

    id_type = rows.schema["id"].dataType.simpleString()
    windows = (rows.join(to_extend, ["text_key", "id_key"], "left").select("id", "text", "text_key", "prefixes")
               .mapInArrow(full_windows, f"node long, id {id_type}, text_key binary, start int"))
    first_seen = windows.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    spans = (windows.join(first_seen, "node").where("id > first")
             .groupBy("text_key").agg(F.collect_set("start").alias("starts")))
    repeated = (rows.select("id", "text_key", "id_key").join(texts, "text_key").join(spans, "text_key", "left")
                .withColumn("copy", F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)))
                .where("copy or starts is not null")
                .groupBy("text_key", "id_key").agg(F.first("copy").alias("copy"), F.first("starts").alias("starts"))
                .select(F.coalesce("text_key", F.lit(b"")).alias("text_key"), "id_key", "copy",
                        F.when(~F.col("copy"), F.col("starts")).alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary())
            for text, copy, starts in zip(texts, batch.column("copy"), batch.column("starts"), strict=True):
                words = text.as_py().split()
                counts.append(len(words))
                if copy.as_py() and len(words) >= window:
                    words = []
                elif starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    begin = starts.values.to_numpy(zero_copy_only=False)
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + window, -1)
                    words = [w for w, n in zip(words, np.cumsum(edge).tolist(), strict=False) if not n]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return (rows.join(repeated, ["text_key", "id_key"], "left").select("id", "text", "copy", "starts")
            .mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
