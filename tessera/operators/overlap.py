"""Which others have most in common: how many lists hold two things together, or lead from one to the other.

Counting every pair in a shuffle needs a row for each time that two things meet, which grows with the
square of the longest lists. Here each list goes once to every block of ids that ask for it, and
a block counts one id at a time, so that only the best of each id leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import materialize, run_dir

#: Lists asked for by the ids of one block, about.
PER_BLOCK = 1_000_000
#: Ids that ask for more lists than this are counted in several blocks.
SLICE = 250_000
#: List entries counted at once.
PIECE = 1 << 22

_FOUND = "id long, item long, shared long, size long, item_size long"


def _places(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all entries of some lists."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(begins - ends + lengths, lengths)


def _tally(entries: np.ndarray, begins: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct entries of some lists, ascending, and how often each occurs."""
    ends = np.cumsum(lengths)
    if ends[-1] < min(width, PIECE):
        met = np.sort(entries[_places(begins, lengths)])
        first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
        return met[first], np.diff(np.append(first, len(met)))
    counts = np.zeros(width, np.int64)
    cuts = np.flatnonzero(np.diff(ends // PIECE)) + 1
    for b, n in zip(np.split(begins, cuts), np.split(lengths, cuts), strict=True):
        counts += np.bincount(entries[_places(b, n)], minlength=width)
    found = np.flatnonzero(counts)
    return found, counts[found]


def most_shared(askers: DataFrame, lists: DataFrame, score: Callable) -> DataFrame:
    """For each id, the items that most of its lists hold, as (``id``, ``item``, ``shared``, ``size``, ``item_size``).

    ``askers`` has a row for each list that an id asks for: ``via``, the list, ``id``, ``size``, the number of
    lists of this id, and ``keep``, how many items it wants. ``lists`` has a row for each entry: ``via``, ``item``
    and ``item_size``. Ids and items are whole numbers; no row may occur twice. ``score(shared, size, item_size)``
    works on arrays; the highest come first, equal ones by the lower item. An id is never its own item.
    An id with very many lists gets all its items, so rank the result once more.
    """
    spark = askers.sparkSession
    blocks = max(spark.sparkContext.defaultParallelism, -(-askers.count() // PER_BLOCK))
    part = F.pmod(F.xxhash64("via"), F.ceil(F.col("size") / SLICE))
    asked = (askers.withColumn("block", F.pmod(F.xxhash64("id") + part, F.lit(blocks)).cast("int"))
             .groupBy("via", "block").agg(F.collect_list(F.struct("id", "size", "keep")).alias("askers")))
    whole = (lists.groupBy("via").agg(F.collect_list(F.struct("item", F.col("item_size").cast("int").alias("size"))).alias("entries"))
             .select("via", F.col("entries.item").alias("items"), F.col("entries.size").alias("sizes")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = [], 0
        for batch in batches:
            who, entries = batch.column("askers"), batch.column("items")
            asking = who.flatten()
            place = np.repeat(np.arange(seen, seen + len(batch)), pc.list_value_length(who).to_numpy())
            held.append((*(asking.field(c).to_numpy() for c in ("id", "size", "keep")), place,
                         entries.flatten().to_numpy(), batch.column("sizes").flatten().to_numpy(), pc.list_value_length(entries).to_numpy().astype(np.int64)))
            seen += len(batch)
        if not held:
            return
        columns = [list(c) for c in zip(*held, strict=True)]
        del held
        ids, sizes, keeps, place, items, item_sizes, lengths = (np.concatenate(columns.pop(0)) for _ in range(7))
        names, entries = np.unique(items, return_inverse=True)
        del items
        entries, size_of = entries.astype(np.int32), np.zeros(len(names), np.int64)
        size_of[entries] = item_sizes
        begins, order = np.cumsum(lengths) - lengths, np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
        out, rows = [], 0
        for mine in np.split(order, first[1:]):
            one, size, keep = (c[mine[0]] for c in (ids, sizes, keeps))
            found, shared = _tally(entries, begins[place[mine]], lengths[place[mine]], len(names))
            other = names[found] != one
            found, shared = found[other], shared[other]
            if size <= SLICE and len(found) > keep:
                value = score(shared, size, size_of[found])
                least = np.partition(value, -keep)[-keep]
                above = np.flatnonzero(value > least)
                best = np.append(above, np.flatnonzero(value == least)[: keep - len(above)])
                found, shared = found[best], shared[best]
            out.append((np.full(len(found), one), names[found], shared, np.full(len(found), size), size_of[found]))
            rows += len(found)
            if rows > 100_000:
                yield _batch(out)
                out, rows = [], 0
        if out:
            yield _batch(out)

    met = asked.join(whole, "via").select("block", "askers", "items", "sizes").repartitionById(blocks, "block")
    found = materialize(met.mapInArrow(count, _FOUND), run_dir(spark, "shared-items"))
    sliced = (found.where(F.col("size") > SLICE).groupBy("id", "item", "size", "item_size").agg(F.sum("shared").alias("shared"))
              .select(*found.columns))
    return found.where(F.col("size") <= SLICE).unionAll(sliced)


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)],
                                      ["id", "item", "shared", "size", "item_size"])
