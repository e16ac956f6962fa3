"""Token-id files: documents encoded with a public tokenizer and packed into 64-bit words.

The files are Parquet, so Spark's committed writes, retries and remote stores apply. A row
is a chunk of consecutive documents of one shard:

- ``shard``, ``first``: shard number, and the ids that precede the chunk in it;
- ``doc_ids``, ``lengths``: the documents and how many ids each has, its end id included;
- ``words``: the ids, packed by :mod:`tessera.llm.simple8b` in blocks of ``BLOCK`` ids;
- ``block_words``: the first word of each block, so a reader decodes only what it needs;
- ``escapes``, ``block_escapes``: the ids too wide for a word, likewise by block.

Shards follow each other in ascending document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.pieces import WordMemory, encode_texts, load_tokenizer, text_blocks
from tessera.llm.simple8b import pack, unpack
from tessera.llm.words import release_memory

BLOCK = 1 << 15
#: Ids in a chunk, unless a single document has more.
CHUNK = 1 << 20
#: Bytes of text encoded at once.
AT_ONCE = 16 << 20


@lru_cache(1)
def _memory(definition: str) -> WordMemory:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordMemory(load_tokenizer(definition))


def _chunk(shard: int, first: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    values = np.concatenate(ids)
    packed = [pack(values[i : i + BLOCK]) for i in range(0, len(values), BLOCK)]
    at = lambda k: np.cumsum([0, *(len(p[k]) for p in packed)])[:-1].tolist()
    join = lambda k: b"".join(p[k].astype("<u8").tobytes() for p in packed)
    return {"shard": shard, "first": first, "doc_ids": doc_ids, "lengths": [len(x) for x in ids],
            "words": join(0), "block_words": at(0), "escapes": join(1), "block_escapes": at(1)}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes whole texts and writes them to a new folder in ascending ``id_col``.

    ``tokenizer`` is the path of a byte-level tokenizer file of the ``tokenizers`` library,
    readable on the driver. Every document ends with ``end_id``; a null text has only that.
    Null ids come first; rows with equal ids follow each other in an order that depends on their texts only.
    An empty table gives no documents. A very long text is encoded on its own and has to fit into a task.
    Special tokens spelled out in a text get their ids, as the library does by default.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("sign"))
    id_type, end = rows.schema["id"].dataType.simpleString(), np.array([end_id], "<u4")
    schema = (f"shard int, first long, doc_ids array<{id_type}>, lengths array<long>, words binary, "
              "block_words array<int>, escapes binary, block_escapes array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, shard, first = _memory(definition.value), TaskContext.get().partitionId(), 0
        held_ids: list = []
        held: list[np.ndarray] = []
        size, arrow = 0, None

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_chunk(shard, first, held_ids, held)], schema=arrow)

        for batch in text_blocks(batches, AT_ONCE):
            arrow = arrow or pa.schema([
                ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("id").type)),
                ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("block_words", pa.list_(pa.int32())),
                ("escapes", pa.binary()), ("block_escapes", pa.list_(pa.int32()))])
            ids, bounds = encode_texts(memory, batch.column("text"))
            for i, doc in enumerate(batch.column("id").to_pylist()):
                held_ids.append(doc)
                held.append(np.append(ids[bounds[i] : bounds[i + 1]], end))
                size += len(held[-1])
                if size >= CHUNK:
                    yield flush()
                    first, size, held_ids, held = first + size, 0, [], []
        if held:
            yield flush()
            held = []
        release_memory()

    # The range bounds come from a sample of these columns, so the texts are not among them.
    (rows.repartitionByRange("id", "sign").sortWithinPartitions("id", "sign", "text")
     .mapInArrow(encode, schema).write.mode("errorifexists").parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk: its documents, the ids before each, the bounds of their ids, and the ids."""
    for batch in batches:
        for row in range(len(batch)):
            chunk = {name: batch.column(name)[row] for name in batch.schema.names}
            words, escapes = (np.frombuffer(chunk[k].as_buffer(), "<u8") for k in ("words", "escapes"))
            word_at, escape_at = ([*chunk[k].as_py(), None] for k in ("block_words", "block_escapes"))
            bounds = np.concatenate([[0], np.cumsum(chunk["lengths"].values.to_numpy())])
            ids = np.concatenate([
                unpack(words[word_at[b] : word_at[b + 1]], escapes[escape_at[b] : escape_at[b + 1]], min(BLOCK, int(bounds[-1]) - b * BLOCK))
                for b in range(len(word_at) - 1)])
            yield chunk["doc_ids"].values, chunk["before"].as_py() + chunk["first"].as_py() + bounds[:-1], bounds, ids


def _chunks(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """The rows of the files with ``before``, the ids in earlier shards, and the type of document ids."""
    chunks = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, a few bytes each.
    offsets = (chunks.groupBy("shard").agg(F.sum(total).alias("n"))
               .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return chunks.join(F.broadcast(offsets), "shard"), chunks.schema["doc_ids"].dataType.elementType.simpleString()


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: ``id_col``, ``start`` (ids of all documents
    before it) and ``ids``. A folder without documents gives no rows."""
    chunks, id_type = _chunks(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, start, bounds, ids in _decoded(batches):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([docs, pa.array(start), lists], ["id", "start", "ids"])

    return chunks.mapInArrow(read, f"id {id_type}, start long, ids array<long>").withColumnRenamed("id", id_col)


def describe_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Like :func:`read_token_files`, with ``n_tokens`` and ``ids_crc32`` (the checksum of the
    ids as little-endian unsigned 32-bit integers) in place of the ids."""
    chunks, id_type = _chunks(spark, path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, start, bounds, ids in _decoded(batches):
            data = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(start), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    return (chunks.mapInArrow(describe, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("id", id_col))
