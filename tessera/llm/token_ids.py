"""Encodes a corpus to token ids with a table of its distinct words, and decodes it again.

Texts are cut into words where the tokenizer cuts them as well. Blocks of texts send out each
of their distinct words once; equal words of all blocks meet, are encoded once, and their ids
go back to the place where the block holds the word. The texts themselves stay where they are
read: only the order of their words is moved. To decode, ids look up their piece of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.pieces import WordMemory, buffers, byte_pieces, cut_words, load_tokenizer, ragged, text_blocks
from tessera.llm.words import mix, release_memory

#: Bytes of text in a block.
BLOCK = 16 << 20
#: Words encoded together.
AT_ONCE = 1_000_000


def read_definition(path: str) -> str:
    """A tokenizer file, read on the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def squeeze(numbers: np.ndarray) -> bytes:
    """Small unsigned numbers, compressed with their high bytes apart."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _sign(texts: pa.Array) -> int:
    data, offsets = buffers(texts)
    return int.from_bytes(hashlib.blake2b(data, digest_size=8, key=hashlib.blake2b(offsets).digest()).digest(), "little", signed=True)


def _dealt(words: pa.Array, n_buckets: int) -> np.ndarray:
    """The bucket of each word, from a hash of its bytes."""
    data, offsets = buffers(words)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = np.add.reduceat(mix((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1)), offsets[:-1]) if len(words) else np.empty(0, np.uint64)
    return (mix(hashes) % np.uint64(n_buckets)).astype(np.int64)


def _packed(values: pa.Array, width: int = 1) -> dict:
    """Binary values of ``width``-byte numbers, compressed as a whole."""
    data, offsets = buffers(values)
    return {"n": len(values), "sizes": squeeze(np.diff(offsets) // width), "data": pa.compress(data, "zstd", asbytes=True) if width == 1 else squeeze(data.view("<u4"))}


def _unpacked(packed: pa.StructScalar, width: int = 1) -> pa.Array:
    sizes = unsqueeze(packed["sizes"].as_py(), packed["n"].as_py())
    bounds, data = np.append(0, np.cumsum(sizes, dtype=np.int64)), packed["data"].as_py()
    return ragged(np.frombuffer(pa.decompress(data, int(bounds[-1]), "zstd"), np.uint8) if width == 1 else unsqueeze(data, int(bounds[-1])), bounds)


def encode_corpus(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array<int>) of every row, as the tokenizer encodes its whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file of the ``tokenizers`` library, readable
    on the driver. Special tokens are not added; those spelled out in a text get their ids, as
    the library does by default. Null and empty texts have no ids; ids of documents may be null or repeated.
    An empty table gives no rows. A text of any length is one block, as long as its bytes fit into a task.

    ``docs`` is read twice and has to come in the same order both times, as a table does; otherwise
    the job fails and asks for a written table.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    id_type, n_buckets = rows.schema["id"].dataType.simpleString(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = pa.struct([("n", pa.int32()), ("sizes", pa.binary()), ("data", pa.binary())])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, BLOCK):
            words = cut_words(batch.column("text"))[0].unique()
            dealt = _dealt(words, n_buckets)
            ends, words = np.searchsorted(np.sort(dealt), np.arange(n_buckets + 1)).tolist(), words.take(pa.array(np.argsort(dealt, kind="stable")))
            rows = [(bucket, _packed(words.slice(a, b - a))) for bucket, (a, b) in enumerate(pairwise(ends)) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), _sign(batch.column("text")))), pa.array([r[0] for r in rows], pa.int32()),
                pa.array([r[1] for r in rows], packed)], ["block", "bucket", "values"])
        release_memory()

    def word_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, BLOCK):
            words, bounds = cut_words(batch.column("text"))
            coded = words.dictionary_encode()
            dealt, n = _dealt(coded.dictionary, n_buckets), len(batch)
            yield pa.RecordBatch.from_arrays([
                pa.array([_sign(batch.column("text"))]), pa.array([len(dealt)], pa.int32()), pa.array([squeeze(dealt)]),
                pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("id")),
                pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(np.diff(bounds))),
                pa.array([squeeze(coded.indices.to_numpy())])], ["block", "n_distinct", "dealt", "docs", "sizes", "word_order"])
        release_memory()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(load_tokenizer(definition.value))
        for batch in batches:
            sizes = batch.column("values").field("n").to_numpy()
            groups = np.cumsum(sizes) // AT_ONCE  # the words of several blocks are encoded together
            for first, end in pairwise([*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(batch)]):
                some = batch.slice(first, end - first)
                coded = pa.concat_arrays([_unpacked(v) for v in some.column("values")]).dictionary_encode()
                ids, ends = memory.encode(coded.dictionary).take(coded.indices), np.append(0, np.cumsum(sizes[first:end])).tolist()
                yield pa.RecordBatch.from_arrays([some.column("block"), some.column("bucket"),
                                                  pa.array([_packed(ids.slice(a, b - a), 4) for a, b in pairwise(ends)], packed)], ["block", "bucket", "values"])
        release_memory()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, {}
        for batch in batches:
            for row in range(len(batch)):  # the words of a block come before its texts, bucket by bucket
                if batch.column("block")[row].as_py() != block:
                    block, held = batch.column("block")[row].as_py(), {}
                if batch.column("bucket")[row].is_valid:  # blocks of equal texts have sent the same words
                    held.setdefault(batch.column("bucket")[row].as_py(), _unpacked(batch.column("values")[row], 4))
                    continue
                n = batch.column("n_distinct")[row].as_py()
                if sum(map(len, held.values())) != n:
                    raise ValueError("the documents came in another order when read again; write them to a table first")
                place = np.empty(n, np.int64)
                place[np.argsort(unsqueeze(batch.column("dealt")[row].as_py(), n), kind="stable")] = np.arange(n)
                sizes = batch.column("sizes")[row].values.to_numpy()
                order = unsqueeze(batch.column("word_order")[row].as_py(), int(sizes.sum()))
                data, offsets = buffers(pa.concat_arrays([pa.array([], pa.large_binary()), *held.values()]).take(pa.array(place[order])))
                docs, bounds = batch.column("docs")[row].values, offsets[np.append(0, np.cumsum(sizes))] // 4
                values = pa.array(data.view(np.int32))
                for i in range(0, len(docs), 500):
                    some = bounds[i : i + 501]
                    lists = pa.ListArray.from_arrays(pa.array((some - some[0]).astype(np.int32)), values.slice(some[0], some[-1] - some[0]))
                    yield pa.RecordBatch.from_arrays([docs.slice(i, 500), lists], ["id", "ids"])
        release_memory()

    values = "values struct<n: int, sizes: binary, data: binary>"
    words = rows.mapInArrow(distinct_words, f"block long, bucket int, {values}")
    encoded = words.repartition("bucket").mapInArrow(encode, f"block long, bucket int, {values}")
    texts = rows.mapInArrow(word_order, f"block long, n_distinct int, dealt binary, docs array<{id_type}>, sizes array<long>, word_order binary")
    return (encoded.unionByName(texts, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.asc_nulls_last("bucket"))
            .mapInArrow(put_together, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(docs: DataFrame, ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids (array<int>), special tokens included.

    Every id is joined to its piece of text. Bytes that are no valid UTF-8 become U+FFFD; ids that
    the tokenizer does not have give nothing, and null or empty ids an empty text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = byte_pieces(definition.value)
        values, bounds = flat(ids)
        known = np.where((values >= 0) & (values < len(pieces)), values, len(pieces))
        data, offsets = buffers(pa.concat_arrays([pieces, pa.array([b""], pa.large_binary())]).take(pa.array(known)))
        texts = ragged(data, offsets[bounds])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())

    return decode(ids)


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of integer lists, and the bounds of each list among them (null: empty)."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Hash (lowercase hex) of token ids as little-endian unsigned 32-bit integers."""
    values, bounds = flat(ids)
    data = memoryview(np.ascontiguousarray(values.astype("<u4"))).cast("B")
    return pa.array([hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)])
