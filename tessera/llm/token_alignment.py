"""How the tokens of two tokenizers lie on each other, over a whole corpus.

Equal texts are brought together first, so that each distinct text is tokenized and aligned
once, however many documents hold it. Two tokens are linked where their bytes overlap; the
byte offsets at which tokens of both tokenizers end cut a text into groups. Blocks of texts list
their distinct pairs of linked tokens with the number of documents that hold them, these are summed over
the corpus, and the sums go back to the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.pieces import AT_ONCE, buffers, byte_pieces, cut_words, encode_words, load_tokenizer, ragged, text_blocks
from tessera.llm.token_ids import read_definition, squeeze, unsqueeze
from tessera.llm.words import release_memory
from tessera.workspace import materialize, run_dir

#: Bytes of text in a block.
BLOCK = 8 << 20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


@lru_cache(1)
def _piece_model(model: bytes):
    """A sentencepiece tokenizer and the bytes of each of its pieces."""
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    pieces = [bytes([int(name[3:5], 16)]) if tokenizer.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return tokenizer, pa.array(pieces, pa.large_binary())


def _piece_ids(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`encode_words`; the tokenizer puts a space before each text itself, so that of the word goes."""
    ids: list[np.ndarray] = []
    sizes = [np.zeros(1, np.int64)]
    for i in range(0, len(words), AT_ONCE):
        found = tokenizer.encode([w[1:].decode() for w in words.slice(i, AT_ONCE).to_pylist()], num_threads=1)
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((x for own in found for x in own), np.uint32, int(sizes[-1].sum())))
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum(np.concatenate(sizes))


def _per_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each run of values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class AlignedWords:
    """The aligned tokens of words that all begin with a space. Words whose tokens don't spell them are not ``sound``."""

    def __init__(self, words: pa.Array, a: tuple, b: tuple):
        ends, sides = buffers(words)[1], []
        self.sound = np.ones(len(words), bool)
        for ids, bounds, pieces in (a, b):
            spelled, offsets = buffers(pieces.take(pa.array(ids)))
            self.sound &= pc.equal(ragged(spelled, offsets[bounds]), words).to_numpy(zero_copy_only=False)
            sides.append((ids, bounds, np.diff(offsets)))
        length = np.where(self.sound, np.diff(ends), 0)
        ends = np.cumsum(length)
        at, names = [], []
        for ids, bounds, sizes in sides:
            used = np.repeat(self.sound, np.diff(bounds))
            names.append(ids[used])
            at.append(np.cumsum(sizes[used]))
        (a_ids, b_ids), (a_ends, b_ends) = names, at
        # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
        link_ends = np.union1d(a_ends, b_ends)
        a_link, b_link = np.searchsorted(a_ends, link_ends), np.searchsorted(b_ends, link_ends)
        self.links = a_ids[a_link].astype(np.int64) << 32 | b_ids[b_link]
        shared = link_ends[(a_ends[a_link] == link_ends) & (b_ends[b_link] == link_ends)]
        within = lambda e: np.concatenate([[0], np.searchsorted(e, ends, "right")])
        self.bounds = {"n_a": within(a_ends), "n_b": within(b_ends), "n_groups": within(shared), "n_links": within(link_ends)}

        # Each id is written with the mark that follows it: a comma, a bar after the last of A, a semicolon after the last of B.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        marked, order = np.zeros(len(a_ids) + len(b_ids), np.int64), np.zeros(len(a_ids) + len(b_ids), np.int64)
        a_at = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
        b_at = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")
        marked[a_at], marked[b_at] = last(a_group), 2 * last(b_group)
        order[a_at], order[b_at] = a_ids, b_ids
        data, offsets = buffers(_written(int(order.max(initial=0)) // 10_000 + 1).take(pa.array(3 * order + marked)))
        self.groups = ragged(data, offsets[self.bounds["n_a"] + self.bounds["n_b"]])


@lru_cache(4)
def _written(ten_thousands: int) -> pa.Array:
    """Every id with each of the three marks."""
    return pa.array([f"{i}{mark}".encode() for i in range(ten_thousands * 10_000) for mark in ",|;"], pa.large_binary())


def align_corpus(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of how a byte-level tokenizer (A) and a sentencepiece one (B) cut each text, which both see after a space.

    ``byte_tokenizer`` and ``piece_tokenizer`` are paths readable on the driver. Special tokens spelled
    out in a text are plain text. Returns for each row ``id_col`` and

    - ``n_a``, ``n_b``: its tokens; ``n_groups``: groups between common ends; ``n_links``: pairs of tokens that overlap;
    - ``n_best``: links whose pair of ids is held by the most documents of all pairs with the same A id, ties included;
    - ``count_sum``: the sum over its links of the documents that hold the pair;
    - ``groups_sha256``: hash of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of A or B do not spell exactly, have no tokens: all
    numbers are 0 and the hash is empty text. Repeated rows count as often as they occur. An empty table gives
    no rows. A very long text is a block of its own and has to fit into a task, with some 30 times its bytes.
    """
    spark = docs.sparkSession
    with open(piece_tokenizer, "rb") as f:
        files = spark.sparkContext.broadcast((read_definition(byte_tokenizer), f.read()))
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    sign = F.unhex(F.sha2("text", 256)).alias("sign")
    distinct = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(sign, "text", "copies")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = files.value
        a_tokenizer, (b_tokenizer, b_pieces) = load_tokenizer(definition, special=False), _piece_model(model)
        for number, batch in enumerate(text_blocks(batches, BLOCK)):
            spaced = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), batch.column("text").cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()))
            words, bounds = cut_words(spaced)
            coded = words.dictionary_encode()
            own, order = coded.dictionary, coded.indices.to_numpy()
            del words, coded, spaced
            aligned = AlignedWords(own, (*encode_words(a_tokenizer, own), byte_pieces(definition)), (*_piece_ids(b_tokenizer, own), b_pieces))
            sound = _per_run(~aligned.sound[order], bounds) == 0
            measures = {name: np.where(sound, _per_run(np.diff(aligned.bounds[name])[order], bounds), 0) for name in MEASURES}
            groups, ends = buffers(aligned.groups.take(pa.array(order)))
            data, ends = memoryview(groups), ends[bounds]
            hashes = [hashlib.sha256(data[a : b - 1]).hexdigest() if ok else ""
                      for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), sound.tolist(), strict=True)]
            del groups, data

            pairs, numbers = np.unique(aligned.links, return_inverse=True)
            kept = np.repeat(sound, np.diff(bounds))
            links = buffers(ragged(numbers.astype(np.uint32), aligned.bounds["n_links"]).take(pa.array(order[kept])))[0].view(np.uint32)
            in_text = np.repeat(np.arange(len(batch)), measures["n_links"])
            held = np.unique(in_text * len(pairs) + links)  # each pair once for each text
            documents = np.zeros(len(pairs), np.int64)
            np.add.at(documents, held % max(1, len(pairs)), batch.column("copies").to_numpy()[held // max(1, len(pairs))])
            whole = lambda values, kind=None: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() << 32 | number]),
                pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("sign")), *(whole(measures[name]) for name in MEASURES), whole(hashes, pa.string()),
                pa.array([squeeze(links)], pa.binary()), whole((pairs >> 32).astype(np.int32)), whole((pairs & 0xFFFFFFFF).astype(np.int32)), whole(documents)],
                ["block", "signs", *MEASURES, "hashes", "links", "a", "b", "documents"])
        release_memory()

    lists = ", ".join(f"{name} array<long>" for name in MEASURES)
    blocks = materialize(distinct.mapInArrow(align, f"block long, signs array<binary>, {lists}, hashes array<string>, links binary, "
                                             "a array<int>, b array<int>, documents array<long>"), run_dir(spark, "aligned-texts"))
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = (pairs.where("documents > 0").groupBy("a", "b").agg(F.sum("documents").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a"))))  # as many rows as B has ids, at most
    answers = (pairs.join(counts, ["a", "b"]).groupBy("block")
               .agg(F.collect_list(F.struct("place", "count", "best")).alias("found")).select("block", "found.place", "found.count", "found.best"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                n_links = block["n_links"].values.to_numpy()
                links = unsqueeze(block["links"].as_py(), int(n_links.sum()))
                bounds = np.concatenate([[0], np.cumsum(n_links)])
                sums = []
                for name in ("best", "count"):
                    by_pair = np.zeros(int(links.max(initial=0)) + 1, np.int64)
                    if block["place"].is_valid:
                        by_pair[block["place"].values.to_numpy()] = block[name].values.to_numpy(zero_copy_only=False)
                    sums.append(pa.array(_per_run(by_pair[links], bounds)))
                yield pa.RecordBatch.from_arrays([block["signs"].values, *(block[name].values for name in MEASURES), *sums, block["hashes"].values],
                                                 ["sign", *MEASURES, "n_best", "count_sum", "groups_sha256"])
        release_memory()

    numbers = [*MEASURES, "n_best", "count_sum"]
    measured = (blocks.select("block", "signs", *MEASURES, "hashes", "links").join(answers, "block", "left")
                .mapInArrow(measure, f"sign binary, {', '.join(f'{name} long' for name in numbers)}, groups_sha256 string"))
    return rows.select("id", sign).join(measured, "sign", "left").select(
        F.col("id").alias(id_col), *(F.coalesce(name, F.lit(0)).alias(name) for name in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
