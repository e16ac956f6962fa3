"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from the shape of its text, gated
attention weighs the passages, and the weighted mean decides. Only documents have labels;
which passages matter is learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import release_memory

#: Bytes of a passage.
PASSAGE = 400
#: Bytes of text encoded at once.
CHUNK = 1 << 20
HIDDEN, GATES = 24, 12

#: Kinds of bytes: small letter, capital, digit, space, line break or control, stop, other mark, other alphabet.
_KIND = np.full(256, 6, np.int64)
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 0, 1, 2
_KIND[:32], _KIND[32], _KIND[128:] = 4, 3, 7
_KIND[[ord(c) for c in ".,;:"]] = 5
SHAPES = 8**3


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features of passages, first passage of each document) for a run of documents at a time.

    The features are the square roots of the shares of each three-byte shape. Every document
    has a passage; that of an empty one is all zero.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK, "right")) - 1)
        kind, begin = _KIND[data[offsets[i] : offsets[j]]], offsets[i:j] - offsets[i]
        length = np.diff(offsets[i : j + 1])
        count = np.maximum(1, -(-length // PASSAGE))
        first = np.concatenate([[0], np.cumsum(count)])
        doc = np.repeat(np.arange(j - i), length)
        passage = first[doc] + (np.arange(len(kind)) - begin[doc]) // PASSAGE
        shape = kind * 64
        shape[:-1] += kind[1:] * 8
        shape[:-2] += kind[2:]
        found = np.bincount(passage * SHAPES + shape, minlength=first[-1] * SHAPES).reshape(-1, SHAPES)
        total = np.maximum(found.sum(1, keepdims=True), 1)
        yield np.sqrt(found / total).astype(np.float32), first[:-1]
        i = j


class AttentionModel:
    """Gated attention over encoded passages, with a logistic output."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        start = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encode": start(SHAPES, HIDDEN), "tanh": start(HIDDEN, GATES), "gate": start(HIDDEN, GATES),
                        "attend": start(GATES, 1), "out": start(HIDDEN, 1), "bias": np.zeros((1, 1), np.float32)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w, sizes = self.weights, np.diff(np.append(first, len(x)))
        h = np.tanh(x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        energy = (t * g) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes, 0))
        a = energy / np.repeat(np.add.reduceat(energy, first), sizes, 0)
        z = np.add.reduceat(a * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))
        return h, t, g, a, z, p

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)[-1][:, 0].astype(np.float64)

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(np.append(first, len(x)))
        h, t, g, a, z, p = self._forward(x, first)
        d = (p - label[:, None]) / len(first)
        dz = np.repeat(d @ w["out"].T, sizes, 0)
        through = (dz * h).sum(1, keepdims=True)
        de = a * (through - np.repeat(np.add.reduceat(a * through, first), sizes, 0))
        dt, dg = de @ w["attend"].T * g * (1 - t * t), de @ w["attend"].T * t * g * (1 - g)
        dh = (a * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "tanh": h.T @ dt, "gate": h.T @ dg, "attend": (t * g).T @ de,
                "out": z.T @ d, "bias": d.sum(0, keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 200, rate: float = 0.01) -> None:
        """Adam over shuffled batches of bags."""
        r = np.random.default_rng(1)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = r.permutation(len(bags))
            for part in np.array_split(order, max(1, len(bags) // batch)):
                step += 1
                first = np.cumsum([0, *(len(bags[i]) for i in part[:-1])])
                for k, d in self._gradients(np.concatenate([bags[i] for i in part]), first, labels[part]).items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.001 * (d * d - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def _text(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("text", F.coalesce(F.col(name).cast("string"), F.lit("")))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          usable: Column | None = None, max_documents: int = 4000) -> AttentionModel:
    """Fits the model on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``usable`` restricts the rows of ``labels`` that may be learned from. Null labels are left
    out. Without two different labels the model stays at its start and its scores mean nothing.
    """
    known = labels.where(F.col(label_col).isNotNull() & (F.lit(True) if usable is None else usable))
    chosen = (known.groupBy(id_col).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_documents))
    # At most max_documents short rows.
    rows = (_text(docs, text_col).select(id_col, "text").join(F.broadcast(chosen), id_col)
            .groupBy(id_col).agg(F.min("text").alias("text"), F.first("label").alias("label"))
            .select(F.xxhash64(id_col).alias("place"), "text", "label"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x, first in passages(batch.column("text")):
                bags = np.split((x * 255).astype(np.uint8), first[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place").slice(at, len(bags)), pa.array([b.tobytes() for b in bags]), batch.column("label").slice(at, len(bags))],
                    ["place", "bag", "label"])
                at += len(bags)

    model, bags = AttentionModel(), rows.mapInArrow(encode, "place long, bag binary, label double").toArrow().sort_by("place")
    label = bags["label"].to_numpy().astype(np.float32)
    if len(np.unique(label)) > 1:
        model.fit([np.frombuffer(b.as_py(), np.uint8).reshape(-1, SHAPES).astype(np.float32) / 255 for b in bags["bag"]], label)
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that a document is of good quality. Null text counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.empty(0), *(held.value.score(x, first) for x, first in passages(texts))])
        release_memory()
        return pa.array(scores)

    return docs.withColumn(into, score(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))))
