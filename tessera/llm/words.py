"""Hashes of words and word n-grams for whole Arrow batches, computed with NumPy.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Hashes are 64 bits wide and depend on the content only,
so tasks on different machines agree.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\v\f\r"
#: Bytes of text hashed at once; a longer document is taken on its own.
CHUNK = 1 << 20


def release_memory() -> None:
    """Gives freed memory back to the system, as a Python worker lives on for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task derives from a batch stays small."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)
        del batch
        release_memory()


_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[list(WHITE)] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_BASE = int(_rng.integers(1, 1 << 63)) | 1
_BLANK = np.zeros(256, bool)
_BLANK[list(WHITE)] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive documents: document ``first + i`` holds words ``bounds[i]:bounds[i+1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams that begin at each word, and whether each lies in one document."""
        h = ngram_hashes(self.hashes, n)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(h)]
        return h, np.arange(len(h)) + n <= ends


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring hashes, joined by repeated doubling."""
    if len(h) < n:
        return h[:0]
    done, out, width, part = 0, None, 1, h
    while True:
        if n & width:
            piece = part[done:]
            out = piece if out is None else out[: len(piece)] * np.uint64(pow(_BASE, width, 1 << 64)) + piece
            done += width
        if done == n:
            return mix(out[: len(h) - n + 1])
        part = part[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
        width *= 2


def _hash(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool) -> Words:
    solid = ~_BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = solid[inner]  # a document boundary ends a word
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(first, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    table = (_BYTE_LOWER if lower else _BYTE)[data]
    far = place >= len(_PLACE)
    weight = _PLACE[place & (len(_PLACE) - 1)]
    if far.any():  # words beyond 4096 bytes: the weight also depends on the round
        weight = np.where(far, mix(weight + (place // len(_PLACE)).astype(np.uint64)) | np.uint64(1), weight)
    return Words(first, mix(np.add.reduceat(table * weight, starts)), np.searchsorted(starts, offsets))


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a string column, in order, for a chunk of documents at a time (null: no words)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK, "right")) - 1)
        yield _hash(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i, lower)
        i = j
