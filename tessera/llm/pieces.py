"""Texts cut into words that a tokenizer encodes on their own, for whole Arrow batches.

A word begins with the single space before it, if there is one. A byte-level or piece
tokenizer never joins text across such a space when it stands between two characters that
are not white space, so the ids of a text are those of its words in order. Where white space
touches white space, and around characters that some libraries take for it, nothing is cut.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words handed to a tokenizer at once.
AT_ONCE = 5_000


def _solid(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of characters that are surely not white space."""
    solid = (data > 32) & (data != 127)
    for lead in (0xC2, 0xE1, 0xE2, 0xE3):
        at = np.flatnonzero(data == lead)
        if not len(at):
            continue
        second, third = data[at + 1], data[np.minimum(at + 2, len(data) - 1)]
        blank = {0xC2: (second == 0x85) | (second == 0xA0), 0xE1: (second == 0x9A) | (second == 0xA0), 0xE3: (second == 0x80) & (third == 0x80),
                 0xE2: (second == 0x81) | ((second == 0x80) & ((third < 0x90) | ((third > 0xA7) & (third < 0xB0))))}[lead]
        solid[at[blank]] = False
        solid[at[blank] + (1 if lead == 0xC2 else 2)] = False
    return solid


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and the bounds of its values in them (null: empty)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run ``bounds[i]:bounds[i + 1]`` of ``values``."""
    at = np.ascontiguousarray(bounds * values.itemsize, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the bounds of each text among them (null and empty: none)."""
    data, offsets = buffers(texts)
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        solid = _solid(data)
        begins[1 : len(data) - 1] = (data[1:-1] == 32) & solid[:-2] & solid[2:]
    begins[np.maximum(offsets[1:] - 1, 0)] = False  # a space that ends a text belongs to its last word
    begins[offsets] = True
    starts = np.flatnonzero(begins[: len(data)])
    return ragged(data, np.append(starts, len(data))), np.searchsorted(starts, offsets)


def text_blocks(batches: Iterator[pa.RecordBatch], size: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text is taken on its own."""
    for batch in batches:
        offsets, i = buffers(batch.column(text))[1], 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


@lru_cache(2)
def load_tokenizer(definition: str, special: bool = True):
    """A tokenizer of the ``tokenizers`` library, kept by the worker process for later tasks.

    With ``special``, special tokens spelled out in a text get their own ids, as the library does by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words (unsigned, 32 bits), and the bounds of each word among them."""
    words = words.cast(pa.large_string())
    ids, sizes = array("I"), array("q", [0])
    for i in range(0, len(words), AT_ONCE):
        for found in tokenizer.encode_batch(words.slice(i, AT_ONCE).to_pylist(), add_special_tokens=False):
            own = found.ids
            ids.extend(own)
            sizes.append(len(own))
    return np.frombuffer(ids, np.uint32) if ids else np.empty(0, np.uint32), np.cumsum(np.frombuffer(sizes, np.int64))


class WordMemory:
    """Encodes words and remembers the ids of up to ``limit`` of them, the frequent ones first."""

    def __init__(self, tokenizer, limit: int = 1_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array([], pa.large_binary())

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, as the bytes of unsigned 32-bit integers."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        ids = pa.concat_arrays([self.ids, ragged(*encode_words(self.tokenizer, new))])
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[at.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self.ids), len(ids))
        found = ids.take(pa.array(place))
        kept = len(self.words) if len(ids) <= self.limit else min(len(self.words), self.limit // 2)  # frequent words were met first
        self.words = pa.concat_arrays([self.words.slice(0, kept), new.slice(0, self.limit - kept)])
        self.ids = pa.concat_arrays([ids.slice(0, kept), ids.slice(len(ids) - len(new), self.limit - kept)])
        return found


def encode_texts(memory: WordMemory, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts (unsigned, 32 bits) and the bounds of each text among them."""
    words, bounds = cut_words(texts)
    coded = words.dictionary_encode()
    data, offsets = buffers(memory.encode(coded.dictionary).take(coded.indices))
    return data.view(np.uint32), offsets[bounds] // 4


@lru_cache(2)
def byte_pieces(definition: str) -> pa.Array:
    """The bytes of every id of a byte-level tokenizer, by id; an id that is not in use has none."""
    tokenizer = load_tokenizer(definition)
    # Byte-level files spell the printable bytes as themselves and the others, in order, as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces: list[bytes] = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = added[i] if i in added else bytes(spelled[c] for c in piece)
    return pa.array(pieces, pa.large_binary())
