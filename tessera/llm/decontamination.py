"""Benchmark decontamination: finds and removes passages of test items in training texts.

The normalised words of the items form a generalised suffix automaton. A document's words
are streamed through it; at each word the automaton knows the longest run of words ending
there that also occurs in some item, which tells the windows that end there and their items.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import free_name, own_columns
from tessera.workspace import cut_lineage

#: Words of test items in one automaton. More items are matched in further passes over the documents.
BLOCK_WORDS = 200_000

#: Words are runs of letters, digits and bytes of other alphabets; A-Z count as a-z.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
OVERLAP = "struct<n_words:long,n_hit:long,spans:array<struct<start:int,end:int>>,item_ids:array<string>>"
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("item_ids", pa.list_(pa.string()))])


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A window is ``window`` consecutive words of an item, or all of an item that has fewer.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        order = sorted(range(len(self.next)), key=self.length.__getitem__)
        #: The suffix state that holds the last ``window`` words; the nearest one that is a short item.
        self.top, self.near = [0] * len(order), [0] * len(order)
        self.items: dict[int, set[str | None]] = {}
        short = set()
        for name, words in sequences:
            state = 0
            for k, word in enumerate(words, 1):
                state = self.next[state][word]
                if k >= window:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    self.items.setdefault(state, set()).add(name)
            if 0 < len(words) < window:
                short.add(state)
                self.items.setdefault(state, set()).add(name)
        for s in order[1:]:
            self.top[s] = s if self.length[self.link[s]] < window else self.top[self.link[s]]
            self.near[s] = s if s in short else self.near[self.link[s]]
        self.shortest = min([window, *(len(words) for _, words in sequences if words)])

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` whose longest run is one word longer than ``state``'s."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, at = self._add(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(at, word)
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged spans of words covered by windows, and the items those windows come from."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        ids = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        edge = np.diff(np.concatenate([[0], ids >= 0, [0]]).astype(np.int8))
        for begin, end in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist(), strict=True):
            if end - begin < self.shortest:
                continue
            state = length = 0
            for i, word in enumerate(ids[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word not in self.next[state]:
                    continue
                state, length, covered = self.next[state][word], length + 1, 0
                if length >= self.window:
                    covered = self.window
                    found |= self.items[self.top[state]]
                near = self.near[state]
                while near:
                    if self.length[near] <= length:
                        covered = max(covered, self.length[near])
                        found |= self.items[near]
                    near = self.near[self.link[near]]
                if covered:
                    start = i - covered
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, found


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``BLOCK_WORDS`` words; a longer item is cut into overlapping parts."""
    held, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for name, text in rows.toLocalIterator():
        words = normalised_words((text or "").encode())
        for i in range(0, max(1, len(words) - window + 1), BLOCK_WORDS):
            part = words[i : i + BLOCK_WORDS + window - 1]
            if size and size + len(part) > BLOCK_WORDS:
                yield ItemAutomaton(held, window)
                held, size = [], 0
            held.append((name, part))
            size += len(part)
    yield ItemAutomaton(held, window)


def find_overlaps(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10, into: str = "overlap",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Adds the column ``into`` (see ``OVERLAP``) to every document.

    ``n_words`` counts normalised words, ``spans`` are the merged runs of words covered by a
    window of some item, ``n_hit`` their words, ``item_ids`` the items with such a window,
    sorted as strings. Null and empty texts have no words; items without words match
    nothing; an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c != into]
    for k, automaton in enumerate(_blocks(items, item_id, item_text, window)):
        held = spark.sparkContext.broadcast(automaton)
        if k == 0:
            docs = docs.select(*others, F.arrow_udf(_scan(held), OVERLAP)(_text(text_col)).alias(into))
        else:  # written in between, so that a task holds one automaton at a time
            docs = cut_lineage(docs)
            docs = docs.select(*others, F.arrow_udf(_scan_again(held), OVERLAP)(_text(text_col), into).alias(into))
    return docs


def _text(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def _scan(held: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([_overlap(held.value, text.as_py(), [], []) for text in texts.cast(pa.binary())], _ARROW)

    return scan


def _scan_again(held: Broadcast) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), earlier.to_pylist(), strict=True)
        return pa.array([_overlap(held.value, text.as_py(), [(s["start"], s["end"]) for s in known["spans"]], known["item_ids"])
                         for text, known in rows], _ARROW)

    return scan


def _overlap(automaton: ItemAutomaton, text: bytes, spans: list[tuple[int, int]], item_ids: list[str]) -> dict:
    words = normalised_words(text)
    more, found = automaton.matches(words)
    merged: list[list[int]] = []
    for start, end in sorted([*spans, *more]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in merged),
            "spans": [{"start": a, "end": b} for a, b in merged], "item_ids": sorted({*found, *item_ids} - {None})}


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10,
                  max_words: int = 0, max_coverage: float = 0.5) -> DataFrame:
    """Cuts the passages of test items out of the texts; the columns stay the same.

    A span of more than ``max_words`` covered words is cut, from its first word to its last. A
    document of which more than ``max_coverage`` of the words are covered is dropped. All
    other documents keep their text to the byte, nulls included.
    """
    name = free_name(docs, "test item overlap")
    found = find_overlaps(docs, items, text_col, window, into=name)
    overlap = F.col(f"`{name}`")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_cut(text.as_py(), [(s["start"], s["end"]) for s in found.as_py() if s["end"] - s["start"] > max_words]) if text.is_valid else None
                         for text, found in zip(texts.cast(pa.binary()), spans, strict=True)], pa.string())

    # Only texts with something to cut are sent to the function.
    hit = F.when(overlap["n_hit"] > max_words, _text(text_col))
    return (found.where(overlap["n_hit"] <= max_coverage * overlap["n_words"])
            .withColumn(text_col, F.coalesce(cut(hit, overlap["spans"]), F.col(f"`{text_col}`")))
            .select(*own_columns(docs)))


def _cut(text: bytes, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text.decode()
    words = list(re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES)))
    edges = [0, *(x for a, b in spans for x in (words[a].start(), words[b - 1].end())), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
