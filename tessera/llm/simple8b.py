"""Word-aligned packing of unsigned integers.

Each 64-bit word starts with a 4-bit selector that says how many values of which width
fill its other 60 bits. Values of more than 60 bits go to a separate list of escapes; their
word holds the position in that list, so every word can be decoded on its own and a whole
array is decoded with a few NumPy operations per selector.
"""

from __future__ import annotations

import numpy as np

#: Values in a word and bits of each, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escapes) of an array of unsigned integers below 2**64."""
    n = len(values)
    padded = np.concatenate([values.astype(np.uint64), np.zeros(60, np.uint64)])
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.int8)
    widest = {1: bits}  # by run length: the widest value of the run that starts here
    for span in (1, 2, 4, 8, 16):
        widest[2 * span] = np.maximum(widest[span][:-span], widest[span][span:])
    selector = np.full(n, ESCAPE, np.int8)
    for s in range(len(LAYOUTS) - 1, -1, -1):
        count, width = LAYOUTS[s]
        span = 1 << (count.bit_length() - 1)
        run = np.maximum(widest[span][:n], widest[span][count - span : count - span + n])
        selector[run <= width] = s
    step, at, i = _COUNTS[selector].tolist(), [], 0
    while i < n:
        at.append(i)
        i += step[i]
    at = np.array(at, np.int64)
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        here = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[here] |= np.arange(len(here), dtype=np.uint64)
            continue
        count, width = LAYOUTS[s]
        for k in range(count):
            words[here] |= padded[at[here] + k] << np.uint64(k * width)
    return words, padded[at[chosen == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of packed words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selector])
    out = np.zeros(max(int(ends[-1]) if len(ends) else 0, n), np.uint64)
    begins = ends - _COUNTS[selector]
    for s in np.unique(selector):
        here = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[begins[here]] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        count, width = LAYOUTS[s]
        for k in range(count):
            out[begins[here] + k] = (words[here] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out[:n]
