"""Words, their hashes and their n-grams, as whole-array numpy work.

A word is a run of characters other than space and the ASCII controls 9 to 13,
which is exactly what ``bytes.split()`` gives on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow.compute as pc
from pandas.util import hash_array

#: Regular expression of one word, for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Odd multiplier of the polynomial hash over word hashes, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and where each text's words begin.

    The second result has one entry more than there are texts; a null text has
    no words.
    """
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        if text:
            words.extend(text.encode("utf-8", "replace").split())
        starts.append(len(words))
    return words, np.array(starts, dtype=np.int64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes on every machine."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    return hash_array(cells, categorize=False)


def roll(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= BASE
        out += hashes[k:k + n]
    return out


def inside(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a run of ``width`` words stays within one text."""
    total = int(starts[-1])
    ok = np.ones(max(total - width + 1, 0), dtype=bool)
    for back in range(1, width):
        at = starts[1:-1] - back
        at = at[(at >= 0) & (at < len(ok))]
        ok[at] = False
    return np.flatnonzero(ok)


def portions(table, text_col: str, limit: int = 1 << 22):
    """Slices of an Arrow table or batch with about ``limit`` bytes of text each, so
    that a batch of long texts doesn't fill a worker's memory with words."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table[text_col]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < table.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(int(np.searchsorted(sizes, done + limit, "right")), at + 1)
        yield table.slice(at, to - at)
        at = to
