"""Remove passages that an earlier document, or an earlier place, already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.exchange import ask_corpus, first_holder
from panelcast.llm.words import hash_words, inside, roll, split_words


def _windows(texts: list, window: int):
    """Words, text starts, positions of the windows and their hashes."""
    words, starts = split_words(texts)
    at = inside(starts, window)
    hashes = hash_words(words)
    return words, starts, at, roll(hashes, window)[at]


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Drop each word covered by a window of ``window`` words that also starts earlier.

    Every window of consecutive words is hashed (Rabin-Karp over 64-bit word hashes)
    and the hashes are counted over the corpus. A window is repeated when the same
    words start in a document with a smaller id, or earlier in the same document;
    windows are judged on the input. Overlapping repeated windows merge into
    maximal intervals, which are removed.

    Returns ``id_col``, ``n_words``, ``n_removed``, ``removed`` (intervals of word
    positions, end exclusive) and ``text_col``, the kept words joined by one space.
    Null and empty texts have no words and give an empty text. Rows with equal ids
    are ordered by text, and null ids come last. Other columns are left out.
    """

    def ask(texts: list):
        return np.unique(_windows(texts, window)[3]), None

    def use(ids: list, texts: list, first_here: np.ndarray) -> dict:
        words, starts, at, hashes = _windows(texts, window)
        earliest = np.unique(hashes, return_index=True)[1]
        new = np.zeros(len(at), dtype=bool)
        new[earliest] = first_here == 1
        steps = np.zeros(len(words) + 1, dtype=np.int32)
        steps[at[~new]] += 1
        steps[at[~new] + window] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        kept, removed = [], []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            cut = gone[a:b]
            if not cut.any():
                kept.append(b" ".join(words[a:b]).decode())
                removed.append([])
                continue
            edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist()
            removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(b" ".join([words[a + i] for i in np.flatnonzero(~cut)]).decode())
        n_gone = np.concatenate([[0], np.cumsum(gone)])
        return {id_col: pa.array(ids, pa.int64()), "n_words": np.diff(starts),
                "n_removed": n_gone[starts[1:]] - n_gone[starts[:-1]],
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()),
                                                                 ("end", pa.int32())]))),
                text_col: pa.array(kept, pa.string())}

    return ask_corpus(docs, ask, first_holder, use,
                      f"`{id_col}` long, n_words long, n_removed long, "
                      f"removed array<struct<start: int, end: int>>, `{text_col}` string",
                      id_col, text_col)
