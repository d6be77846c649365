"""Score documents with a language model counted on all the other documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.exchange import ask_corpus, total_count
from panelcast.llm.words import BASE, WORD, hash_words, inside, roll, split_words

def _grams(texts: list, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Where texts start among the words, the last word of each n-gram for each length up to
    ``order``, and the n-grams' keys, the shortest first."""
    words, starts = split_words(texts)
    hashes = hash_words(words)
    ends, keys = [], []
    for n in range(1, order + 1):
        first = inside(starts, n)
        ends.append(first + n - 1)
        # the length is part of the key: a word and a pair may roll to the same hash
        keys.append((roll(hashes, n)[first] + np.uint64(n)) * BASE)
    return starts, ends, np.concatenate(keys)


def score_documents(docs: DataFrame, backoff: float = 0.4, order: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Stupid-backoff scores of every document, from n-grams of up to ``order`` words.

    N-grams are counted over the whole corpus in tables partitioned by hash; each
    document's n-grams meet their counts there. A document's own counts are subtracted, so
    it is scored by what the others say: a word scores ``count(history, word) /
    count(history)`` with the longest history, of up to ``order - 1`` words, that another
    document continues in the same way, times ``backoff`` for each word the history had to
    be cut by. Without any history the score is ``count(word) / all words``, and a word that
    no other document has counts as seen once.

    Half of each key travels to the counts. An n-gram shares its half with another one of
    its table, and their counts, with a chance of about 1 in 50,000 at a gigabyte of text,
    which grows with the square root of the corpus.

    Returns ``id_col``, ``n_words``, ``n_backed_off`` (words whose history was cut),
    ``log_score`` (sum of natural logs) and ``mean_log_score``. Null and empty texts have no
    words, a sum of 0 and a null mean. Copies support each other, so near-duplicates score
    high: remove those first. Other columns are left out.
    """
    docs = docs.select(id_col, text_col)
    total = docs.agg(F.sum(F.regexp_count(text_col, F.lit(WORD)))).first()[0] or 1

    def ask(texts: list):
        return np.unique(_grams(texts, order)[2], return_counts=True)

    def use(ids: list, texts: list, counts: np.ndarray) -> dict:
        starts, ends, keys = _grams(texts, order)
        which = np.unique(keys, return_inverse=True)[1]
        doc = np.repeat(np.arange(len(texts)), np.diff(starts))
        _, mine, own = np.unique(np.concatenate([doc[e] for e in ends]) * (len(counts) + 1) + which,
                                 return_inverse=True, return_counts=True)
        others = np.split(counts[which].astype(np.int64) - own[mine], np.cumsum([len(e) for e in ends])[:-1])
        score = np.log(np.maximum(others[0], 1) / total)
        cut = np.zeros(len(doc), dtype=bool)
        shorter = others[0]
        for last, n in zip(ends[1:], others[1:]):
            score[last] += math.log(backoff)
            cut[last] = n == 0
            seen = last[n > 0]
            score[seen] = np.log(n[n > 0] / np.maximum(shorter[seen - 1], n[n > 0]))
            shorter = np.zeros(len(doc), dtype=np.int64)
            shorter[last] = n
        n_words = np.diff(starts)
        sums = np.bincount(doc, weights=score, minlength=len(texts)).astype(float)
        return {id_col: pa.array(ids, pa.int64()), "n_words": n_words,
                "n_backed_off": np.bincount(doc, weights=cut, minlength=len(texts)).astype(np.int64),
                "log_score": sums, "mean_log_score": pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)}

    return ask_corpus(docs, ask, total_count, use,
                      f"`{id_col}` long, n_words long, n_backed_off long, log_score double, "
                      "mean_log_score double", id_col, text_col, key_type=np.uint32, in_order=True)
