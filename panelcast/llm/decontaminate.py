"""Find passages of benchmark items in documents, small edits included.

Comparing every item with every place of every document by edit distance is out of
reach, so candidates come from hashing:

* The CGK embedding walks over a text and at each step writes the word it stands on;
  a random bit, a function of the step and the word, says whether it moves on. Two
  texts at a small edit distance fall back into step after each edit, so their
  embeddings differ in few places: edit distance becomes Hamming distance.
* Bit-sampling LSH compares a few random places of the embeddings. It is repeated with
  new walks and places until similar texts collide with the wanted probability.
* What collides is checked by its exact edit distance.

Only windows of a document that could hold an item at all are embedded: ``e`` edits
leave all but ``2 * e`` of an item's word pairs whole, so a window needs that many
pairs that occur in items of its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import hash_words, inside, portions, roll, split_words
from panelcast.session import job_dir

#: Places of the embedding that one repetition compares.
SAMPLED = 3
#: Item lengths in one group differ by at most this factor.
SPREAD = 1.25
#: Words from one window to the next. A passage that begins between two looks like one
#: with a word more or less, which the embedding bears.
STRIDE = 3
#: Benchmark text that one pass over the documents looks for, in bytes.
PASS_BYTES = 8 << 20
#: Bits of the table that tells which word pairs a group of items has.
PAIR_BITS = 22


@dataclass
class ItemGroup:
    """Items of about the same length, and their sampled embeddings."""

    ids: list[int]
    words: list[np.ndarray]
    width: int          # words of each window that are embedded: the shortest item's
    edits: int          # most edits allowed in any item of the group
    pairs: np.ndarray   # whether some item has a pair of words with this hash
    signatures: list[tuple[np.ndarray, np.ndarray]]  # for each repetition: sorted, and whose


def _pairs(words: np.ndarray) -> np.ndarray:
    return (roll(words, 2) >> np.uint64(64 - PAIR_BITS)).astype(np.int32)


def embed(windows: np.ndarray, width: int, repeat: int) -> np.ndarray:
    """Signatures of windows (a row of word hashes each) under one random walk.

    The walk takes two steps for each word, so on average it ends with the window.
    """
    random = np.random.default_rng(repeat)
    steps = 2 * width
    turns = random.integers(0, 2**63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sampled = set(random.choice(steps, min(SAMPLED, steps), replace=False).tolist())
    at = np.zeros(len(windows), dtype=np.int64)
    row = np.arange(len(windows))
    padded = np.concatenate([windows[:, :width], np.zeros((len(windows), 1), np.uint64)], axis=1)
    out = np.full(len(windows), repeat, dtype=np.uint64)
    for step in range(steps):
        word = padded[row, at]
        if step in sampled:
            out = (out ^ word) * turns[step]
            out ^= out >> np.uint64(29)
        at = np.minimum(at + ((word * turns[step]) >> np.uint64(63)).astype(np.int64), width)
    return out


def edit_distances(item: np.ndarray, spans: np.ndarray,
                   anywhere: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``spans`` the smallest edit distance between ``item`` and a part
    of the row, and where that part ends; without ``anywhere`` it begins with the row."""
    along = np.arange(spans.shape[1] + 1, dtype=np.int32)
    cost = np.broadcast_to(0 if anywhere else along, (len(spans), len(along))).astype(np.int32)
    for i, word in enumerate(item, 1):
        new = np.empty_like(cost)
        new[:, 0] = i
        new[:, 1:] = np.minimum(cost[:, 1:] + 1, cost[:, :-1] + (spans != word))
        cost = np.minimum.accumulate(new - along, axis=1) + along
    best = cost.argmin(axis=1)
    return cost[np.arange(len(cost)), best], best


#: Items to look for as they are, by their number of words: sorted hashes, and the ids.
ShortItems = dict[int, tuple[np.ndarray, np.ndarray]]


def _hashed(items: list) -> list[tuple[int, np.ndarray]]:
    return [(item_id, hash_words(split_words([text.lower()])[0])) for item_id, text in items]


def _short_items(texts: list[tuple[int, np.ndarray]]) -> ShortItems:
    out = {}
    for n in {len(words) for _, words in texts}:
        keys = np.concatenate([roll(words, n) for _, words in texts if len(words) == n])
        order = np.argsort(keys, kind="stable")
        out[n] = keys[order], np.array([i for i, words in texts if len(words) == n])[order]
    return out


def _whole_matches(words: np.ndarray, starts: np.ndarray, short: ShortItems) -> Iterator[tuple[int, int, int]]:
    """Item, place and number of words of each short item found among ``words``."""
    for n, (keys, ids) in short.items():
        first = inside(starts, n)
        own = roll(words, n)[first]
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        for at in np.flatnonzero(high > low).tolist():
            for item in ids[low[at]:high[at]].tolist():
                yield item, int(first[at]), n


def _groups(texts: list[tuple[int, np.ndarray]], edit_share: float, repeats: int) -> Iterator[ItemGroup]:
    texts = sorted(texts, key=lambda x: (len(x[1]), x[0]))
    while texts:
        width = len(texts[0][1])
        some = [x for x in texts if len(x[1]) <= SPREAD * width]
        texts = texts[len(some):]
        windows = np.stack([w[:width] for _, w in some])
        pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        for _, words in some:
            pairs[_pairs(words)] = True
        signatures = []
        for r in range(repeats):
            own = embed(windows, width, r)
            order = np.argsort(own, kind="stable")
            signatures.append((own[order], order))
        yield ItemGroup([i for i, _ in some], [w for _, w in some], width,
                        int(edit_share * len(some[-1][1])), pairs, signatures)


def _candidates(group: ItemGroup, windows: np.ndarray) -> np.ndarray:
    """Pairs of a window and an item of the group that collide at least once."""
    found = []
    for r, (signatures, whose) in enumerate(group.signatures):
        own = embed(windows, group.width, r)
        low, high = np.searchsorted(signatures, own), np.searchsorted(signatures, own, "right")
        hit = np.flatnonzero(high > low)
        n = high[hit] - low[hit]
        window = np.repeat(hit, n)
        item = whose[np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        found.append(np.unique(window * len(group.ids) + item))
    return np.unique(np.concatenate(found))


def _search(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, pairs: np.ndarray,
            group: ItemGroup, edit_share: float):
    """Items of the group found among ``words``: which, where, how long, how far off.

    ``starts`` and ``ends`` give for each word where its text starts and ends.
    """
    n = len(words)
    hits = np.zeros(n, dtype=np.int32)
    np.cumsum(group.pairs[pairs], out=hits[1:])
    first = np.flatnonzero((np.arange(n) - starts) % STRIDE == 0)
    last = np.minimum(first + group.width, ends[first]) - 1
    needed = max(group.width - 1 - 2 * group.edits - STRIDE // 2, 1)
    first = first[hits[last] - hits[first] >= needed]
    if not len(first):
        return
    padded = np.append(words, np.uint64(0))

    def spans(begin: np.ndarray, step: int, length: int) -> np.ndarray:
        """Words from each place on, forwards or backwards; 0 beyond its text."""
        place = begin[:, None] + step * np.arange(length)
        at = np.clip(begin, 0, n - 1)[:, None]
        return padded[np.where((place >= starts[at]) & (place < ends[at]), place, n)]

    pairs = _candidates(group, spans(first, 1, group.width))
    window, item = pairs // len(group.ids), pairs % len(group.ids)
    for i in np.unique(item).tolist():
        wanted = group.words[i]
        edits = int(edit_share * len(wanted))
        begin = np.maximum(first[window[item == i]] - STRIDE, starts[first[window[item == i]]])
        distance, end = edit_distances(wanted, spans(begin, 1, len(wanted) + edits + 2 * STRIDE))
        near = (distance <= edits) & (end > 0)
        if near.any():
            stop = np.unique((begin + end)[near])
            distance, length = edit_distances(wanted[::-1], spans(stop - 1, -1, len(wanted) + edits), False)
            yield i, stop - length, length, distance


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2,
                            repeats: int = 24, exact_below: int = 8, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with at most ``edit_share`` of its words edited.

    ``benchmark`` has ``item_id`` and ``text``. Texts compare in lower case and by words,
    so blanks and line breaks don't matter. Items with fewer than ``exact_below`` words are
    found only as they are, as ordinary language holds what is near them; items without
    words are in no document. With the default ``repeats``, items
    edited by a tenth are found with a probability over 0.95, and whole ones always.

    Returns one row for each document and item found in it: ``id_col``, ``item_id``,
    ``start_word`` and ``n_words`` of the closest passage, and its ``edit_distance``.
    Null and empty texts hold nothing. Rows with equal ids are searched each on its own.
    A benchmark larger than ``PASS_BYTES`` is looked for in several passes, one after the
    other, so what the driver and the executors hold stays bounded. Other columns are left out.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(max(size, 1) / PASS_BYTES)
    path = job_dir(docs.sparkSession, "passages")
    for p in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).collect()
        texts = _hashed(some)
        long = [(i, words) for i, words in texts if len(words) >= exact_below]
        short = _short_items([(i, words) for i, words in texts if 0 < len(words) < exact_below])
        sent = docs.sparkSession.sparkContext.broadcast((list(_groups(long, edit_share, repeats)), short))
        _one_pass(docs.select(id_col, text_col), sent, edit_share, id_col, text_col).write.mode("append").parquet(path)
        sent.destroy()
    return docs.sparkSession.read.parquet(path)


def _one_pass(docs: DataFrame, sent: Broadcast, edit_share: float, id_col: str, text_col: str) -> DataFrame:
    def search(batches):
        groups, short = sent.value
        for batch in batches:
            rows: list[tuple] = []
            for part in portions(batch, text_col):
                ids = part[id_col].to_pylist()
                text, starts = split_words(t and t.lower() for t in part[text_col].to_pylist())
                words = hash_words(text)
                best: dict[tuple, tuple] = {}
                for item, place, n in _whole_matches(words, starts, short):
                    d = int(np.searchsorted(starts, place, "right")) - 1
                    new = (0, place - int(starts[d]), n)
                    best[d, item] = min(best.get((d, item), new), new)
                begins, ends = (np.repeat(x, np.diff(starts)) for x in (starts[:-1], starts[1:]))
                pairs = _pairs(words)
                for group in groups if len(words) > 1 else ():
                    for i, place, length, distance in _search(words, begins, ends, pairs, group, edit_share):
                        doc = np.searchsorted(starts, place, "right") - 1
                        for d, p, n, e in zip(doc.tolist(), place.tolist(), length.tolist(), distance.tolist()):
                            key, new = (d, group.ids[i]), (e, p - int(starts[d]), n)
                            best[key] = min(best.get(key, new), new)
                rows += [(ids[d], item, p, n, e) for (d, item), (e, p, n) in best.items()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=[id_col, "item_id", "start_word", "n_words", "edit_distance"])

    return docs.mapInArrow(search, f"`{id_col}` long, item_id long, start_word long, n_words long, "
                                   "edit_distance long")
