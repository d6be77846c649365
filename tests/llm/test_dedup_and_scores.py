"""Operators that compare documents, against plain versions on small tables."""

import math
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm.jaccard_join import group_similar
from panelcast.llm.line_dedup import drop_repeated_lines
from panelcast.llm.lm_scoring import score_documents
from panelcast.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.orderBy("doc_id").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("window", [1, 4, 20])
def test_passages(docs, small_blocks, window):
    seen, expected = set(), {}
    for i, text in texts_of(docs).items():
        words = WORD.findall(text)
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone |= set(range(at, at + window))
            seen.add(key)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    out = remove_repeated_passages(docs, window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == expected
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in out)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 30)])
def test_similar_groups(docs, small_blocks, width, percent):
    sets = {}
    for i, text in texts_of(docs).items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set()
    group, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    out = group_similar(docs, width, percent).collect()
    assert {r.doc_id: (r.n_grams, r.component_id, r.n_links) for r in out} == {
        i: (len(s), group[i], links[i]) for i, s in sets.items()}


@pytest.mark.parametrize("keep", ["first", "last"])
@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_lines(docs, keep, filter_bytes):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    texts = texts_of(docs)
    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3
                or i == (max if keep == "last" else min)(holders[key(x)])]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    out = drop_repeated_lines(docs, keep=keep, filter_bytes=filter_bytes).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out} == expected


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores(docs, small_blocks, order):
    words = {i: WORD.findall(t) for i, t in texts_of(docs).items()}

    def grams(of):
        return Counter(tuple(of[i:i + n]) for n in range(1, order + 1) for i in range(len(of) - n + 1))

    everywhere = sum((grams(w) for w in words.values()), Counter())
    total = sum(map(len, words.values()))
    for r in score_documents(docs, order=order).collect():
        mine, own = words[r.doc_id], grams(words[r.doc_id])

        def others(*gram):
            return everywhere[gram] - own[gram]

        def chance(word, *history):
            if not history:
                return max(others(word), 1) / total
            seen = others(*history, word)
            return seen / others(*history) if seen else 0.4 * chance(word, *history[1:])

        histories = [mine[max(i - order + 1, 0):i] for i in range(len(mine))]
        assert r.n_words == len(mine)
        assert r.n_backed_off == sum(bool(h) and not others(*h, w) for h, w in zip(histories, mine))
        assert r.log_score == pytest.approx(sum(math.log(chance(w, *h)) for h, w in zip(histories, mine)))


def test_empty_tables(docs):
    none = docs.limit(0)
    for run in (remove_repeated_passages, group_similar, drop_repeated_lines, score_documents):
        assert run(none).count() == 0
