"""Source comparison against the plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

import panelcast.llm.divergence as divergence
from panelcast.llm.divergence import audit_sources


def plain(rows, min_docs, top):
    """``(lang, source, part, item, value, rank)`` by the definition."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    groups = {(lang or "", source or "") for lang, source, _ in rows}
    for lang, source, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang or "", source or ""].update(words)
        counts[lang or "", None].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang, source in groups:
        kept = [w for w, n in held[lang].items() if n >= min_docs]

        def share(group, word):
            total = sum(counts[lang, group][w] for w in kept)
            return 1 + 10**9 * (counts[lang, group][word] + 2) // (total + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        pairs = [(-sum(gap(share(source, w), share(other, w)) for w in kept), other)
                 for of, other in groups if of == lang and other != source]
        words = [(-gap(share(source, w), share(None, w)), w) for w in kept
                 if counts[lang, source][w] and share(source, w) > share(None, w)]
        for part, values, most in (("pair", pairs, None), ("term", words, top)):
            ranked = sorted(values, key=lambda v: (v[0], v[1].encode()))[:most]
            out += [(lang, source, part, item, -v, i) for i, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.fixture
def rows():
    """Made-up texts whose words differ between sources, with nulls, blanks and ties."""
    rng = random.Random(3)
    words = ["Été", "ÉTÉ", "the", "The", "rock'n'roll", "a_b", "x1y", "naïve", "日本", "🙂", *[f"t{c}" for c in "abcdefgh"]]
    out = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "B", "é", None]),
            " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(120)]
    return out + [("en", "silent", None), ("de", "only", "few words"), ("de", "other", ""), ("it", "one", "ciao")] * 2


@pytest.mark.parametrize("held", [500_000, 3])
def test_audit_matches_the_plain_sums(spark, rows, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "lang string, source string, text string, term int, n int").repartition(5)
    got = sorted(tuple(r) for r in audit_sources(docs, min_docs=8, top=4).collect())
    assert got == plain(rows, 8, 4)


def test_empty_table_has_nothing_to_compare(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
