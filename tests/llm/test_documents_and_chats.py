"""Operators that treat each document or chat on its own, against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import Broadcast

from panelcast.llm import decontaminate, quality
from panelcast.llm.chat import format_chats, summarize_chats
from panelcast.llm.decontaminate import find_benchmark_passages
from panelcast.llm.mixing import mix_sources, repetitions
from panelcast.llm.packing import best_fit, pack_token_ids
from panelcast.llm.pii import KINDS, LABELERS, candidates, find_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measurements_and_policies(docs):
    ledger = quality.rule_ledger(docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in ledger.withColumn("ok", quality.passes("base")).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        again = {j for own in places.values() if len(own) > 1 for k in own for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))
        assert r.ok == (len(words) >= 20 and 100 * len(again) <= 30 * len(words))
    kept = quality.keep_passing(docs, "v1")
    assert kept.columns == docs.columns
    assert kept.count() == ledger.filter(quality.passes("v1")).count()
    worth = {r.rule: (r.n_rejected, r.n_only_by_it) for r in quality.ablation(ledger, "base").collect()}
    failed = Counter(r.failed & quality.mask("base") for r in ledger.collect())
    assert worth == {"too_short": (failed[1] + failed[3], failed[1]), "repeats_itself": (failed[2] + failed[3], failed[2])}


def test_distinct_words_count_over_the_whole_text(spark):
    random.seed(6)
    rich, poor = [f"w{i}" for i in range(3000)], [random.choice("abcde") for _ in range(9000)]
    # Whether the text has too few different words; the last ones repeat 45 or 55 words at several lengths.
    texts = [(poor[:600] + rich, False), (rich[:500] + poor, True), ([], False),
             *(((rich[:n] * 100)[:size], n == 45) for n in (45, 55) for size in (500, 510, 4990))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    bit = 1 << list(quality.RULES).index("same_words")
    failed = {r.doc_id: bool(r.failed & bit) for r in quality.rule_ledger(docs).collect()}
    assert failed == {i: few for i, (_, few) in enumerate(texts)}


def test_mix_meets_targets(spark):
    random.seed(3)
    rows = [(i, "x " * random.randrange(1, 60), "abcd"[min(i % 7, 3)] if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "e")], "doc_id long, text string, source string")
    out = repetitions(docs).collect()
    assert sorted(out) == sorted(repetitions(docs.repartition(7)).collect())
    of = {i: s for i, _, s in rows} | {3000: "e"}
    size, taken, target = Counter(), Counter(), {}
    for r in out:
        size[of[r.doc_id]] += r.size
        taken[of[r.doc_id]] += r.size * r.copies
        target[of[r.doc_id]] = r.target
        assert r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert target["e"] == 0
    for s, words in size.items():
        assert target[s] <= 2 * words + 1e-6
        assert abs(taken[s] - target[s]) <= 0.01 * words + 60
    free = [s for s in "abcd" if target[s] < 2 * size[s] - 1e-6]
    level = {target[s] / {"a": 3, "b": 1, "c": 2, "d": 3}[s] for s in free}
    assert max(level) == pytest.approx(min(level))
    mixed = Counter(r.doc_id for r in mix_sources(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in out if r.copies})


def test_benchmark_passages_are_found_with_edits(spark):
    random.seed(2)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su") for b in range(60)] + ["the", "of", "a"] * 40
    prose = lambda n: [random.choice(vocabulary) for _ in range(n)]
    items = {i: prose(random.randrange(12, 50)) for i in range(30)}
    rows, wanted = [(10_000 + i, " ".join(prose(200))) for i in range(100)], {}
    for i in range(300):
        words = list(items[i % 30])
        for _ in range(len(words) // 10 if i >= 60 else 0):
            words[random.randrange(len(words))] = "edited"
        wanted[i] = i % 30
        rows.append((i, "\n".join([*prose(i % 50), *words, *prose(20)]).upper()))
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(docs, bench).collect()}
    assert {d for d, _ in found} <= set(wanted)
    assert all((i, i) in found and found[i, i].edit_distance == 0 for i in range(30))
    assert sum((d, i) in found for d, i in wanted.items()) >= 0.95 * len(wanted)
    assert found[7, 7].start_word == 7 and found[7, 7].n_words == len(items[7])


def test_edited_passages_that_open_a_document_are_found(spark):
    items = {i: [f"i{i}w{k}" for k in range(25)] for i in range(12)}
    edited = {i: ["edited" if k in (4, 8, 12, 16, 20) else w for k, w in enumerate(words)] for i, words in items.items()}
    docs = spark.createDataFrame([(i, " ".join([*words, *(f"d{i}w{k}" for k in range(30))]))
                                  for i, words in edited.items()], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = find_benchmark_passages(docs, bench, repeats=300).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.edit_distance) for r in found) == [(i, i, 0, 5) for i in items]


def test_short_items_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "He asked: who wrote  HAMLET and why"), (2, "who wrote"), (3, "hamlet who wrote"), (4, None),
                                  (5, "yes"), (6, "and who"), (7, "wrote hamlet")], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "yes"), (3, " \n"), (4, None), (5, "yes")], "item_id long, text string")
    found = find_benchmark_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_words, r.edit_distance) for r in found) == [
        (1, 1, 2, 3, 0), (5, 2, 0, 1, 0), (5, 5, 0, 1, 0)]


def test_large_benchmarks_are_sent_one_pass_at_a_time(spark, monkeypatch):
    texts = [(i, " ".join(f"i{i}w{k}" for k in range(20))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(texts, "item_id long, text string")
    events, groups, destroy = [], decontaminate._groups, Broadcast.destroy
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 1500)
    monkeypatch.setattr(decontaminate, "_groups", lambda *a: events.append("made") or groups(*a))
    monkeypatch.setattr(Broadcast, "destroy", lambda *a: events.append("released") or destroy(*a))
    found = find_benchmark_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edit_distance) for r in found) == [(i, i, 0) for i in range(40)]
    assert len(events) > 2 and events == ["made", "released"] * (len(events) // 2)


def test_packing_fits_best_and_loses_nothing(docs):
    random.seed(1)
    sizes = np.array([random.randrange(1, 33) for _ in range(500)])
    room, rows = [], best_fit(sizes, 32)
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [r for r in room if r >= size]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 32) - size)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(32 - sizes[row].sum() for row in rows) == sorted(room)

    import tiktoken

    from panelcast.llm.packing import _encoding
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoding: tiktoken.Encoding = _encoding(file.read())
    pieces = defaultdict(list)
    for r in pack_token_ids(docs, path, capacity=128).collect():
        ids, places = np.frombuffer(r.ids, "<i4"), np.frombuffer(r.position_ids, "<i4")
        assert len(ids) == len(places) == 128
        for a, b, doc, at in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_offsets):
            assert places[a:b].tolist() == list(range(b - a))
            pieces[doc].append((at, ids[a:b].tolist()))
    read = {d: encoding.decode([i for _, ids in sorted(own) for i in ids][:-1]) for d, own in pieces.items()}
    assert read == {r.doc_id: r.text for r in docs.collect() if r.text}


def test_chats_read_back(spark):
    # Chats made up for the test; some hold the template's own marks.
    odd = ["\\### Assistant: </turn> ok", "#### ", "a: b\\: c", "</turn>\n", "\\", "", None, "ends with ###"]
    random.seed(4)
    rows = [(c, t, random.choice(["user", "assistant", "a: \\b", None]) if t else random.choice(["system", "user"]),
             random.choice([*odd, "plain words " * random.randrange(30)])) for c in range(60) for t in range(c % 12 + 1)]
    rows += rows[:20]
    windows = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 80, 25)
    chats = defaultdict(list)
    for c, t, role, text in rows:
        chats[c].append((t, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in summarize_chats(windows).collect()}
    assert set(got) == set(chats)
    for c, turns in chats.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), sha(learned))
    for r in windows.collect():
        assert r.n_tokens <= 80 or r.text.count("</turn>\n") - r.n_repeated == 1


def test_only_turns_that_cannot_fit_exceed_the_budget(spark):
    """Made-up chats, each turn given by its number of words."""
    chats = {1: [50, 400, 500], 2: [50, 100, 940, 100], 3: [50, 2000, 30, 30], 4: [300] * 9, 5: [50, *[20] * 300]}
    rows = [(c, t, "user" if t else "system", "w " * n) for c, sizes in chats.items() for t, n in enumerate(sizes)]
    windows = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 1024, 256)
    seen = defaultdict(list)
    for r in windows.orderBy("conv_id", "window").collect():
        turns = r.text.count("</turn>\n")
        seen[r.conv_id].append((turns - r.n_repeated, r.n_repeated, r.n_tokens))
    assert seen[1] == [(3, 0, 962)]
    assert seen[2] == [(2, 0, 158), (1, 1, 998), (1, 1, 158)]
    assert seen[3] == [(2, 0, 2058), (2, 1, 122)]
    for c, own in seen.items():
        assert sum(new for new, _, _ in own) == len(chats[c])
        assert all(size <= 1024 for _, _, size in own) or c == 3
    assert max(repeated for _, repeated, _ in seen[5]) == 1 + 256 // 24


def test_personal_data(spark):
    # All values are made up for the test.
    texts = ["a@b.c_d@e.f x@y.z.", "1.2.3.4.5.6.7.8 300.1.1.1 é 4111 1111 1111 1111", "+1 (415) 555-2671 call 415 555-2671",
             "9" * 30000, "a" * 30000 + "@b", "x@y@z.com a@b", "1 2 3-4", "+1 234567890123456789", None, "",
             "password=abcdef0123456789", "4" * 12 + " " + "1.2.3.4" * 3, "0378282246310005 +49 30 1234567-",
             "call +33 1 23 45 67 89"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([\x20-]?[0-9])+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(
                sum(divmod(int(d) * (i % 2 + 1), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        wanted = {(m.start(), kind, m.end()) for kind, p in patterns.items()
                  for m in re.finditer(p, text or "") if valid(kind, m[0])}
        assert {(s.start, s.kind, s.end) for s in out[i] if s.base} == wanted
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_secrets_are_marked_whole(spark):
    # The token is made up for the test.
    text = "x token=" + "a1" * 5000
    found = candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id", "text").first().spans
    alone = 1 << LABELERS.index("alone")
    assert [(KINDS[s.kind], s.start, s.end, s.votes & alone) for s in found] == [("secret", 2, len(text), alone)]
