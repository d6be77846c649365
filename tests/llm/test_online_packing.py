"""Sum-of-squares packing: the level rule by brute force, and the way back to the texts."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm.online_packing import Piece, SquaresPacker, pack_as_they_come
from panelcast.llm.tokens import byte_encoding, encode

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def piece(size, doc=0):
    return Piece(doc, 0, np.arange(size, dtype="<u4"), size)


def test_each_piece_goes_where_the_squares_stay_smallest():
    packer, rng = SquaresPacker(20, 1000), np.random.default_rng(2)
    for size in rng.integers(1, 21, 400).tolist():
        before, sums = packer.levels.copy(), {}
        for level in range(0, 21 - size):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += 1
                sums[level] = (after[1:20] ** 2).sum()
        assert packer.best_level(size) == max(at for at, s in sums.items() if s == min(sums.values()))
        list(packer.add(piece(size)))
        assert packer.levels[0] == packer.levels[20] == 0 and packer.levels.sum() == packer.n_open


def test_open_windows_are_bounded_and_nothing_is_lost():
    packer, windows = SquaresPacker(100, 8), []
    for doc in range(200):  # 60 never fits beside 60
        windows += packer.add(piece(60, doc))
        assert packer.n_open <= 8
    windows += packer.pour(last=True)
    fills = [sum(len(p.ids) for p in w) for w in windows]
    assert sum(fills) == 200 * 60
    assert all(fill == 100 or fill & (fill - 1) == 0 for fill in fills)


def check(spark, texts, capacity, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_as_they_come(docs, VOCABULARY, capacity, **options).collect()
    reader = Tokenizer.from_file(VOCABULARY)
    reader.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for parts in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
        assert ends[-1] == capacity or ends[-1] & (ends[-1] - 1) == 0


def test_every_id_lies_in_one_piece(spark, docs):
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    check(spark, texts + ["a <|endoftext|> b", None, "", "\x85\xa0 x  \r\n", "wörter über wörter " * 300], 64)
    check(spark, texts, 1024, most_open=1)


def test_empty_table_gives_no_pieces(spark, docs):
    assert pack_as_they_come(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 70_000 + "b", "\n" * 70_000, "x" + "\n" * 70_000, " " * 70_000 + "\ty"])
def test_long_blanks_are_encoded_as_in_one_go(text):
    encoding = byte_encoding(open(VOCABULARY, "rb").read())
    assert encode(encoding, text) == encoding.encode_ordinary(text)


def test_a_million_blanks_are_encoded():
    encoding = byte_encoding(open(VOCABULARY, "rb").read())
    text = "x" + "\n" * 1_000_000 + "y"
    assert encoding.decode(encode(encoding, text)) == text
