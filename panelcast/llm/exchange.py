"""Ask the whole corpus about every key a document holds.

Some operators must know, for each n-gram of each document, how often or where
else it occurs. Moving one row per n-gram costs several times the input, so
documents travel in blocks and keys as packed arrays:

1. documents are dealt into blocks of neighbouring ids with about as much text each;
2. each block sends its distinct keys, packed, to the parts of the key space;
3. each part answers for all keys it was sent;
4. each block gets its answers back next to its texts and uses them.

A block sends a key once however many of its documents hold it, so a key that a
third of all documents share reaches its part once per block. Blocks and parts
hold ``BLOCK_KEYS`` keys, or more when there are so many of both that messages
would shrink below ``MESSAGE_KEYS`` keys: they then grow with the square root of
the corpus, to about 300 MB of keys each at 100 TB of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = 1 << 19
MESSAGE_KEYS = 64
#: Bytes of text for each word, on the low side.
WORD_BYTES = 5
#: Steps of text that a block is measured in when blocks are cut.
BLOCK_STEPS = 64

BLOCK, PART = "_block", "_part"

#: Distinct sorted keys of a block, and how often the block holds each.
Ask = Callable[[list], tuple[np.ndarray, np.ndarray | None]]
#: Keys and counts from all blocks, in block order, to one answer for each.
Answer = Callable[[np.ndarray, np.ndarray | None], np.ndarray]
#: Ids, texts and the answers to the block's keys, to the output columns.
Use = Callable[[list, list, np.ndarray], dict]


def pack(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on.

    Sorted keys and small counts have bytes that hardly change; side by side, these
    shrink to little when the shuffle compresses them.
    """
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packed: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    kind = np.dtype(kind)
    planes = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def first_holder(keys: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    """1 where a key comes from the first block that holds it, else 0."""
    out = np.zeros(len(keys), dtype=np.uint8)
    out[np.unique(keys, return_index=True)[1]] = 1
    return out


def total_count(keys: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    """How often all blocks together hold each key."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, weights=counts)[which].astype(np.uint32)


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` with a block number that rises with the id, and the number of blocks.

    Blocks are cut by bytes, not by documents, so long texts with neighbouring ids don't
    crowd into one; only a single text can be longer than a block. Each id counts once for
    every step of text it holds, and the rest of a step counts by chance, drawn from the
    id, so that short texts weigh what they hold too. Documents with a null id come last.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    keys = size // WORD_BYTES + 1
    n = math.ceil(keys / max(BLOCK_KEYS, math.isqrt(MESSAGE_KEYS * keys)))
    cuts: list = []
    if n > 1:
        shares = [i / n for i in range(1, n)]
        steps = F.octet_length(text_col) * (BLOCK_STEPS * n / size)
        chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
        weighed = docs.select(F.explode(F.array_repeat(id_col, F.floor(steps + chance).cast("int"))).alias(id_col))
        cuts = weighed.agg(F.percentile_approx(id_col, shares, max(10_000, 20 * n))).first()[0] or []
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    if len(splits) < 3:
        return docs.withColumn(BLOCK, F.lit(0.0)), 1
    # Each cut is the last id of its block; a Bucketizer's cuts are the first of the next.
    splits[1:-1] = [math.nextafter(c, math.inf) for c in splits[1:-1]]
    cut = Bucketizer(splits=splits, inputCol="_id", outputCol=BLOCK, handleInvalid="keep")
    return cut.transform(docs.withColumn("_id", F.col(id_col).cast("double"))).drop("_id"), n


def ask_corpus(docs: DataFrame, ask: Ask, answer: Answer, use: Use, schema: str,
               id_col: str = "doc_id", text_col: str = "text",
               key_type: type = np.uint64, in_order: bool = False) -> DataFrame:
    """Run the exchange described above over ``docs``.

    With ``key_type=np.uint32`` only the low half of each key travels: answers then
    cover all keys of a part with equal low halves, at half the cost. With ``in_order``
    it is instead the 32 bits after those that say which part a key belongs to. Keys then
    stay sorted, which compresses better.
    """
    blocks, n = in_blocks(docs.select(id_col, text_col), id_col, text_col)
    blocks = blocks.repartition(BLOCK)
    bounds = np.array([i * 2**64 // n for i in range(1, n)], dtype=np.uint64)
    part_bits = np.uint64(n.bit_length() - 1)

    def rows_of(table: pa.Table) -> tuple[list, list]:
        """Ids and texts in the order of both, so that every run sees the same order."""
        table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")])
        return table[id_col].to_pylist(), table[text_col].to_pylist()

    def send(table: pa.Table) -> pa.Table:
        keys, counts = ask(rows_of(table)[1])
        edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        full = np.flatnonzero(np.diff(edges)).tolist()
        if in_order:
            within = keys - np.repeat(np.append(np.uint64(0), bounds), np.diff(edges))
            packed = ((within << part_bits) >> np.uint64(32)).astype(key_type)
        else:
            packed = keys.astype(key_type)
        return pa.table({
            BLOCK: pa.array([table[BLOCK][0].as_py()] * len(full), pa.float64()),
            PART: pa.array(full, pa.int32()),
            "keys": pa.array([pack(packed[edges[p]:edges[p + 1]]) for p in full], pa.binary()),
            "counts": pa.array([None if counts is None else
                                pack(counts[edges[p]:edges[p + 1]].astype(np.uint32))
                                for p in full], pa.binary()),
        })

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by(BLOCK)
        keys = [unpack(k, key_type) for k in table["keys"]]
        counts = None
        if table["counts"].null_count == 0:
            counts = np.concatenate([unpack(c, np.uint32) for c in table["counts"]])
        answers = answer(np.concatenate(keys), counts)
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({
            BLOCK: table[BLOCK], PART: table[PART],
            "answers": pa.array([pack(a) for a in np.split(answers, ends[:-1])], pa.binary()),
            "kind": pa.array([answers.dtype.str] * len(keys)),
        })

    def finish(table: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by(PART)
        answers = [unpack(a, k.as_py())
                   for a, k in zip(answered["answers"], answered["kind"])]
        got = np.concatenate(answers) if answers else np.zeros(0, dtype=np.uint8)
        return pa.table(use(*rows_of(table), got))

    asked = blocks.groupBy(BLOCK).applyInArrow(
        send, f"{BLOCK} double, {PART} int, keys binary, counts binary")
    answered = asked.groupBy(PART).applyInArrow(
        reply, f"{BLOCK} double, {PART} int, answers binary, kind string")
    return blocks.groupBy(BLOCK).cogroup(answered.groupBy(BLOCK)).applyInArrow(finish, schema)
