"""Token ids of documents, packed into rows of one length for training."""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.words import portions

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in merges})


class Room:
    """Open rows by the room they have left, with a segment tree over the room.

    A node is set when some row under it has exactly the room of its leaf. The
    tightest row that fits is the first set leaf from the wanted size on.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.full = bytearray(2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        at = room + self.leaves
        while at and not self.full[at]:
            self.full[at] = 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room of ``size`` or more, and that room."""
        at = size + self.leaves
        if not self.full[at]:
            while at > 1 and (at & 1 or not self.full[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.full[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.full[at] = 0
            while at > 1 and not self.full[at ^ 1]:
                at >>= 1
                self.full[at] = 0
        return row, room


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit-decreasing: the pieces, by number, that share each row."""
    room, rows = Room(capacity), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = room.take(size)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        rows[found[0]].append(i)
        if found[1] > size:
            room.add(found[0], found[1] - size)
    return rows


def pack_token_ids(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 50256,
                   rows_at_once: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and pack the ids into rows of ``capacity`` ids.

    Each document ends with ``end_id``. A longer document is cut into full rows and a
    rest, so no id is lost; pieces are packed best-fit-decreasing. Packing works on
    about ``rows_at_once`` rows at a time within a partition, so nothing is shuffled
    and memory stays bounded, and each such lot leaves at most a few rows unfilled.

    Returns one row for each packed row:

    * ``pack_id``: unique number
    * ``ids``: ``capacity`` little-endian 32-bit ids; ``end_id`` fills what stays free
    * ``cu_seqlens``: where the pieces begin, then where the last one ends
    * ``position_ids``: little-endian 32-bit positions that restart at 0 with each
      piece and in the free rest
    * ``doc_ids``, ``doc_offsets``: each piece's document, and its place in it

    Null and empty texts have no ids and appear in no row. ``ranks_file`` names a
    byte-level BPE rank file; its bytes travel with the job, so executors need no copy.
    Other columns are left out.
    """
    ranks = Path(ranks_file).read_bytes()

    def pack(pieces: list, first: int) -> pa.RecordBatch:
        sizes = np.array([len(p[2]) for p in pieces])
        out: dict[str, list] = {k: [] for k in ("ids", "cu_seqlens", "position_ids", "doc_ids", "doc_offsets")}
        for row in best_fit(sizes, capacity):
            ends = np.cumsum(sizes[row])
            cuts = np.concatenate([[0], ends])
            free = capacity - int(ends[-1])
            ids = np.concatenate([*(pieces[i][2] for i in row), np.full(free, end_id, "<i4")])
            begins = np.repeat(np.append(cuts[:-1], ends[-1]), [*sizes[row], free])
            out["ids"].append(ids.astype("<i4").tobytes())
            out["cu_seqlens"].append(cuts.astype(np.int32))
            out["position_ids"].append((np.arange(capacity) - begins).astype("<i4").tobytes())
            out["doc_ids"].append([pieces[i][0] for i in row])
            out["doc_offsets"].append([pieces[i][1] for i in row])
        types = [pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        n = len(out["ids"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(first, first + n)), *(pa.array(v, t) for v, t in zip(out.values(), types))],
            names=["pack_id", *out])

    def run(batches):
        encode = _encoding(ranks).encode_ordinary
        pieces, held, next_id = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in portions(batch, text_col):
                for doc, text in zip(part[id_col].to_pylist(), part[text_col].to_pylist()):
                    if not text:
                        continue
                    ids = np.array([*encode(text), end_id], dtype="<i4")
                    pieces += [(doc, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                    held += len(ids)
                if held >= rows_at_once * capacity:
                    packed = pack(pieces, next_id)
                    next_id += packed.num_rows
                    pieces, held = [], 0
                    yield packed
        if pieces:
            yield pack(pieces, next_id)

    return docs.select(id_col, text_col).mapInArrow(
        run, "pack_id long, ids binary, cu_seqlens array<int>, position_ids binary, "
             "doc_ids array<long>, doc_offsets array<long>")
