"""Pack documents into training windows as they come, by the sum-of-squares rule.

The packer knows only how many windows are open at each fill level. A document goes to the
level that leaves these counts with the smallest sum of squares, so no level piles up and
there is soon a gap of every size that documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.llm.tokens import byte_encoding, encode
from panelcast.llm.words import portions


class Piece(NamedTuple):
    """Part of a document: its ids, and where it begins among all of the document's."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


Window = list[Piece]

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class SquaresPacker:
    """Windows of at most ``capacity`` ids, placed one document at a time.

    ``levels[h]`` counts the open windows that hold ``h`` ids. At most ``most_open`` windows
    stay open; beyond that, and at the end, :meth:`pour` joins them.
    """

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open, self.n_open = capacity, most_open, 0
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """The level from which a piece of ``size`` ids leaves the smallest sum of squares.
        Level 0 is a new window; full windows don't count. The fullest of equals wins."""
        last = self.capacity - size
        change = 2 * self.levels[size:] + 1
        change[-1] = 0
        change[1:] -= 2 * self.levels[1:last + 1] - 1
        change[1:][self.levels[1:last + 1] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place a piece of at most ``capacity`` ids; yields the windows that are full now."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        yield from self._put(window, level + len(piece.ids))
        if self.n_open > self.most_open:
            yield from self.pour()

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()

    def _put(self, window: Window, level: int) -> Iterator[Window]:
        if level == self.capacity:
            yield window
        elif level:
            self.levels[level] += 1
            self.n_open += 1
            self.windows[level].append(window)

    def pour(self, last: bool = False) -> Iterator[Window]:
        """Fill up open windows from the others, cutting documents where one is full.

        One window stays open. After the ``last`` document it is cut into windows whose
        lengths are powers of two, which need no padding either.
        """
        rest: Window = []
        room = self.capacity
        for level in range(self.capacity - 1, 0, -1):
            while self.levels[level]:
                for piece in self._take(level):
                    while len(piece.ids) >= room:
                        head, piece = _cut(piece, room)
                        yield [*rest, head]
                        rest, room = [], self.capacity
                    if len(piece.ids):
                        rest.append(piece)
                        room -= len(piece.ids)
        if not last:
            yield from self._put(rest, self.capacity - room)
            return
        left = self.capacity - room
        while left:
            size = want = 1 << (left.bit_length() - 1)
            window: Window = []
            while want:
                head, tail = _cut(rest.pop(0), want)
                window.append(head)
                want -= len(head.ids)
                if len(tail.ids):
                    rest.insert(0, tail)
            yield window
            left -= size


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    return (piece._replace(ids=piece.ids[:at]),
            piece._replace(ids=piece.ids[at:], start=piece.start + min(at, len(piece.ids))))


def pack_as_they_come(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 0,
                      most_open: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and place its ids in sequences of at most ``capacity`` ids.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone. Of a
    longer document full sequences are cut off and the rest is placed by the sum-of-squares
    rule. All sequences are full but for a few at the end of each partition, whose lengths
    are powers of two. Partitions are packed on their own, so nothing is shuffled.

    Returns one row for each piece of a document:

    * ``id_col``, ``start`` and ``length``: the document, the ids of it before the piece, and
      the piece's own
    * ``ids``: little-endian 32-bit ids
    * ``doc_tokens``: ids of the whole document
    * ``sequence_id``, ``offset``: the sequence, and the ids in it before the piece

    ``vocabulary_file`` names a byte-level BPE vocabulary in the ``tokenizers`` JSON format;
    it travels with the job. Strings of special tokens in a text are ordinary text. Rows with
    equal ids are documents of their own. Other columns are left out.
    """
    vocabulary = Path(vocabulary_file).read_bytes()
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(PIECES).fields])

    def rows(windows: list[Window], first: int, kind: pa.DataType) -> pa.RecordBatch:
        pieces = [piece for window in windows for piece in window]
        sizes = [np.array([len(piece.ids) for piece in window]) for window in windows]
        columns = [
            pa.array([piece.doc for piece in pieces], kind),
            pa.array([piece.start for piece in pieces], pa.int64()),
            pa.array(np.concatenate(sizes)),
            pa.array([piece.ids.tobytes() for piece in pieces], pa.binary()),
            pa.array([piece.doc_tokens for piece in pieces], pa.int64()),
            pa.array(np.repeat(np.arange(first, first + len(windows)), [len(s) for s in sizes])),
            pa.array(np.concatenate([np.cumsum(s) - s for s in sizes])),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[Window]:
        encoding, packer = byte_encoding(vocabulary), SquaresPacker(capacity, most_open)
        for batch in batches:
            for part in portions(batch, text_col):
                for doc, text in zip(part[id_col].to_pylist(), part[text_col].to_pylist()):
                    ids = np.array([*encode(encoding, text or ""), end_id], dtype="<u4")
                    for at in range(0, len(ids), capacity):
                        yield from packer.add(Piece(doc, at, ids[at:at + capacity].copy(), len(ids)))
        yield from packer.pour(last=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field(id_col).type
        full: list[Window] = []
        next_id = TaskContext.get().partitionId() << 33
        for window in placed(chain([first], batches)):
            full.append(window)
            if len(full) == 1024:
                yield rows(full, next_id, kind)
                next_id, full = next_id + len(full), []
        if full:
            yield rows(full, next_id, kind)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
