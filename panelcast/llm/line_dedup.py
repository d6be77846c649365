"""Drop lines that many documents share, but for one copy of each."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import hash_words
from panelcast.session import job_dir

#: A part of the filters: 2**SEGMENT_BITS bits, with this many probes for each line.
SEGMENT_BITS, PROBES = 20, 4
#: Bits for each line, and bytes of text for each line, both rough.
LINE_BITS, LINE_BYTES = 12, 64

_BLANK = b" \t\n\v\f\r"


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The key of each line; None for lines too short to count."""
    lines = [line.strip(_BLANK).lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]
    return [k if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars) else None
            for k in lines]


def _probes(hashes: np.ndarray) -> np.ndarray:
    """Bits of a line within its segment, a row for each line."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    at = hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (at & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


def _segments(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(n)).astype(np.int64)


def repeated_lines_filter(docs: DataFrame, text_col: str, min_chars: int, max_bytes: int) -> np.ndarray:
    """The Bloom filter of lines that were seen twice, a row for each segment.

    Each segment is built in one task from the hashes that fall into it: a hash that
    the filter of lines seen once already has goes into the filter of lines seen
    twice. Only that second filter comes back, with at most ``max_bytes`` bytes.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, min(max_bytes * 8, size // LINE_BYTES * LINE_BITS) >> SEGMENT_BITS)

    def send(batches):
        for batch in batches:
            seen: Counter = Counter()
            for text in batch[text_col].to_pylist():
                seen.update({k for k in _keys(text, min_chars) if k is not None})
            hashes = hash_words(list(seen))
            twice = np.fromiter((c > 1 for c in seen.values()), dtype=bool, count=len(seen))
            segment = _segments(hashes, n)
            order = np.argsort(segment, kind="stable")
            edges = np.searchsorted(segment[order], np.arange(n + 1))
            full = np.flatnonzero(np.diff(edges))
            parts = [order[edges[s]:edges[s + 1]] for s in full]
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(full, pa.int64()),
                "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
                "twice": pa.array([twice[p].tobytes() for p in parts], pa.binary())})

    def build(table: pa.Table) -> pa.Table:
        once = np.zeros(1 << SEGMENT_BITS, dtype=bool)
        repeated = np.zeros(1 << SEGMENT_BITS, dtype=bool)
        for hashes, twice in zip(table["hashes"], table["twice"]):
            bits = _probes(np.frombuffer(hashes.as_buffer(), dtype=np.uint64))
            again = once[bits].all(axis=1) | np.frombuffer(twice.as_buffer(), dtype=bool)
            repeated[bits[again]] = True
            once[bits] = True
        return pa.table({"segment": table["segment"].slice(0, 1),
                         "bits": pa.array([np.packbits(repeated).tobytes()], pa.binary())})

    built = (docs.select(text_col).mapInArrow(send, "segment long, hashes binary, twice binary")
             .groupBy("segment").applyInArrow(build, "segment long, bits binary"))
    out = np.zeros((n, (1 << SEGMENT_BITS) // 8), dtype=np.uint8)
    for row in built.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, keep: str = "last",
                        filter_bytes: int = 64 << 20, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Drop every line whose key is in ``min_docs`` documents or more, but in one.

    A line's key is the line without blanks at its ends, A-Z taken as a-z. Keys
    shorter than ``min_chars`` characters never count. ``keep`` names the document
    that keeps its lines: the ``"first"`` (smallest id) or the ``"last"`` with the key.

    Two Bloom filters find lines seen twice; only these are shuffled, with their
    text, to be counted exactly. A filter too small for the corpus lets more lines
    through to the count and never changes the result.

    Returns ``id_col``, ``n_lines`` (before), ``n_dropped`` and ``text_col``, the lines
    that stay, joined by newlines. A null or empty text is one empty line. Ids must be
    unique and not null. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, text_col)
    sent = spark.sparkContext.broadcast(repeated_lines_filter(docs, text_col, min_chars, filter_bytes))

    def suspects(batches):
        bits = sent.value
        for batch in batches:
            ids, keys = [], []
            for i, text in zip(batch[id_col].to_pylist(), batch[text_col].to_pylist()):
                own = {k for k in _keys(text, min_chars) if k is not None}
                keys += own
                ids += [i] * len(own)
            hashes = hash_words(keys)
            at = _probes(hashes)
            seen = bits[_segments(hashes, len(bits))[:, None], at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            some = np.flatnonzero(seen.all(axis=1))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([ids[i] for i in some], pa.int64()),
                "line": pa.array([keys[i] for i in some], pa.binary())})

    def strip(batches):
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch[text_col].to_pylist(), batch["gone"].to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if gone:
                    gone = set(gone)
                    kept = [x for x, k in zip(lines, _keys(text, min_chars)) if k not in gone]
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_pydict({
                id_col: batch[id_col], "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()), text_col: pa.array(texts, pa.string())})

    lines = docs.mapInArrow(suspects, "id long, line binary")
    choose = {"first": F.min, "last": F.max}[keep]
    path = job_dir(spark, "shared-lines")
    # Written, so that the join below deals both sides anew and can split a line that very many share.
    lines.groupBy("line").agg(F.count("*").alias("n"), choose("id").alias("keeper")).filter(
        F.col("n") >= min_docs).select("line", "keeper").write.parquet(path)
    gone = (lines.join(spark.read.parquet(path), "line").filter("id != keeper")
            .groupBy("id").agg(F.collect_list("line").alias("gone")))
    return docs.join(gone, docs[id_col] == gone["id"], "left").select(id_col, text_col, "gone").mapInArrow(
        strip, f"`{id_col}` long, n_lines long, n_dropped long, `{text_col}` string")
