"""Exact nearest neighbours by cutting space into cells of about equally many points.

A sample of the known points says where to cut. Every known point lies in one cell. A point
that is asked about goes to its own cell first; the distance found there tells which other
cells can hold a nearer point, mostly none, and only those are searched too. Each known row
is thus shuffled twice, whatever the number of neighbours or the density.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.trees import find_leaves, tree_arrays
from panelcast.session import materialize

#: Known points in a cell, and in a leaf of the tree that its task builds over them.
CELL_ROWS, LEAF_ROWS = 32_768, 128
#: Sampled points for each cell, by which space is cut.
SAMPLED = 100
#: Points that a task asks about at once.
ASKED_ROWS = 8_192


def halve(points: np.ndarray, most: int) -> tuple[list[dict], dict[int, np.ndarray]]:
    """A tree that halves the points along their longest side until at most ``most`` are
    together or all are equal, and the rows of each leaf."""
    nodes: list[dict] = [{"id": 0}]
    leaves, todo = {}, [(0, np.arange(len(points)))]
    while todo:
        i, rows = todo.pop()
        x = points[rows]
        side = np.ptp(x, axis=0) if len(rows) > most else np.zeros(1)
        if not side.max() > 0:
            leaves[i] = rows
            continue
        feature = int(side.argmax())
        values = x[:, feature]
        cut = np.partition(values, len(values) // 2)[len(values) // 2]
        if cut == values.max():
            cut = values[values < cut].max()
        left, right = len(nodes), len(nodes) + 1
        nodes[i].update(feature=feature, threshold=float(cut), left=left, right=right)
        nodes += [{"id": left}, {"id": right}]
        todo += [(left, rows[values <= cut]), (right, rows[values > cut])]
    return nodes, leaves


def regions(nodes: list[dict], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the space that each node covers."""
    lo, hi = np.full((len(nodes), width), -np.inf), np.full((len(nodes), width), np.inf)
    for n in nodes:
        if "feature" in n:
            for child in (n["left"], n["right"]):
                lo[child], hi[child] = lo[n["id"]], hi[n["id"]]
            hi[n["left"], n["feature"]] = lo[n["right"], n["feature"]] = n["threshold"]
    return lo, hi


def _square_sum(gaps) -> np.ndarray:
    total = 0.0
    for gap in gaps:
        total = total + gap * gap
    return total


def _to_points(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each of ``asked``."""
    return _square_sum(asked[:, i, None] - points[None, :, i] for i in range(asked.shape[1]))


def _to_box(asked: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Squared distance of each of ``asked`` to a box; never above that to a point in it."""
    return _square_sum(np.maximum(np.maximum(lo[i] - asked[:, i], asked[:, i] - hi[i]), 0) for i in range(len(lo)))


def nearest(points: np.ndarray, nodes: list[dict], leaves: dict[int, np.ndarray], asked: np.ndarray,
            reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an asked row and a point with their squared distance, sorted: the ``k`` nearest
    points of each within its ``reach``, a squared distance. Equal distances go to the first point."""
    reach = reach.copy()
    own = find_leaves(asked, tree_arrays(nodes))
    for leaf, rows in leaves.items():
        here = np.flatnonzero((own == leaf) & np.isinf(reach)) if len(rows) >= k else []
        if len(here):
            reach[here] = np.partition(_to_points(asked[here], points[rows]), k - 1, axis=1)[:, k - 1]
    found = []
    for rows in leaves.values() if len(points) else ():
        x = points[rows]
        near = np.flatnonzero(_to_box(asked, x.min(axis=0), x.max(axis=0)) <= reach)
        if len(near):
            squares = _to_points(asked[near], x)
            a, p = np.nonzero(squares <= reach[near, None])
            found.append((near[a], rows[p], squares[a, p]))
    a, p, squares = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    order = np.lexsort((p, squares, a))
    a, p, squares = a[order], p[order], squares[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[first], p[first], squares[first]


def _matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in columns])


def _other_cells(asked: np.ndarray, own: np.ndarray, reach: np.ndarray, lo: np.ndarray, hi: np.ndarray,
                 cells: np.ndarray) -> pa.Array:
    """For each asked point, the cells besides its own that its ``reach`` touches."""
    r = np.sqrt(reach)[:, None] * (1 + 1e-9)
    edge = np.flatnonzero(~((asked - r > lo[own]) & (asked + r < hi[own])).all(axis=1))
    rows, found = [np.zeros(0, int)], [np.zeros(0, int)]
    if len(edge):
        low, high = (asked - r)[edge].min(axis=0), (asked + r)[edge].max(axis=0)
        for cell in cells[((lo[cells] <= high) & (hi[cells] >= low)).all(axis=1)]:
            near = edge[(_to_box(asked[edge], lo[cell], hi[cell]) <= reach[edge]) & (own[edge] != cell)]
            rows.append(near)
            found.append(np.full(len(near), cell))
    row, cell = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[order], np.arange(len(asked) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(cell[order].astype(np.int32)))


def sampled_cells(known: DataFrame, features: Sequence[str]) -> list[dict]:
    """A tree that cuts space into cells of about ``CELL_ROWS`` known points, by a sample of them."""
    n = known.count()
    cells = n // CELL_ROWS + 1
    sample = known.select(*features).sample(min(1.0, SAMPLED * cells / max(n, 1)), seed=42).toArrow()
    return halve(_matrix(sample, features), SAMPLED if cells > 1 else sample.num_rows)[0]


def nearest_rows(known: DataFrame, asked: DataFrame, features: Sequence[str], keys: Sequence[str], value: str,
                 k: int) -> DataFrame:
    """``asked`` with ``found``: its ``k`` nearest rows of ``known`` by Euclidean distance, nearest
    first, each with the ``square`` of its distance, ``keys`` and ``value``. Equal distances go
    to the smaller keys.

    The features must be doubles without NULLs in both. Of many equal known points, pass no
    more than the ``k`` with the smallest keys, as no cut can part them.
    """
    features, keys, columns = list(features), list(keys), asked.columns
    nodes = sampled_cells(known, features)
    tree, (lo, hi) = tree_arrays(nodes), regions(nodes, len(features))
    leaves = np.flatnonzero(tree[5])

    @F.pandas_udf("int")
    def cell_of(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(find_leaves(batch.to_numpy(dtype=float), tree).astype(np.int32))

    def search(points: pa.Table, part: pa.Table, kept: list[str]) -> pa.Table:
        points = points.take(pc.sort_indices(points, [(c, "ascending") for c in keys], null_placement="at_start"))
        x = _matrix(points, features)
        inner, parts = halve(x, LEAF_ROWS), []
        for start in range(0, max(part.num_rows, 1), ASKED_ROWS):
            block = part.slice(start, ASKED_ROWS)
            q = _matrix(block, features)
            row, point, squares = nearest(x, *inner, q, block.column("_reach").to_numpy(), k)
            ends = np.searchsorted(row, np.arange(len(q) + 1)).astype(np.int32)
            near = points.take(pa.array(point))
            found = pa.StructArray.from_arrays([pa.array(squares), *[near.column(c).combine_chunks() for c in [*keys, value]]],
                                               ["square", *keys, value])
            out = {c: block.column(c) for c in kept} | {"found": pa.ListArray.from_arrays(pa.array(ends), found)}
            if "_id" not in kept:
                last = np.full(len(q), np.inf)
                full = np.diff(ends) == k
                last[full] = squares[ends[1:][full] - 1]
                out |= {"_reach": last, "_others": _other_cells(q, find_leaves(q, tree), last, lo, hi, leaves)}
            parts.append(pa.table(out))
        return pa.concat_tables(parts)

    def searched(part: DataFrame, kept: list[str], more: list[T.StructField]) -> DataFrame:
        pair = T.StructType([T.StructField("square", T.DoubleType()), *[known.schema[c] for c in keys], known.schema[value]])
        schema = T.StructType([*[part.schema[c] for c in kept], T.StructField("found", T.ArrayType(pair)), *more])
        return placed.groupBy("_cell").cogroup(part.repartition(len(leaves), "_cell").groupBy("_cell")).applyInArrow(
            lambda points, block: search(points, block, kept), schema)

    place = cell_of(F.struct(*features))
    placed = known.withColumn("_cell", place).repartition(len(leaves), "_cell")
    first = materialize(searched(asked.withColumns({"_cell": place, "_reach": F.lit(float("inf"))}), columns, [
        T.StructField("_reach", T.DoubleType()), T.StructField("_others", T.ArrayType(T.IntegerType()))]).withColumn(
        "_id", F.monotonically_increasing_id()))
    alone = first.filter(F.size("_others") == 0).select(*columns, "found")
    if len(leaves) == 1:
        return alone
    rest = first.filter(F.size("_others") > 0)
    again = searched(rest.select("_id", *features, "_reach", F.explode("_others").alias("_cell")), ["_id"], [])
    again = again.filter(F.size("found") > 0).groupBy("_id").agg(F.flatten(F.collect_list("found")).alias("_more"))
    both = F.concat("found", F.coalesce("_more", F.array()))
    return alone.union(rest.join(again, "_id", "left").select(*columns, F.slice(F.sort_array(both), 1, k).alias("found")))
