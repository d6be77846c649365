"""Regression from all training rows within a distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.cells import LEAF_ROWS, halve, regions, sampled_cells
from panelcast.operators.trees import find_leaves, tree_arrays
from panelcast.session import materialize

METRICS = ("manhattan", "euclidean")
WEIGHTS = ("distance", "uniform")

#: Points that a task asks about at once.
ASKED_ROWS = 8_192
#: What a task adds up for a point: rows near it, rows equal to it with their target, and the
#: weights of the others with their weighted target.
SUMS = ["n", "same_n", "same_total", "weight", "weighted"]


def _length(gaps: Sequence[np.ndarray], metric: str) -> np.ndarray:
    total = 0.0
    for gap in gaps:
        total = total + (np.abs(gap) if metric == "manhattan" else gap * gap)
    return total if metric == "manhattan" else np.sqrt(total)


def _reaches(asked: np.ndarray, lo: np.ndarray, hi: np.ndarray, radius: float, metric: str) -> np.ndarray:
    """The rows of ``asked`` that have a part of the box within the radius."""
    gaps = [np.maximum(np.maximum(lo[i] - asked[:, i], asked[:, i] - hi[i]), 0) for i in range(len(lo))]
    return np.flatnonzero(_length(gaps, metric) <= radius * (1 + 1e-9))


def sums_within(points: np.ndarray, n: np.ndarray, total: np.ndarray, asked: np.ndarray, radius: float, metric: str,
                weights: str) -> np.ndarray:
    """``SUMS`` for each of ``asked`` over the points at most ``radius`` away. A point stands
    for ``n`` equal rows whose targets add up to ``total``."""
    out = np.zeros((len(SUMS), len(asked)))
    for rows in halve(points, LEAF_ROWS)[1].values() if len(points) else ():
        x = points[rows]
        near = _reaches(asked, x.min(axis=0), x.max(axis=0), radius, metric)
        for start in range(0, len(near), ASKED_ROWS):
            part = near[start:start + ASKED_ROWS]
            d = _length([asked[part, i, None] - x[None, :, i] for i in range(x.shape[1])], metric)
            inside, same = d <= radius, d == 0
            pull = inside & ~same if weights == "distance" else inside
            pull = np.divide(1.0, d, out=np.zeros_like(d), where=pull) if weights == "distance" else pull.astype(float)
            out[:, part] += [inside @ n[rows], same @ n[rows], same @ total[rows], pull @ n[rows], pull @ total[rows]]
    return out


def radius_regression(train: DataFrame, query: DataFrame, features: Sequence[str], target: str, radius: float,
                      metric: str = "manhattan", weights: str = "distance") -> DataFrame:
    """``query`` with ``n_neighbors`` and ``estimate``, the weighted mean target of all training
    rows at most ``radius`` away; NULL without neighbours.

    Neighbours weigh 1/distance, but where some lie at distance 0 only those count; or all
    weigh the same (``uniform``). Rows with a NULL feature are no one's neighbour and have none.

    Equal points are first merged into one with its row count, on both sides. Space is cut into
    cells of about equally many training points. A point is sent to the cells that its radius
    touches, where a task adds up its neighbours, so pairs of points are never rows of a table.
    """
    if radius <= 0 or metric not in METRICS or weights not in WEIGHTS:
        raise ValueError(f"radius must be positive, metric one of {METRICS} and weights one of {WEIGHTS}")
    at = [f"_at{i}" for i in range(len(features))]

    def points(df: DataFrame, *more: str) -> DataFrame:  # adding 0 turns -0 into 0
        return df.select(*[(F.col(f).cast("double") + 0.0).alias(a) for f, a in zip(features, at)], *more).dropna(subset=at)

    known = materialize(points(train.filter(F.col(target).isNotNull()), target).groupBy(*at).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col(target).cast("double")).alias("total")))
    nodes = sampled_cells(known, at)
    tree, (lo, hi) = tree_arrays(nodes), regions(nodes, len(at))
    leaves = np.flatnonzero(tree[5])

    @F.pandas_udf("array<int>")
    def touched(batch: pd.DataFrame) -> pd.Series:
        asked = batch.to_numpy(dtype=float)
        found = [(near, leaf) for leaf in leaves for near in [_reaches(asked, lo[leaf], hi[leaf], radius, metric)]]
        rows, cells = np.concatenate([r for r, _ in found]), np.repeat([c for _, c in found], [len(r) for r, _ in found])
        order = np.argsort(rows, kind="stable")
        return pd.Series(np.split(cells[order].astype(np.int32), np.searchsorted(rows[order], np.arange(1, len(asked)))))

    @F.pandas_udf("int")
    def cell_of(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(find_leaves(batch.to_numpy(dtype=float), tree).astype(np.int32))

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        x, q = (np.column_stack([t.column(a).to_numpy() for a in at]) for t in (near, asked))
        sums = sums_within(x, near.column("n").to_numpy(), near.column("total").to_numpy(), q, radius, metric, weights)
        return pa.table({a: asked.column(a) for a in at} | dict(zip(SUMS, sums)))

    asked = points(query).distinct().withColumn("_cell", F.explode(touched(F.struct(*at))))
    placed = known.withColumn("_cell", cell_of(F.struct(*at)))
    found = placed.repartition(len(leaves), "_cell").groupBy("_cell").cogroup(
        asked.repartition(len(leaves), "_cell").groupBy("_cell")).applyInArrow(
        search, ", ".join(f"{c} double" for c in [*at, *SUMS]))
    found = found.groupBy(*at).agg(*[F.sum(c).alias(c) for c in SUMS]).filter("n > 0")
    mean = F.try_divide("weighted", "weight")
    if weights == "distance":
        mean = F.when(F.col("same_n") > 0, F.try_divide("same_total", "same_n")).otherwise(mean)
    found = found.select(*at, F.col("n").cast("long").alias("n_neighbors"), mean.alias("estimate"))
    keyed = query.withColumns({a: F.col(f).cast("double") + 0.0 for f, a in zip(features, at)})
    return keyed.join(found, at, "left").drop(*at).withColumn("n_neighbors", F.coalesce("n_neighbors", F.lit(0)).cast("long"))
