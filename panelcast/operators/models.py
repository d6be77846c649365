"""Models on Spark: linear fits from sufficient statistics, exact nearest
neighbours by a grid-cell join, and quantile gradient boosting on MLlib trees.

* Linear models need only the Gram matrix ``[1 x y]ᵀ[1 x y]``, one grouped
  aggregate (partial sums before the shuffle); the tiny solve runs on the
  driver. Grouping by fold gives every fold's fit from the same pass.
* Nearest neighbours are sought in the cell of space that holds the query, and in
  the others that can hold a nearer point, so the result is exact.
* Quantile boosting follows Friedman (2001): each round fits a regression
  tree to the negative gradient of the pinball loss, from row counts per bin,
  then sets every leaf to the alpha-quantile of its residuals. Trees are kept as data
  and scored as SQL ``CASE`` expressions, so prediction stays JVM-side.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.operators.cells import nearest_rows
from panelcast.operators.trees import find_leaves, tree_arrays
from panelcast.session import checkpoint, materialize


# ---------------------------------------------------------------- linear models

def gram_stats(df: DataFrame, features: Sequence[str], label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Sums of ``[1, x, y]`` outer products, per group."""
    z = ["_one", *features, label]
    cols = {"_one": F.lit(1.0), **{c: F.col(c).cast("double") for c in [*features, label]}}
    aggs = [F.sum(cols[a] * cols[b]).alias(f"{i}_{j}") for i, a in enumerate(z) for j, b in enumerate(z) if j >= i]
    return df.groupBy(*groups).agg(*aggs)


def gram_matrix(row, p: int) -> np.ndarray:
    """Symmetric ``(p+2)×(p+2)`` matrix from one row of :func:`gram_stats`."""
    m = np.zeros((p + 2, p + 2))
    for i in range(p + 2):
        for j in range(i, p + 2):
            v = row[f"{i}_{j}"] or 0.0
            m[i, j] = m[j, i] = v
    return m


def solve_ridge(g: np.ndarray, lam: float = 0.0) -> np.ndarray:
    """Minimise ``SSE/(2N) + lam/2·||β||²`` (intercept unpenalised); returns ``[b, β…]``.

    ``lam = 0`` gives ordinary least squares.
    """
    n = g[0, 0]
    p = g.shape[0] - 2
    mean_x, mean_y = g[0, 1:p + 1] / n, g[0, p + 1] / n
    sxx = g[1:p + 1, 1:p + 1] - n * np.outer(mean_x, mean_x)
    sxy = g[1:p + 1, p + 1] - n * mean_x * mean_y
    beta = np.linalg.lstsq(sxx + n * lam * np.eye(p), sxy, rcond=None)[0]
    return np.concatenate([[mean_y - mean_x @ beta], beta])


def sse_from_gram(g: np.ndarray, coef: np.ndarray) -> float:
    """Sum of squared errors of ``[b, β…]`` on the rows summarised by ``g``."""
    w = np.concatenate([coef, [-1.0]])
    return float(w @ g @ w)


def linear_prediction(features: Sequence[str], coef: Sequence[float]) -> Column:
    out = F.lit(float(coef[0]))
    for c, b in zip(features, coef[1:]):
        out = out + F.col(c).cast("double") * F.lit(float(b))
    return out


# ---------------------------------------------------------------- nearest neighbours

def knn_regression(train: DataFrame, query: DataFrame, features: Sequence[str], target: str,
                   keys: Sequence[str], k: int = 5, weights: str = "uniform", out: str = "prediction") -> DataFrame:
    """Exact k-nearest-neighbour regression (Euclidean, features as given).

    ``train`` holds ``keys``, ``features`` and ``target``; ``query`` holds
    ``keys`` and ``features``. Equal distances go to the smaller training key.
    The prediction is the mean target of the neighbours (``weights='distance'``:
    weighted by 1/distance, an exact match taking the matching mean alone).
    """
    feats, keys = list(features), list(keys)
    as_double = [F.col(c).cast("double").alias(c) for c in feats]
    known = train.select(*keys, *as_double, F.col(target).cast("double").alias("_y")).dropna(subset=feats)
    # Of equal points only the k with the smallest keys can be neighbours.
    equal = Window.partitionBy(*feats).orderBy(*keys)
    known = materialize(known.withColumn("_same", F.row_number().over(equal)).filter(F.col("_same") <= k).drop("_same"))
    near = nearest_rows(known, query.select(*keys, *as_double).dropna(subset=feats), feats, keys, "_y", k)
    near = near.filter(F.size("found") == k)

    def mean(of: Column) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda total, x: total + x) / F.size(of)

    pred = mean(F.col("found._y"))
    if weights == "distance":
        equal_rows = F.filter("found", lambda x: x["square"] == 0)
        pull = F.transform("found", lambda x: F.try_divide(F.lit(1.0), F.sqrt(x["square"])))
        pulled = F.zip_with(pull, "found", lambda w, x: w * x["_y"])
        pred = F.when(F.size(equal_rows) > 0, mean(equal_rows["_y"])).otherwise(F.try_divide(mean(pulled), mean(pull)))
    return near.select(*keys, pred.alias(out))


# ---------------------------------------------------------------- trees as data

def tree_from_mllib(java_model) -> list[dict]:
    """Flatten an MLlib regression tree into ``[{id, feature, threshold, left, right, value}]``."""
    nodes: list[dict] = []

    def walk(node) -> int:
        idx = len(nodes)
        nodes.append({})
        stats = {"value": float(node.prediction()),
                 "sse": float(node.impurity()) * float(node.impurityStats().count())}
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left, right = walk(node.leftChild()), walk(node.rightChild())
            nodes[idx] = {"id": idx, "feature": int(split.featureIndex()), "threshold": float(split.threshold()),
                          "left": left, "right": right, **stats}
        else:
            nodes[idx] = {"id": idx, **stats}
        return idx

    walk(java_model.rootNode())
    return nodes


def prune_to_leaves(nodes: list[dict], max_leaves: int) -> list[dict]:
    """Collapse the weakest splits (least squared-error reduction) until the
    tree has at most ``max_leaves`` leaves; a collapsed node predicts its mean."""
    nodes = [dict(n) for n in nodes]

    def is_leaf(i):
        return "feature" not in nodes[i]

    def leaves():
        seen, stack = [], [0]
        while stack:
            i = stack.pop()
            if is_leaf(i):
                seen.append(i)
            else:
                stack += [nodes[i]["left"], nodes[i]["right"]]
        return seen

    while len(leaves()) > max_leaves:
        cands = [n for n in nodes if "feature" in n and is_leaf(n["left"]) and is_leaf(n["right"])
                 and _reachable(nodes, n["id"])]
        weakest = min(cands, key=lambda n: n["sse"] - nodes[n["left"]]["sse"] - nodes[n["right"]]["sse"])
        for k in ("feature", "threshold", "left", "right"):
            weakest.pop(k)
    return nodes


def _reachable(nodes: list[dict], target: int) -> bool:
    stack = [0]
    while stack:
        i = stack.pop()
        if i == target:
            return True
        if "feature" in nodes[i]:
            stack += [nodes[i]["left"], nodes[i]["right"]]
    return False


def tree_expression(nodes: list[dict], features: Sequence[str], leaf_values: dict[int, float] | None = None,
                    leaf_ids: bool = False) -> Column:
    """A ``CASE`` expression walking the tree: the leaf id, or the leaf value
    (``leaf_values`` overriding the stored ones). Left when ``x <= threshold``."""
    def build(i: int) -> Column:
        n = nodes[i]
        if "feature" not in n:
            if leaf_ids:
                return F.lit(i)
            v = leaf_values.get(i, n["value"]) if leaf_values is not None else n["value"]
            return F.lit(float(v))
        return F.when(F.col(features[n["feature"]]).cast("double") <= F.lit(n["threshold"]), build(n["left"])) \
            .otherwise(build(n["right"]))
    return build(0)


JVM_TREE_LIMIT = 40


def ensemble_udf(trees: list[list[dict]], init: float, rate: float):
    """A pandas UDF adding ``init + rate·Σ tree(x)`` over the feature columns."""
    arrays = [tree_arrays(t) for t in trees]

    def score(batch: pd.DataFrame) -> pd.Series:
        x = batch.to_numpy(dtype=float, na_value=np.nan)
        out = np.full(len(x), float(init))
        for tree in arrays:
            out += rate * tree[4][find_leaves(x, tree)]
        return pd.Series(out)

    udf = F.pandas_udf(score, "double")

    def apply(*cols: Column) -> Column:
        return udf(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)]))

    return apply


def balanced_sum(terms: list[Column]) -> Column:
    """``terms[0] + terms[1] + ...`` as a balanced tree of additions."""
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


@dataclass
class QuantileBoostingModel:
    """A fitted quantile-boosting ensemble: start value, step and trees as data."""
    features: list[str]
    alpha: float
    init: float
    rate: float
    trees: list[list[dict]] = field(default_factory=list)

    def raw_prediction(self) -> Column:
        """The model output as a column over the feature columns.

        Up to ``JVM_TREE_LIMIT`` trees it is one JVM expression (a balanced sum
        of ``CASE`` trees, inside whole-stage codegen). Larger ensembles would
        generate more code than the JVM compiles in one method, so they are
        walked by an Arrow-batched pandas UDF with vectorised numpy steps."""
        if len(self.trees) <= JVM_TREE_LIMIT:
            return F.lit(self.init) + F.lit(self.rate) * balanced_sum(
                [tree_expression(nodes, self.features) for nodes in self.trees])
        return ensemble_udf(self.trees, self.init, self.rate)(
            *[F.col(c).cast("double") for c in self.features])

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "alpha": self.alpha, "init": self.init,
                           "rate": self.rate, "trees": self.trees})

    @classmethod
    def from_json(cls, text: str) -> "QuantileBoostingModel":
        d = json.loads(text)
        trees = [[{k: (int(v) if k in ("id", "feature", "left", "right") else v) for k, v in n.items()}
                  for n in t] for t in d["trees"]]
        return cls(d["features"], d["alpha"], d["init"], d["rate"], trees)


#: Bins per feature in which splits are sought.
BINS = 64
#: Cells of the residuals' range from which leaf quantiles are read.
CELLS = 4096
#: Most training rows that one task holds, and those it works on at once.
ROWS_PER_TASK, BLOCK_ROWS = 1_000_000, 65_536
#: Tasks whose counts are few enough to be added up at once.
FEW_TASKS = 64


def _pack_rows(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Training rows in blocks: bin numbers ``x``, feature after feature, and targets ``y``."""
    def block(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        x, y = (np.concatenate(p, axis=-1) for p in zip(*parts))
        return pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [y.tobytes()]})

    def pack(batches):
        parts, held = [], 0
        for b in batches:
            cols = [b.column(i).to_numpy(zero_copy_only=False) for i in range(len(cuts) + 1)]
            parts.append((np.array([np.searchsorted(c, v) for c, v in zip(cuts, cols)], dtype=np.uint8),
                          cols[-1].astype(float)))
            held += b.num_rows
            if held >= BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if held:
            yield block(parts)

    return rows.mapInArrow(pack, "x binary, y binary")


def _bin_leaves(bins: np.ndarray, nodes: list[dict]) -> np.ndarray:
    """The leaf of each row in a tree whose thresholds are bin numbers. ``bins`` has a line
    for each feature. Adding up whole lines is many times faster than walking row by row."""
    leaf = np.zeros(bins.shape[1], dtype=np.min_scalar_type(len(nodes)))
    number = leaf.dtype.type
    for n in nodes:  # parents come before their children, and a right child after its left one
        if "feature" in n:
            step = (bins[n["feature"]] > n["threshold"]).astype(number) + number(n["left"] - n["id"])
            leaf += step * (leaf == n["id"]).astype(number)
    return leaf


def _subtract_trees(left: np.ndarray, bins: np.ndarray, trees: list[list[dict]], rate: float) -> np.ndarray:
    for nodes in trees:
        left = left - np.array([rate * n.get("value", 0.0) for n in nodes])[_bin_leaves(bins, nodes)]
    return left


def _with_residuals(packed: DataFrame, width: int, init: float, trees: list[list[dict]], rate: float) -> RDD:
    """The stored blocks as bin numbers and residuals: what ``init`` and ``trees`` leave of the targets."""
    def unpack(block):
        bins = np.frombuffer(block["x"], np.uint8).reshape(width, -1)
        return bins, _subtract_trees(np.frombuffer(block["y"]) - init, bins, trees, rate)

    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _after_tree(blocks: RDD, nodes: list[dict], rate: float) -> RDD:
    """The blocks with the residuals that one more tree leaves."""
    return blocks.map(lambda block: (block[0], _subtract_trees(block[1], block[0], [nodes], rate))).persist(
        StorageLevel.MEMORY_AND_DISK)


def _count_slots(blocks: RDD, shape: tuple[int, int], place, tasks: int) -> np.ndarray:
    """Training rows per slot, as whole numbers of ``shape``. ``place(bins, residuals)`` gives
    each row's slot in each line of the result."""
    def count(part):
        total = np.zeros(shape, dtype=np.int64)
        for bins, left in part:
            for line, slots in enumerate(place(bins, left)):
                total[line] += np.bincount(slots, minlength=shape[1])
        yield total

    counts = blocks.mapPartitions(count)
    return counts.treeReduce(np.add) if tasks > FEW_TASKS else sum(counts.collect())


def _best_split(n: np.ndarray, grad: np.ndarray, min_rows: int) -> tuple[int, int] | None:
    """Feature and last left bin of the split that lowers the squared error most, from
    the rows and the gradient's sum per feature and bin."""
    left_n, left_g = n.cumsum(axis=1), grad.cumsum(axis=1)
    all_n, all_g = left_n[:, -1:], left_g[:, -1:]
    right_n, right_g = all_n - left_n, all_g - left_g
    gain = (left_g ** 2 / np.maximum(left_n, 1) + right_g ** 2 / np.maximum(right_n, 1)
            - all_g ** 2 / np.maximum(all_n, 1))
    gain[(left_n < min_rows) | (right_n < min_rows)] = 0.0
    feature, last = np.unravel_index(gain.argmax(), gain.shape)
    return (int(feature), int(last)) if gain[feature, last] > 1e-9 else None


def _grow_tree(count, width: int, alpha: float, max_depth: int, min_rows: int) -> list[dict]:
    """A regression tree on the gradient of the pinball loss, its thresholds as bin
    numbers. ``count(shape, place)`` counts the training rows."""
    nodes: list[dict] = [{"id": 0}]
    level = [0]
    for _ in range(max_depth):
        size = 2 * len(nodes) * BINS

        def by_bin(bins, left, size=size):
            number = np.min_scalar_type(size).type
            side = (_bin_leaves(bins, nodes) * number(2) + (left > 0)) * number(BINS)
            return (side + line for line in bins)

        sides = count((width, size), by_bin).reshape(width, len(nodes), 2, BINS).swapaxes(0, 1)
        n, above = sides.sum(axis=2), sides[:, :, 1]
        grad = above * alpha - (n - above) * (1 - alpha)
        grown = []
        for i in level:
            split = _best_split(n[i], grad[i], min_rows)
            if split:
                left, right = len(nodes), len(nodes) + 1
                nodes[i].update(feature=split[0], threshold=split[1], left=left, right=right)
                nodes += [{"id": left}, {"id": right}]
                grown += [left, right]
        level = grown
        if not level:
            break
    return nodes


def _leaf_quantiles(count, nodes: list[dict], alpha: float, reach: float) -> None:
    """Set each leaf to the ``alpha``-quantile of its residuals, which lie within ``reach`` of 0."""
    cell = 2 * reach / CELLS

    def by_residual(bins, left):
        cells = np.clip((left + reach) / cell, 0, CELLS - 1).astype(np.int64)
        return [_bin_leaves(bins, nodes) * np.int64(CELLS) + cells]

    n = count((1, len(nodes) * CELLS), by_residual).reshape(len(nodes), CELLS)
    for node in nodes:
        if "feature" not in node:
            upto = n[node["id"]].cumsum()
            at = int(np.searchsorted(upto, alpha * upto[-1]))
            inside = (alpha * upto[-1] - upto[at]) / max(n[node["id"], at], 1) + 1
            node["value"] = float((at + inside) * cell - reach)


def fit_quantile_boosting(train: DataFrame, features: Sequence[str], label: str, alpha: float = 0.9,
                          rounds: int = 150, max_depth: int = 3, rate: float = 0.1,
                          min_rows: int = 20, checkpoint_every: int = 25) -> QuantileBoostingModel:
    """Gradient boosting on the pinball loss at ``alpha``.

    Features are cut into ``BINS`` bins once. Each level of a tree, and then its leaf
    quantiles, take one pass in which every task counts its rows and Spark adds up the
    counts, so what reaches the driver depends on the tree's size alone. Leaf quantiles
    are exact to one of ``CELLS`` cells of the residuals' range. Each round's residuals are
    cached with the rows; every ``checkpoint_every`` rounds they are computed from the stored
    rows again, so that a lost executor costs no more than that many rounds of them.
    """
    feats = list(features)
    width = len(feats)
    data = materialize(train.select(*[F.col(c).cast("double").alias(c) for c in feats],
                                    F.col(label).cast("double").alias("_y")))
    steps = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    known = data.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_y", alpha, 10000).alias("init"),
                     F.min("_y").alias("lo"), F.max("_y").alias("hi"),
                     *[F.percentile_approx(c, steps, 10000).alias(f"cut_{i}") for i, c in enumerate(feats)]).first()
    cuts = [np.unique(np.array(known[f"cut_{i}"] or [], dtype=float)) for i in range(width)]
    reach = max(known["hi"] - known["lo"], 1e-9)
    model = QuantileBoostingModel(feats, alpha, float(known["init"]), rate)
    tasks = max(known["n"] // ROWS_PER_TASK + 1, min(known["n"] // 20_000 + 1, data.sparkSession.sparkContext.defaultParallelism))
    packed = checkpoint(_pack_rows(data.repartition(tasks), cuts))
    blocks, spent = _with_residuals(packed, width, model.init, [], rate), None
    fitted: list[list[dict]] = []

    def count(shape, place):
        return _count_slots(blocks, shape, place, tasks)

    for m in range(1, rounds + 1):
        nodes = _grow_tree(count, width, alpha, max_depth, min_rows)
        if spent:
            spent.unpersist()
        _leaf_quantiles(count, nodes, alpha, reach)
        fitted.append(nodes)
        if m < rounds:
            spent = blocks
            blocks = (_after_tree(blocks, nodes, rate) if m % checkpoint_every
                      else _with_residuals(packed, width, model.init, list(fitted), rate))
    blocks.unpersist()
    model.trees = [[{**n, "threshold": float(cuts[n["feature"]][n["threshold"]])} if "feature" in n else n
                    for n in nodes] for nodes in fitted]
    return model
