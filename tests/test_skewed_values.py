"""Quantiles, neighbours, shuffles and boosting where many rows are equal."""

import numpy as np
import pytest

from panelcast.operators import models, profiling


def test_quantiles_with_one_value_on_most_rows(spark):
    rng = np.random.default_rng(1)
    values = {"a": [7.0] * 5000 + rng.normal(size=40).tolist(), None: rng.normal(size=101).tolist(), "c": [1.0]}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in profiling.exact_quantiles(df, ["g"], "v", {"low": 0.003, "mid": 0.5, "top": 1.0}).collect()}
    assert set(out) == set(values)
    for g, vs in values.items():
        assert out[g].n == len(vs)
        assert [out[g].low, out[g].mid, out[g].top] == pytest.approx(np.quantile(vs, [0.003, 0.5, 1.0]).tolist())
    whole = profiling.exact_quantiles(df, [], "v", {"mid": 0.25}).first()
    assert whole.mid == pytest.approx(np.quantile([v for vs in values.values() for v in vs], 0.25))


@pytest.mark.parametrize("inputs", [2, 5])
def test_neighbours_stay_exact_among_equal_points(spark, inputs):
    rng = np.random.default_rng(inputs)
    x = np.concatenate([np.ones((300, inputs)), rng.integers(0, 6, (200, inputs)), rng.normal(3, 2, (60, inputs))])
    y = rng.normal(size=len(x))
    queries = np.concatenate([np.ones((2, inputs)), rng.normal(3, 3, (25, inputs))])
    names = [f"x{i}" for i in range(inputs)]
    train = spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                                  ["id", *names, "y"])
    query = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(queries)], ["id", *names])
    out = {r.id: r.prediction for r in models.knn_regression(train, query, names, "y", ["id"], k=5).collect()}
    for i, q in enumerate(queries):
        near = np.lexsort((np.arange(len(x)), np.sqrt(((x - q) ** 2).sum(axis=1))))[:5]
        assert out[i] == pytest.approx(y[near].mean())


def test_boosting_leaves_nothing_cached(spark):
    df = spark.createDataFrame([(float(i % 17), float(i % 5)) for i in range(400)], "x double, y double")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    model = models.fit_quantile_boosting(df, ["x"], "y", rounds=5, checkpoint_every=2)
    assert len(model.trees) == 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
