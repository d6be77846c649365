"""Radius neighbours, drift between two sets of rows, and balanced splits, against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import cells
from panelcast.operators.drift import number_drift, text_drift
from panelcast.operators.neighbors import radius_regression
from panelcast.operators.sampling import draw, stratified_splits
from panelcast.plans import modeling


@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
@pytest.mark.parametrize("weights", ["distance", "uniform"])
def test_radius_regression_matches_all_distances(spark, metric, weights):
    rng = random.Random(5)

    def point():
        return tuple(None if rng.random() < 0.03 else rng.choice([rng.randint(-6, 9), 0.3, 0.1]) * 1.0 for _ in range(3))

    train = [(*point(), rng.choice([None, rng.random(), 2.0])) for _ in range(300)]
    query = [(i, *point()) for i in range(80)] + [(98, 500.0, 0.0, 0.0), (99, 3.0, 3.0, 3.0), (100, 3.0, 3.0, 3.0)]
    train += [(3.0, 5.0, 4.0, 7.0), (3.0, 3.0, 3.0, 1.0), (3.0, 3.0, 3.0, 2.0)]
    got = radius_regression(spark.createDataFrame(train, "a double, b double, c double, y double"),
                            spark.createDataFrame(query, "id int, a double, b double, c double"),
                            ["a", "b", "c"], "y", 3, metric, weights).collect()
    assert len(got) == len(query)
    by_id = {r["id"]: r for r in got}
    for i, *at in query:
        near = []
        for *p, y in train:
            if None not in at and None not in p and y is not None:
                gaps = [abs(u - v) for u, v in zip(at, p)]
                d = gaps[0] + gaps[1] + gaps[2] if metric == "manhattan" else math.sqrt(sum(g * g for g in gaps))
                if d <= 3:
                    near.append((d, y))
        same = [(1, y) for d, y in near if d == 0]
        weighed = [(1, y) for _, y in near] if weights == "uniform" else same or [(1 / d, y) for d, y in near]
        want = sum(w * y for w, y in weighed) / sum(w for w, _ in weighed) if near else None
        assert by_id[i]["n_neighbors"] == len(near)
        assert by_id[i]["estimate"] == (None if want is None else pytest.approx(want))


def test_radius_regression_adds_up_pairs_inside_the_cells_of_space(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 40)
    df = spark.range(1500).selectExpr("id", "id % 50 + 0D AS a", "id DIV 50 + 0D AS b", "id % 7 + 0D AS y")
    found = radius_regression(df, df, ["a", "b"], "y", 4, weights="uniform")
    rows = [(r["a"], r["b"], r["y"]) for r in df.collect()]
    for r in found.filter("id % 10 = 0").collect():
        near = [y for a, b, y in rows if abs(a - r["a"]) + abs(b - r["b"]) <= 4]
        assert (r["n_neighbors"], r["estimate"]) == (len(near), pytest.approx(sum(near) / len(near)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" in plan and plan.count("Generate") == 1


def test_unknown_options_are_refused(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "a double, y double")
    for options in ({"radius": 0}, {"radius": 1, "metric": "cosine"}, {"radius": 1, "weights": "none"}):
        with pytest.raises(ValueError):
            radius_regression(df, df, ["a"], "y", **options)


def test_drift_matches_the_plain_shares(spark):
    rng = random.Random(2)
    old = [(rng.choice([None, 1.0, 2.0, 2.5, rng.random() * 9]), rng.choice([None, "a", "b", "A"]), 1.0, None) for _ in range(200)]
    new = [(rng.choice([None, 2.0, 11.0, -1.0, rng.random() * 9]), rng.choice(["a", "c", "b"]), None, None) for _ in range(70)]
    frames = [spark.createDataFrame(rows, "x double, t string, gone double, none double").repartition(3) for rows in (old, new)]
    got = {r["field"]: r for r in number_drift(*frames, ["x", "gone", "none"]).union(text_drift(*frames, ["t"])).collect()}
    a, b = ([r[0] for r in rows if r[0] is not None] for rows in (old, new))
    x = got["x"]
    assert (x["n_old"], x["n_new"]) == (len(a), len(b))
    assert x["missing_old"] == pytest.approx(1 - len(a) / 200) and x["missing_new"] == pytest.approx(1 - len(b) / 70)
    assert x["new_share"] == pytest.approx(sum(v < min(a) or v > max(a) for v in b) / len(b))
    assert x["shift"] == pytest.approx(max(abs(sum(u <= v for u in a) / len(a) - sum(u <= v for u in b) / len(b)) for v in a + b))
    s, t = Counter(r[1] for r in old if r[1]), Counter(r[1] for r in new)
    assert got["t"]["new_share"] == pytest.approx(t["c"] / 70)
    assert got["t"]["shift"] == pytest.approx(sum(abs(s[v] / s.total() - t[v] / 70) for v in s | t) / 2)
    assert tuple(got["gone"])[1:] == (200, 0, 0, 1, None, None)
    assert tuple(got["none"])[1:] == (0, 0, 1, 1, None, None)


@pytest.fixture
def days(spark):
    """Made-up rows of three classes, one of them null, with a null key."""
    rows = [("A" if i % 3 else None, i, 0 if i % 10 else 1 if i % 20 else None) for i in range(1013)]
    return spark.createDataFrame(rows, "entity string, day int, strike int")


def test_draw_takes_exactly_the_quota(spark, days):
    rows = days.withColumn("quota", F.when(F.col("strike") == 0, 100).when(F.col("strike") == 1, 0).otherwise(5000))
    drawn = draw(rows, ["strike"], "quota", ["entity", "day"], seed=1)
    assert drawn.count() == 1013
    assert {r["strike"]: r["n"] for r in drawn.filter("drawn").groupBy("strike").agg(F.count("*").alias("n")).collect()} == {
        0: 100, None: rows.filter("strike IS NULL").count()}


def test_draw_moves_no_rows_but_those_at_the_threshold(spark, days):
    drawn = draw(days.withColumn("quota", F.lit(100)), ["strike"], "quota", ["entity", "day"], seed=1)
    assert "Exchange hashpartitioning" not in drawn._jdf.queryExecution().executedPlan().toString()


def test_splits_keep_shares_and_copies_balance(spark, days):
    keys = ["entity", "day"]
    out = stratified_splits(days, keys, "strike", n_splits=3).cache()
    assert out.count() == 3 * 1013 == out.select("split", *keys).distinct().count()
    sizes = Counter(r["strike"] for r in days.collect())
    tests = Counter((r["split"], r["strike"]) for r in out.filter("role = 'test'").collect())
    assert tests == {(s, c): math.floor(0.2 * n + 0.5) for s in (1, 2, 3) for c, n in sizes.items()}
    most = max(n - math.floor(0.2 * n + 0.5) for n in sizes.values())
    sums = out.filter("role = 'train'").groupBy("split", "strike").agg(F.sum("copies").alias("n"),
                                                                       (F.max("copies") - F.min("copies")).alias("spread"))
    assert all(r["n"] == most and r["spread"] <= 1 for r in sums.collect())
    again = stratified_splits(days.repartition(5), keys, "strike", n_splits=3)
    assert again.exceptAll(out).isEmpty()
    test_days = [{r["day"] for r in out.filter(f"role = 'test' AND split = {s}").collect()} for s in (1, 2)]
    assert test_days[0] != test_days[1]


def test_nearest_rows_are_exact_across_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 60)
    monkeypatch.setattr(cells, "SAMPLED", 10)
    rng = np.random.default_rng(4)
    x, asked = rng.integers(0, 12, (900, 3)).astype(float), rng.integers(-9, 20, (150, 3)).astype(float)
    columns = "id long, a double, b double, c double"
    known = spark.createDataFrame([(i, *map(float, r), float(i)) for i, r in enumerate(x)], columns + ", y double")
    query = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(asked)], columns)
    found = {r.id: r.found for r in cells.nearest_rows(known, query, ["a", "b", "c"], ["id"], "y", 5).collect()}
    for i, q in enumerate(asked):
        squares = ((x - q) ** 2).sum(axis=1)
        near = np.lexsort((np.arange(len(x)), squares))[:5]
        assert [(f.id, f.square) for f in found[i]] == [(n, squares[n]) for n in near]


def test_ensemble_members_find_neighbours_across_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 40)
    monkeypatch.setattr(cells, "SAMPLED", 10)
    rng = np.random.default_rng(6)
    x = rng.integers(0, 9, (260, 4)).astype(float)
    rows = spark.createDataFrame(
        [(f"{i:03}", 1, *map(float, r), float(i % 13), "train" if i < 220 else "holdout") for i, r in enumerate(x)],
        ["entity", "date", *modeling.INPUTS, "y", "part"])
    found = {int(r.entity): r.knn for r in modeling.holdout_predictions(rows).collect()}
    assert sorted(found) == list(range(220, 260))
    for i, value in found.items():
        near = np.argsort(((x[:220] - x[i]) ** 2).sum(axis=1), kind="stable")[:5]
        assert value == pytest.approx((near % 13).mean())
