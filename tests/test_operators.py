"""Operators on small tables built here, checked against brute force or exact laws."""

import datetime as dt
import json
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import features as fx
from panelcast.operators import models as mdl
from panelcast.operators import timeseries as ts
from panelcast.operators.calendar import event_proximity, event_runs
from panelcast.operators.relational import assign_interval, first_per_key, row_numbers


def test_first_per_key_takes_latest_and_collapses_copies(spark):
    rows = [("a", 1, 10, "x"), ("a", 1, 10, "x"), ("a", 2, 5, "y"), ("b", 1, None, "z"), ("b", 1, 3, "w")]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    got = {r["k"]: (r["t"], r["id"], r["v"]) for r in first_per_key(df, ["k"], ["t", "id"], last=True).collect()}
    assert got == {"a": (2, 5, "y"), "b": (1, 3, "w")}


def test_rows_are_numbered_without_storing_them_at_full_length(spark):
    def stored() -> int:
        found = os.walk(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in found for name in names)

    before = stored()
    df = spark.range(20_000).selectExpr("id", "repeat('soup ', 40) AS text")
    assert row_numbers(df, ["id"], "n").filter("n = id + 1 AND length(text) = 200").count() == 20_000
    assert stored() - before < 20_000 * 200 / 5


def test_row_numbers_dense_per_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("pqr"), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = row_numbers(df, ["x"], "n", groups=["g"], partitions=7).collect()
    for g in "pqr":
        mine = sorted((r["x"], r["n"]) for r in got if r["g"] == g)
        assert [n for _, n in mine] == list(range(1, len(mine) + 1))


def test_assign_interval_uncovered_and_overlap(spark):
    d = dt.date
    facts = spark.createDataFrame([(d(2020, 1, 1),), (d(2020, 1, 5),), (d(2020, 2, 1),)], "date date")
    years = spark.createDataFrame([("A", d(2019, 12, 30), d(2020, 1, 5)), ("B", d(2020, 1, 5), d(2020, 1, 9)),
                                   ("C", d(2020, 3, 1), d(2020, 2, 1))], "period string, start_date date, end_date date")
    got = sorted((r["date"], r["period"] or "") for r in assign_interval(facts, "date", years, "period").collect())
    assert got == [(d(2020, 1, 1), "A"), (d(2020, 1, 5), "A"), (d(2020, 1, 5), "B"), (d(2020, 2, 1), "")]


def test_event_proximity_matches_brute_force(spark):
    d0 = dt.date(2020, 1, 1)
    days = [d0 + dt.timedelta(i) for i in range(60)]
    events = [d0 + dt.timedelta(i) for i in (-5, 3, 4, 20, 75)]
    spine = spark.createDataFrame([(x,) for x in days], "date date")
    ev = spark.createDataFrame([("e", x) for x in events], "kind string, date date")
    got = {r["date"]: (r["days_until_e"], r["days_since_e"]) for r in event_proximity(spine, ev, ["e"]).collect()}
    for x in days:
        nxt = min(((e - x).days for e in events if e >= x), default=0)
        last = min(((x - e).days for e in events if e <= x), default=0)
        assert got[x] == (nxt, last)


def test_event_runs(spark):
    d0 = dt.date(2021, 5, 1)
    ds = [d0, d0 + dt.timedelta(1), d0 + dt.timedelta(2), d0 + dt.timedelta(5), d0 + dt.timedelta(5)]
    df = spark.createDataFrame([("s", x) for x in ds], "kind string, date date")
    got = sorted((r["first_day"], r["last_day"], r["n_days"]) for r in event_runs(df).collect())
    assert got == [(d0, d0 + dt.timedelta(2), 3), (d0 + dt.timedelta(5), d0 + dt.timedelta(5), 1)]


def test_ridge_and_ols_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = 2 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    g = mdl.gram_matrix(mdl.gram_stats(df, ["a", "b", "c"], "y").first(), 3)
    ols = mdl.solve_ridge(g, 0.0)
    xa = np.column_stack([np.ones(300), x])
    assert np.allclose(ols, np.linalg.lstsq(xa, y, rcond=None)[0], atol=1e-8)
    lam = 1.0
    ridge = mdl.solve_ridge(g, lam)
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 300 * lam * np.eye(3), xc.T @ yc)
    assert np.allclose(ridge[1:], beta, atol=1e-8)
    assert math.isclose(mdl.sse_from_gram(g, ols), float(((xa @ ols - y) ** 2).sum()), rel_tol=1e-6)


@pytest.mark.parametrize("weights", ["uniform", "distance"])
def test_knn_matches_brute_force(spark, weights):
    rng = np.random.default_rng(1)
    # clustered points with repeated coordinates, so ties and dense cells occur
    centres = rng.integers(0, 50, size=(6, 2)).astype(float)
    train = np.vstack([c + rng.integers(0, 3, size=(40, 2)) for c in centres])
    query = np.vstack([rng.integers(-5, 60, size=(30, 2)).astype(float), train[:5]])
    ty = rng.normal(size=len(train))
    tdf = spark.createDataFrame([(i, float(a), float(b), float(v)) for i, ((a, b), v) in enumerate(zip(train, ty))],
                                "id long, a double, b double, y double")
    qdf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(query)], "id long, a double, b double")
    got = {r["id"]: r["p"] for r in mdl.knn_regression(tdf, qdf, ["a", "b"], "y", ["id"], 5, weights, out="p").collect()}
    for i, q in enumerate(query):
        dist = np.sqrt(((train - q) ** 2).sum(1))
        idx = np.lexsort((np.arange(len(train)), dist))[:5]
        if weights == "uniform":
            exp = ty[idx].mean()
        elif (dist[idx] == 0).any():
            exp = ty[idx][dist[idx] == 0].mean()
        else:
            exp = (ty[idx] / dist[idx]).sum() / (1 / dist[idx]).sum()
        assert math.isclose(got[i], exp, rel_tol=1e-9, abs_tol=1e-12)


def _tree(rnd, nfeat):
    nodes = []

    def build(depth):
        i = len(nodes)
        nodes.append({})
        if depth == 3:
            nodes[i] = {"id": i, "value": rnd.uniform(-1, 1)}
        else:
            left, right = build(depth + 1), build(depth + 1)
            nodes[i] = {"id": i, "feature": rnd.randrange(nfeat), "threshold": rnd.uniform(-1, 1),
                        "left": left, "right": right, "value": 0.0}
        return i

    build(0)
    return nodes


def test_large_ensemble_udf_equals_jvm_expression(spark):
    rnd = random.Random(5)
    feats = ["f0", "f1", "f2"]
    trees = [_tree(rnd, 3) for _ in range(60)]
    df = spark.createDataFrame([tuple(rnd.uniform(-1.5, 1.5) for _ in feats) for _ in range(200)], "f0 double, f1 double, f2 double")
    big = mdl.QuantileBoostingModel(feats, 0.9, 1.0, 0.1, trees)
    jvm = F.lit(1.0) + F.lit(0.1) * mdl.balanced_sum([mdl.tree_expression(t, feats) for t in trees])
    rows = df.select(big.raw_prediction().alias("u"), jvm.alias("j")).collect()
    assert all(math.isclose(r["u"], r["j"], abs_tol=1e-9) for r in rows)


def test_quantile_boosting_coverage(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, size=2000)
    y = np.sqrt(x) * 3 + rng.exponential(1.0, size=2000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    model = mdl.fit_quantile_boosting(df, ["x"], "y", alpha=0.9, rounds=15, rate=0.3, min_rows=20)
    pred = df.withColumn("p", model.raw_prediction())
    cover = pred.agg(F.avg((F.col("y") <= F.col("p")).cast("double"))).first()[0]
    assert 0.85 <= cover <= 0.95
    const = float(np.quantile(y, 0.9))
    pin = pred.agg(F.avg(F.greatest(0.9 * (F.col("y") - F.col("p")), -0.1 * (F.col("y") - F.col("p"))))).first()[0]
    const_pin = float(np.mean(np.maximum(0.9 * (y - const), -0.1 * (y - const))))
    assert pin < const_pin


def test_partial_autocorrelation_keeps_the_series(spark):
    """Made-up ACF values: at lag 2, (r2 - r1^2) / (1 - r1^2)."""
    rows = [("a", 0, 1.0), ("a", 1, 0.5), ("a", 2, 0.4), ("b", 0, 1.0), ("b", 1, -0.2), ("b", 2, 0.1)]
    acf = spark.createDataFrame(rows, "site string, lag int, acf double")
    got = {(r["site"], r["lag"]): r["pacf"] for r in ts.partial_autocorrelation(acf, ["site"]).collect()}
    assert got["a", 2] == pytest.approx((0.4 - 0.25) / 0.75) and got["b", 2] == pytest.approx((0.1 - 0.04) / 0.96)
    one = ts.partial_autocorrelation(acf.filter("site = 'a'").drop("site")).collect()
    assert {r["lag"]: r["pacf"] for r in one}[1] == pytest.approx(0.5)


def test_power_exponent_counts_equal_values_by_their_number(spark):
    rng = np.random.default_rng(2)
    values = np.floor(rng.lognormal(3, 0.8, 4000)) - 3
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    best = fx.fit_yeo_johnson(df, ["v"])["v"]

    def likelihood(lam):
        x = np.abs(values)
        up, down = ((x + 1) ** lam - 1) / lam, -((x + 1) ** (2 - lam) - 1) / (2 - lam)
        return -len(x) / 2 * np.log(np.where(values >= 0, up, down).var()) + (lam - 1) * (np.sign(values) * np.log1p(x)).sum()

    grid = np.arange(-0.9995, 1.5, 0.001)
    assert abs(best - grid[np.argmax([likelihood(g) for g in grid])]) <= 0.001


def test_power_exponents_are_sought_over_distinct_values(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(fx, "checkpoint", lambda df: kept.append(df.cache()) or kept[-1])
    fx.fit_yeo_johnson(spark.range(3000).selectExpr("id % 7 AS v"), ["v"])
    assert [df.count() for df in kept] == [7]
