"""Quantile boosting from row counts, the topics of menus and the random search."""

import numpy as np
import pytest

from panelcast.operators import models
from panelcast.plans import menus, modeling

from oracle import data_dir


def test_one_round_finds_the_step_and_the_quantiles_of_its_sides(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.integers(0, 40, 3000), rng.uniform(0, 1, 3000)
    y = np.where(x <= 12, 5.0, 9.0) + noise
    df = spark.createDataFrame([(float(v), float(n), float(t)) for v, n, t in zip(x, noise[::-1], y)],
                               "x double, other double, y double")
    model = models.fit_quantile_boosting(df, ["other", "x"], "y", 0.9, rounds=1, max_depth=1, rate=1.0)
    root, left, right = model.trees[0]
    assert (root["feature"], root["threshold"]) == (1, 12.0)
    for leaf, side in ((left, x <= 12), (right, x > 12)):
        assert model.init + leaf["value"] == pytest.approx(np.quantile(y[side], 0.9), abs=0.01)


def test_fit_does_not_depend_on_how_rows_are_spread(spark, monkeypatch):
    df = spark.createDataFrame([(float(i * 7 % 31), float(i * 5 % 17), float(i * 3 % 23)) for i in range(900)],
                               "a double, b double, y double")
    one = models.fit_quantile_boosting(df.coalesce(1), ["a", "b"], "y", rounds=3, checkpoint_every=2)
    monkeypatch.setattr(models, "ROWS_PER_TASK", 200)
    many = models.fit_quantile_boosting(df.repartition(4), ["a", "b"], "y", rounds=3, checkpoint_every=5)
    for p, q in zip(one.trees, many.trees, strict=True):
        assert [n.get("threshold") for n in p] == [n.get("threshold") for n in q]
        assert [n.get("value", 0) for n in p] == pytest.approx([n.get("value", 0) for n in q])


def test_training_rows_are_stored_once(spark, monkeypatch):
    df = spark.createDataFrame([(float(i % 31), float(i * 3 % 23)) for i in range(300)], "a double, y double")
    stored, checkpoint = [], models.checkpoint
    monkeypatch.setattr(models, "checkpoint", lambda rows: stored.append(rows.columns) or checkpoint(rows))
    models.fit_quantile_boosting(df, ["a"], "y", rounds=5, checkpoint_every=1)
    assert stored == [["x", "y"]]


def test_a_round_adds_only_the_last_tree_to_what_is_cached(spark, monkeypatch):
    df = spark.createDataFrame([(float(i % 31), float(i * 3 % 23)) for i in range(300)], "a double, y double")
    added, after_tree = [], models._after_tree
    monkeypatch.setattr(models, "_after_tree", lambda blocks, nodes, rate: added.append(nodes) or after_tree(blocks, nodes, rate))
    chained = models.fit_quantile_boosting(df, ["a"], "y", rounds=5)
    assert len(added) == 4
    assert models.fit_quantile_boosting(df, ["a"], "y", rounds=5, checkpoint_every=1) == chained
    assert len(added) == 4


def test_counts_are_the_same_with_and_without_a_shuffle(spark, monkeypatch):
    df = spark.createDataFrame([(float(i * 7 % 31), float(i * 3 % 23)) for i in range(900)], "a double, y double")
    monkeypatch.setattr(models, "ROWS_PER_TASK", 200)
    plain = models.fit_quantile_boosting(df, ["a"], "y", rounds=2)
    monkeypatch.setattr(models, "FEW_TASKS", 1)
    assert models.fit_quantile_boosting(df, ["a"], "y", rounds=2) == plain


def test_constant_rows_give_a_single_leaf(spark):
    df = spark.createDataFrame([(1.0, 4.0)] * 50, "x double, y double")
    model = models.fit_quantile_boosting(df, ["x"], "y", rounds=2)
    assert [len(t) for t in model.trees] == [1, 1]
    assert df.select(model.raw_prediction().alias("p")).first()["p"] == pytest.approx(4.0, abs=1e-6)


def test_every_canteen_day_has_ten_topics_with_terms(spark):
    folder = data_dir("sf0.001")
    rows = menus.menu_topics(spark, folder, passes=2).collect()
    assert len(rows) == menus.canteen_day_menus(spark, folder).count()
    for r in rows:
        assert len(r["topic_weights"]) == 10 and sum(r["topic_weights"]) == pytest.approx(1.0)
        assert r["topic_weights"][r["dominant_topic"]] == max(r["topic_weights"])
        assert [len(t) for t in r["topic_terms"]] == [10] * 10
        assert r["dominant_terms"] == r["topic_terms"][r["dominant_topic"]]


def test_search_scores_every_setting_and_reports_what_time_left_out(spark):
    folder = data_dir("sf0.001")
    rows = modeling.random_search(spark, folder, n=4).collect()
    assert [r["candidate"] for r in rows] == [1, 2, 3, 4]
    assert all(r["status"] == "ok" and r["mean_rmse"] > 0 for r in rows)
    late = modeling.random_search(spark, folder, n=4, budget_seconds=-1).collect()
    assert {(r["status"], r["mean_rmse"]) for r in late} == {("skipped: time budget", None)}
