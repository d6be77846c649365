"""Settings of the random search are drawn each on its own; a shared fit scores like separate ones."""

import pytest

from panelcast.plans import modeling


def test_shared_fit_scores_like_separate_ones(spark):
    rows = spark.createDataFrame([tuple(float((i * p) % 11) for p in (1, 3, 5, 7)) + (float(i % 11),)
                                  for i in range(120)], [*modeling.INPUTS, "y"])
    data = modeling._vectors(rows.coalesce(1)).select("features", "y").cache()
    base = {"family": "boosting", "maxDepth": 2, "stepSize": 0.3, "seed": 1}
    settings = [{**base, "maxIter": n} for n in (2, 4)]
    shared = modeling._shared_rmse([(data, data)], settings)
    alone = [modeling._fold_rmse([(data, data)], lambda s=s: modeling._estimator(s)) for s in settings]
    data.unpersist()
    assert shared == pytest.approx(alone)


def test_boosted_settings_draw_their_own_depth_and_step():
    boosted = [s for s in modeling._sample_settings(50, 42) if s["family"] == "boosting"]
    assert len({(s["maxDepth"], s["stepSize"]) for s in boosted}) == len(boosted) > 10
    assert {s["maxDepth"] for s in boosted} == {2, 3, 4, 5, 6}
