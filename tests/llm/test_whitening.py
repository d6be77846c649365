"""Whitened components against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.whitening import fit_whitening, identity_error, leading_components, usable, whiten


def matrix(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [[9.0, 7, 4, 3, 1], [5.0, 5, 5, 2, 1], [5.0, 5 - 1e-9, 4, 1e-3, 1e-4], [3.0, 1],
                                    [2.0]])
def test_components_solve_the_eigenvalue_problem(values):
    a = matrix(values)
    found, vectors = leading_components(a, 4)
    assert found == pytest.approx(sorted(values, reverse=True)[:4], rel=1e-12, abs=1e-13)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(a @ vectors.T - vectors.T * found).max() < 1e-12


def test_directions_without_variance_are_left_out():
    assert len(leading_components(matrix([4.0, 1, 0, 0, 0]), 5)[0]) == 2
    assert len(leading_components(np.zeros((3, 3)), 2)[0]) == 0


@pytest.fixture
def rows():
    """Made-up vectors far from zero, with one repeated row."""
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((300, 12)) * np.arange(20, 140, 10)) + 100_000
    x[1] = x[0]
    return x


def test_whitening_matches_numpy(spark, rows):
    df = spark.createDataFrame([(i, "kept", r.tolist()) for i, r in enumerate(rows)],
                               "id long, whitened string, v array<double>").repartition(7)
    fitted = fit_whitening(df, "v", 5)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    out = {r["id"]: r["white"] for r in whiten(df, "v", fitted, "white").collect()}
    got = np.array([out[i] for i in range(len(rows))])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert fitted.explained == pytest.approx(values[::-1][:5] / values.sum(), rel=1e-12)
    assert identity_error(df, "v", fitted) < 1e-10
    assert whiten(df, "v", fitted, "white").columns == ["id", "whitened", "v", "white"]


def test_odd_vectors_are_not_usable_and_few_rows_are_fitted(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 1.0]),
                                (6, []), (7, [1.0, 4.0])], "id long, v array<double>")
    good = df.filter(usable(F.col("v")))
    assert sorted(r["id"] for r in good.collect()) == [1, 7]
    fitted = fit_whitening(good, "v", 8)
    assert len(fitted.values) == 1
    assert sorted(abs(r["w"][0]) for r in whiten(good, "v", fitted, "w").collect()) == pytest.approx([1, 1])
    assert fit_whitening(df.limit(0), "v", 8) is None
    alone = fit_whitening(df.filter("id = 1"), "v", 8)
    assert [r["w"] for r in whiten(df.filter("id = 1"), "v", alone, "w").collect()] == [[]]
    assert identity_error(df.filter("id = 1"), "v", alone) == 0
    with pytest.raises(ValueError, match="different lengths"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>"), "v", 1)
