"""Exact distinct counts of all columns."""

from __future__ import annotations

from panelcast.operators.profiling import cardinality


def test_counts_distinct_values_without_widening_rows(spark):
    schema = "a int, b double, c string, d int, e date"
    rows = [(1, 0.0, "1", None, None), (1, -0.0, "", None, None), (2, float("nan"), None, None, None),
            (None, float("nan"), "1", None, None)]
    out = cardinality(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in out.collect()] == [("a", 2), ("b", 2), ("c", 2), ("d", 0), ("e", 0)]
    # Copying each row once per column with all its columns is what made large tables slow.
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.n_distinct for r in cardinality(spark.createDataFrame([], schema)).collect()} == {0}
