"""How far the values of columns differ between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.relational import sized_broadcast
from panelcast.session import checkpoint


def _values(rows: DataFrame, fields: Sequence[str], kind: str, old: bool) -> DataFrame:
    """Each field's values with how many rows have them, counted as ``old`` or ``new``."""
    parts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast(kind).alias("value")) for f in fields])
    counted = rows.select(F.explode(parts).alias("p")).groupBy("p.field", "p.value").agg(F.count("*").alias("n"))
    n, none = F.col("n"), F.lit(0).cast("long")
    return counted.select("field", "value", (n if old else none).alias("old"), (none if old else n).alias("new"))


def _compare(old: DataFrame, new: DataFrame, fields: Sequence[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Per field and value the rows on both sides, and per field the totals."""
    both = checkpoint(_values(old, fields, kind, True).union(_values(new, fields, kind, False))
                      .groupBy("field", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    known = F.col("value").isNotNull()

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"n_{side}")

    def missing(side: str) -> Column:
        return F.try_divide(F.sum(F.when(~known, F.col(side)).otherwise(0)), F.sum(side)).alias(f"missing_{side}")

    totals = both.groupBy("field").agg(total("old"), total("new"), missing("old"), missing("new"))
    return both.filter(known), totals


def _share(side: str) -> Column:
    return F.try_divide(F.col(side), F.col(f"n_{side}"))


def text_drift(old: DataFrame, new: DataFrame, fields: Sequence[str]) -> DataFrame:
    """For each text field its values and missing share on both sides, ``new_share``: how many of
    the new values the old side never had, and ``shift``: how much of the distribution moved."""
    values, totals = _compare(old, new, fields, "string")
    moved = values.join(F.broadcast(totals), "field").groupBy("field").agg(
        F.sum(F.when(F.col("old") == 0, _share("new")).otherwise(0)).alias("new_share"),
        (F.sum(F.abs(_share("old") - _share("new"))) / 2).alias("shift"))
    return _report(totals, moved)


def number_drift(old: DataFrame, new: DataFrame, fields: Sequence[str]) -> DataFrame:
    """As :func:`text_drift` for numbers: ``new_share`` counts new values outside the old range,
    and ``shift`` is the largest gap between the two cumulative distributions.

    Values are counted before they are put in order, and ordered in ranges whose sums are
    carried on, so neither a frequent value nor a field with many meets in one task.
    """
    values, totals = _compare(old, new, fields, "double")
    placed = checkpoint(values.repartitionByRange("field", "value").withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy("field").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sides = ("old", "new")
    before = placed.groupBy("field", "_pid").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "field", "_pid", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides])
    running = Window.partitionBy("field", "_pid").orderBy("value")
    seen = F.when(F.col("old") > 0, F.col("value"))
    bounds = values.groupBy("field").agg(F.min(seen).alias("low"), F.max(seen).alias("high"))
    gap = (placed.withColumns({f"{s}_upto": F.sum(s).over(running) for s in sides})
           .join(sized_broadcast(before), ["field", "_pid"]).join(F.broadcast(totals.join(bounds, "field")), "field"))
    upto = {s: F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_upto"), F.col(f"n_{s}")) for s in sides}
    moved = gap.groupBy("field").agg(
        F.sum(F.when(F.col("value").between(F.col("low"), F.col("high")), 0).otherwise(_share("new"))).alias("new_share"),
        F.max(F.abs(upto["old"] - upto["new"])).alias("shift"))
    return _report(totals, moved)


def _report(totals: DataFrame, moved: DataFrame) -> DataFrame:
    comparable = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    return totals.join(moved, "field", "left").select(
        "field", "n_old", "n_new", "missing_old", "missing_new",
        *[F.when(comparable, F.col(c)).cast("double").alias(c) for c in ("new_share", "shift")])
