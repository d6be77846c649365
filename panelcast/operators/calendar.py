"""Calendar operators: day spines, event flags, distances to events, event runs.

Event work is done per calendar day, never per fact: a spine holds one row per
day, so its size is bounded by the calendar span, whatever the fact volume.
Results are joined to facts on the date afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def date_spine(df: DataFrame, date: str, out: str = "date") -> DataFrame:
    """Every calendar day from the minimum to the maximum of ``date``, both included."""
    bounds = df.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    return (bounds.filter(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence("_lo", "_hi")).alias(out)))


def event_flags(spine: DataFrame, events: DataFrame, kinds: Sequence[str],
                date: str = "date", kind: str = "kind") -> DataFrame:
    """0/1 column per kind: whether the spine day is an event day of that kind.

    ``events`` holds ``(kind, date)`` rows; repeats count once and events
    outside the spine are ignored.
    """
    flags = (events.select(kind, date).distinct().groupBy(date)
             .agg(*[F.max((F.col(kind) == k).cast("int")).alias(k) for k in kinds]))
    out = spine.join(flags, [date], "left")
    return out.select(date, *[F.coalesce(F.col(k), F.lit(0)).cast("int").alias(k) for k in kinds])


def event_proximity(spine: DataFrame, events: DataFrame, kinds: Sequence[str],
                    date: str = "date", kind: str = "kind", until: str = "days_until_{}",
                    since: str = "days_since_{}", wide: bool = True) -> DataFrame:
    """Days until the next and since the last event day, per spine day and kind.

    Both are 0 on an event day; either is 0 when no such event exists. Every
    event counts, also outside the spine. The spine and event days are unioned
    and scanned twice per kind with running frames (ascending for the last
    event, descending for the next), which is linear in the number of days.
    With ``wide`` the result has one column pair per kind, else one row per
    (day, kind) with ``until`` and ``since``.
    """
    ev = events.select(kind, F.col(date).alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    ev = ev.filter(F.col(kind).isin(list(kinds)))
    days = spine.select(F.col(date).alias("_d")).withColumn(
        kind, F.explode(F.array(*[F.lit(k) for k in kinds])))
    axis = (days.withColumn("_spine", F.lit(True)).withColumn("_ev", F.lit(False))
            .unionByName(ev.withColumn("_spine", F.lit(False)).withColumn("_ev", F.lit(True)))
            .groupBy(kind, "_d").agg(F.max("_spine").alias("_spine"), F.max("_ev").alias("_ev")))
    evd = F.when(F.col("_ev"), F.col("_d"))
    up = Window.partitionBy(kind).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(kind).orderBy(F.col("_d").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = (axis.withColumn("_last", F.max(evd).over(up))
               .withColumn("_next", F.min(evd).over(down))
               .filter("_spine"))
    long = scanned.select(
        F.col("_d").alias(date), kind,
        F.coalesce(F.datediff("_next", "_d"), F.lit(0)).cast("int").alias("until"),
        F.coalesce(F.datediff("_d", "_last"), F.lit(0)).cast("int").alias("since"))
    if not wide:
        return long
    wide = long.groupBy(date).agg(*[
        c for k in kinds for c in (
            F.max(F.when(F.col(kind) == k, F.col("until"))).alias(until.format(k)),
            F.max(F.when(F.col(kind) == k, F.col("since"))).alias(since.format(k)))])
    return wide


def event_runs(days: DataFrame, kind: str = "kind", date: str = "date") -> DataFrame:
    """Collapse consecutive days of each kind into ``(first_day, last_day, n_days)`` runs."""
    d = days.select(kind, date).filter(F.col(date).isNotNull()).distinct()
    w = Window.partitionBy(kind).orderBy(date)
    grouped = d.withColumn("_grp", F.date_sub(F.col(date), F.row_number().over(w).cast("int")))
    return (grouped.groupBy(kind, "_grp")
            .agg(F.min(date).alias("first_day"), F.max(date).alias("last_day"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .drop("_grp"))
