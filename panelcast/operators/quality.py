"""Row-quality operators: outlier flags, normal-row filters, splits, ratios, flags.

Group statistics are computed with a grouped aggregate (partial aggregation
before the shuffle) and joined back, never with a window holding a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zscore_flags(df: DataFrame, keys: Sequence[str], value: str, n: float = 2.0,
                 mean: str = "group_mean", std: str = "group_std") -> DataFrame:
    """Flag values strictly outside ``mean ± n·std`` of their group.

    The statistics use non-NULL, non-zero values (sample std); the flags
    cover every row and are false where the value or a statistic is NULL.
    """
    nz = F.when(F.col(value) != 0, F.col(value).cast("double"))
    stats = df.groupBy(*keys).agg(F.avg(nz).alias(mean), F.stddev_samp(nz).alias(std))
    out = df.join(stats, list(keys), "left")
    v, m, s = F.col(value), F.col(mean), F.col(std)
    return (out.withColumn("upper_outlier", F.coalesce(v > m + F.lit(n) * s, F.lit(False)))
               .withColumn("lower_outlier", F.coalesce(v < m - F.lit(n) * s, F.lit(False))))


def keep_normal_rows(df: DataFrame, target: str = "actual", disrupted: str = "strike",
                     flags: Sequence[str] = ("upper_outlier", "lower_outlier")) -> DataFrame:
    """Drop disrupted days, zero or missing targets and flagged outliers.

    A NULL disruption flag or outlier flag keeps the row.
    """
    cond = ~F.col(disrupted).eqNullSafe(1) & ~F.col(target).eqNullSafe(0) & F.col(target).isNotNull()
    for f in flags:
        cond = cond & ~F.col(f).eqNullSafe(True)
    return df.filter(cond)


def split_label(date: str, cutoff: str, train: str = "train", holdout: str = "holdout") -> Column:
    """``train`` before ``cutoff``, ``holdout`` from it; NULL dates get NULL."""
    return (F.when(F.col(date) < F.lit(cutoff).cast("date"), F.lit(train))
            .when(F.col(date) >= F.lit(cutoff).cast("date"), F.lit(holdout)))


def split_by_date(df: DataFrame, date: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Training rows (``date < cutoff``) and holdout rows (``date >= cutoff``)."""
    c = F.lit(cutoff).cast("date")
    return df.filter(F.col(date) < c), df.filter(F.col(date) >= c)


def near_event_flag(until: str, since: str, days: int = 3, mode: str = "both") -> Column:
    """1 when the row lies within ``days`` of an event, by ``mode``:
    ``both`` sides, ``either`` side, or ``before`` (the coming event only)."""
    u, s = F.col(until) < days, F.col(since) < days
    cond = {"both": u & s, "either": u | s, "before": u}.get(mode)
    if cond is None:
        raise ValueError(f"mode must be both, either or before, not {mode!r}")
    return F.coalesce(cond, F.lit(False)).cast("int")


def ratio(num: str, den: str) -> Column:
    """``num / den`` as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den), F.lit(0)).cast("double"))


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """Add a 0/1 missing indicator per column."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in cols})


def drop_incomplete(df: DataFrame, inputs: Sequence[str], nullable: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing any input outside the allowed list."""
    required = [c for c in inputs if c not in set(nullable)]
    return df.dropna(subset=required) if required else df
