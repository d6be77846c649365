"""Fitted feature transformers: state is learned from training rows only and
applied to any table (training, holdout, scoring requests, a stream).

Fitting runs Spark aggregates; the learned state is either a few numbers per
column (medians, means, exponents, periods) or a per-key table (category
codes, per-canteen medians, seasonal profiles). Per-key tables stay
DataFrames and are joined, so they may grow with the data; applying a state
runs no action, which keeps it usable inside a streaming query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import calendar_part_columns
from panelcast.operators.profiling import exact_quantiles
from panelcast.operators.relational import row_numbers
from panelcast.session import checkpoint

CYCLIC_PARTS = ["month", "day", "weekday", "day_of_year", "quarter", "iso_week", "week_of_month"]


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("x")) for c in cols]
    return df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


# ---------------------------------------------------------------- medians

def fit_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-NULL training values (one ranking pass)."""
    q = exact_quantiles(_long(train, cols), ["column_name"], "x", {"median": 0.5}).collect()
    found = {r["column_name"]: r["median"] for r in q}
    return {c: found.get(c) for c in cols}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULLs of each column by its value (as double)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double"))
                           for c, v in values.items()})


def fit_group_medians(train: DataFrame, key: str, col: str, out: str = "median") -> DataFrame:
    """Per-key exact median of ``col`` over training rows."""
    return exact_quantiles(train, [key], col, {out: 0.5}).select(key, out)


# ---------------------------------------------------------------- category encoders

def fit_rank_codes(train: DataFrame, cols: Sequence[str], target: Column) -> DataFrame:
    """``(column_name, category, code)``: 0-based rank of each training category
    by ascending mean target, ties by category text; NULL categories excluded."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols]
    long = train.select(F.explode(F.array(*parts)).alias("p"), target.alias("_y")).select("p.*", "_y")
    means = (long.filter(F.col("category").isNotNull())
             .groupBy("column_name", "category").agg(F.avg("_y").alias("_m")))
    ranked = row_numbers(means, ["_m", "category"], "_rank", groups=["column_name"])
    return ranked.select("column_name", "category", (F.col("_rank") - 1).cast("int").alias("code"))


def fit_mean_encoding(train: DataFrame, cols: Sequence[str], target: str, k: float = 1.0,
                      f: float = 1.0) -> tuple[DataFrame, float]:
    """Smoothed target means: per category ``w·m + (1-w)·G`` with
    ``w = 1 / (1 + exp(-(n - k) / f))``; returns the table and the global mean G."""
    g = train.agg(F.avg(F.col(target).cast("double"))).first()[0]
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols]
    long = train.select(F.explode(F.array(*parts)).alias("p"), F.col(target).cast("double").alias("_y")) \
        .select("p.*", "_y").filter(F.col("category").isNotNull())
    stats = long.groupBy("column_name", "category").agg(F.count("_y").alias("_n"), F.avg("_y").alias("_m"))
    w = 1 / (1 + F.exp(-(F.col("_n") - k) / f))
    return stats.select("column_name", "category", (w * F.col("_m") + (1 - w) * F.lit(g)).alias("code")), g


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str,
                default: float | None = None, cast: str = "int") -> DataFrame:
    """Attach the code of each column's category as ``<col><suffix>``; unseen or
    NULL categories get ``default``."""
    out = df
    for c in cols:
        table = codes.filter(F.col("column_name") == c).select(
            F.col("category").alias("_cat"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(table, F.col(c).cast("string") == F.col("_cat"), "left").drop("_cat")
        if default is not None:
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(default)))
        out = out.withColumn(f"{c}{suffix}", F.col(f"{c}{suffix}").cast(cast))
    return out


# ---------------------------------------------------------------- scaling and power transforms

def fit_scaler(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population std of each column's non-NULL values."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in cols]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """``(x - mean) / std``; 0 when std is 0; NULL stays NULL."""
    out = {}
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            F.lit(s).isNull() | (F.lit(s) == 0), F.lit(0.0)).otherwise((x - F.lit(m)) / F.lit(s))
    return df.withColumns(out)


def yeo_johnson(x: Column, lam: float | Column) -> Column:
    """The Yeo-Johnson power transform of ``x`` with exponent ``lam``."""
    lam = F.lit(float(lam)) if not isinstance(lam, Column) else lam
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(
        -(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(train: DataFrame, cols: Sequence[str], lo: float = -3.0, hi: float = 3.0,
                    tol: float = 0.001) -> dict[str, float]:
    """Per column, the exponent in ``[lo, hi]`` maximising the normal profile
    log-likelihood ``-n/2·log(var_λ) + (λ-1)·Σ sign(x)·log(|x|+1)``.

    Equal values are counted once, so counts and days, which repeat, cost no
    more as rows grow. Each pass joins the distinct values with a small grid of
    exponents per column, takes the variance per (column, exponent), and refines
    the grid tenfold around the best point until its spacing is below ``tol/2``.
    """
    long = checkpoint(_long(train, cols).filter(F.col("x").isNotNull())
                      .groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n")))
    base = {r["column_name"]: (r["n"], r["s"] or 0.0) for r in long.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.signum("x") * F.log1p(F.abs("x"))).alias("s")).collect()}
    spark = train.sparkSession
    centre = {c: (lo + hi) / 2 for c in cols}
    width, step = (hi - lo) / 2, 0.1
    best = {c: 1.0 for c in cols}
    while True:
        grid = [(c, lam) for c in cols for lam in sorted({
            round(min(hi, max(lo, centre[c] - width + i * step)), 12)
            for i in range(int(round(2 * width / step)) + 1)})]
        g = spark.createDataFrame(grid, "column_name string, lam double")
        moved = long.join(F.broadcast(g), ["column_name"]).withColumn("t", yeo_johnson(F.col("x"), F.col("lam")))
        means = moved.groupBy("column_name", "lam").agg((F.sum(F.col("n") * F.col("t")) / F.sum("n")).alias("m"))
        # squares are summed around the mean, as the variance can be tiny next to it
        scored = (moved.join(F.broadcast(means), ["column_name", "lam"]).groupBy("column_name", "lam")
                  .agg((F.sum(F.col("n") * (F.col("t") - F.col("m")) ** 2) / F.sum("n")).alias("v")).collect())
        by_col: dict[str, list] = {}
        for r in scored:
            n, s = base.get(r["column_name"], (0, 0.0))
            v = r["v"]
            if n and v is not None and v > 0 and math.isfinite(v):
                llf = -n / 2 * math.log(v) + (r["lam"] - 1) * s
                by_col.setdefault(r["column_name"], []).append((llf, -abs(r["lam"] - 1), r["lam"]))
        for c in cols:
            if by_col.get(c):
                best[c] = max(by_col[c])[2]
            centre[c] = best[c]
        if step <= tol / 2:
            return best
        width, step = step, step / 10


# ---------------------------------------------------------------- dates and seasonal profile

def date_parts(df: DataFrame, date: str = "date", parts: Sequence[str] = CYCLIC_PARTS) -> DataFrame:
    cols = calendar_part_columns(date)
    return df.withColumns({p: cols[p] for p in parts})


def fit_cyclic_periods(train_dates: DataFrame, date: str = "date",
                       parts: Sequence[str] = CYCLIC_PARTS) -> dict[str, float]:
    """Each part's period: its maximum over the distinct training dates."""
    cols = calendar_part_columns(date)
    row = train_dates.select(date).distinct().agg(*[F.max(cols[p]).alias(p) for p in parts]).first()
    return {p: float(row[p]) if row[p] is not None else None for p in parts}


def apply_cyclic(df: DataFrame, periods: dict[str, float], date: str = "date") -> DataFrame:
    """``<part>_sin`` and ``<part>_cos`` of ``2π·part / period`` per learned period."""
    cols = calendar_part_columns(date)
    out = {}
    for p, period in periods.items():
        angle = F.try_divide(2 * math.pi * cols[p].cast("double"), F.lit(period).cast("double"))
        out[f"{p}_sin"], out[f"{p}_cos"] = F.sin(angle), F.cos(angle)
    return df.withColumns(out)


def fit_seasonal_profile(train: DataFrame, entity: str = "entity", date: str = "date",
                         period: str = "period", num: Column | None = None,
                         den: str = "capacity") -> DataFrame:
    """Per (entity, ISO week): the unweighted mean over school years of the
    yearly mean rate and of the yearly sample std of the rate."""
    num = num if num is not None else F.sqrt(F.col("actual").cast("double"))
    rate = F.try_divide(num, F.when(F.col(den) > 0, F.col(den).cast("double")))
    rows = train.select(entity, F.weekofyear(date).alias("iso_week"), period, rate.alias("_rate")) \
        .filter(F.col("_rate").isNotNull())
    yearly = rows.groupBy(entity, "iso_week", period).agg(F.avg("_rate").alias("_m"),
                                                          F.stddev_samp("_rate").alias("_s"))
    return yearly.groupBy(entity, "iso_week").agg(F.avg("_m").alias("rate_mean"), F.avg("_s").alias("rate_std"))
