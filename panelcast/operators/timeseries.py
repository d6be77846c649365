"""Time-series operators: totals, decomposition, autocorrelation, lags, gaps.

Per-entity operators use windows partitioned by the entity and ordered by
date; a partition holds one entity's days, bounded by the calendar span.
Whole-series operators (decomposition, autocorrelation) run on a single
aggregated daily series, one row per service day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelcast.operators.relational import attach_scalars


def daily_totals(df: DataFrame, date: str = "date", value: str = "actual",
                 out: str = "total_actual") -> DataFrame:
    """Sum of ``value`` per date (0 when all are NULL) and rows per date."""
    return df.groupBy(date).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(out),
                                F.count(F.lit(1)).alias("n_entities"))


def with_position(series: DataFrame, order: str, pos: str = "t", keys: Sequence[str] = ()) -> DataFrame:
    """0-based position in ``order`` of a single aggregated series, or of each series of ``keys``."""
    return series.withColumn(pos, (F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1).cast("int"))


def seasonal_decompose(series: DataFrame, order: str, value: str, period: int = 100,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    For an even period the trend averages ``period + 1`` values with half
    weight on both ends; it is NULL within ``period // 2`` rows of either end.
    The seasonal part is the zero-centred mean of the detrended values per
    phase ``t mod period``. With ``keys``, each of their values has a series of its own.
    """
    h = period // 2
    s = with_position(series, order, keys=keys)
    w = Window.partitionBy(*keys).orderBy("t")
    whole = Window.partitionBy(*(keys or [F.lit(1)]))
    x = F.col(value).cast("double")
    if period % 2 == 0:
        full = F.sum(x).over(w.rowsBetween(-h, h))
        trend = (full - 0.5 * F.lag(x, h).over(w) - 0.5 * F.lead(x, h).over(w)) / period
    else:
        trend = F.avg(x).over(w.rowsBetween(-h, h))
    s = s.withColumn("_trend", trend).withColumn("_n", F.count(F.lit(1)).over(whole))
    s = s.withColumn("trend", F.when((F.col("t") >= h) & (F.col("t") < F.col("_n") - h), F.col("_trend")))
    s = s.withColumn("_phase", F.col("t") % period).withColumn("_detr", x - F.col("trend"))
    phase = s.groupBy(*keys, "_phase").agg(F.avg("_detr").alias("_pm"))
    phase = phase.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(whole)).drop("_pm")
    out = s.join(phase if keys else F.broadcast(phase), [*keys, "_phase"], "left")
    return out.select(*keys, order, F.col(value), "trend", "seasonal",
                      (x - F.col("trend") - F.col("seasonal")).alias("resid"))


def autocorrelation(series: DataFrame, order: str, value: str, max_lag: int = 200,
                    z: float = 1.96) -> DataFrame:
    """ACF to ``max_lag`` (capped at n-1) with whole-series mean and variance,
    and Bartlett bands ``z·sqrt((1 + 2·Σ_{j<k} acf_j²) / n)``."""
    s = with_position(series, order).select("t", F.col(value).cast("double").alias("x"))
    stats = s.agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"))
    c = attach_scalars(s, stats).select("t", (F.col("x") - F.col("m")).alias("d"), "n")
    denom = c.agg(F.sum(F.col("d") * F.col("d")).alias("ss"))
    lags = c.select("t", "d", F.explode(F.sequence(F.lit(0), F.least(F.lit(max_lag), F.col("n") - 1)))
                    .alias("lag"))
    prev = c.select(F.col("t").alias("_t0"), F.col("d").alias("_d0"))
    pairs = lags.withColumn("_t0", F.col("t") - F.col("lag")).join(prev, ["_t0"])
    num = pairs.groupBy("lag").agg(F.sum(F.col("d") * F.col("_d0")).alias("num"))
    acf = (attach_scalars(attach_scalars(num, denom), stats.select("n"))
           .select(F.col("lag").cast("int").alias("lag"), F.try_divide(F.col("num"), F.col("ss")).alias("acf"), "n"))
    w = Window.orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))
    acf = acf.withColumn("_cum", F.coalesce(F.sum(sq).over(w), F.lit(0.0)))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        z * F.sqrt((1 + 2 * F.col("_cum")) / F.col("n")))
    return acf.select("lag", "acf", band.alias("band"))


def _durbin_levinson(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    r = pdf["acf"].to_numpy(dtype=float)
    out = np.full(len(r), np.nan)
    if len(r):
        out[0] = 1.0
    phi = np.zeros(0)
    var = r[0] if len(r) else 0.0
    for k in range(1, len(r)):
        if not np.isfinite(var) or var <= 0:
            break
        a = (r[k] - (phi @ r[1:k][::-1] if k > 1 else 0.0)) / var
        phi = np.append(phi - a * phi[::-1], a)
        var = var * (1 - a * a)
        out[k] = a
    return pd.DataFrame({"lag": pdf["lag"].to_numpy(dtype="int32"), "pacf": out})


def partial_autocorrelation(acf: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """PACF from ACF values by the Durbin-Levinson recursion, per series.

    Each series holds at most ``max_lag + 1`` ACF values, so the recursion
    runs per series in ``applyInPandas`` on a bounded group.
    """
    schema = T.StructType([*[acf.schema[k] for k in series_keys], T.StructField("lag", T.IntegerType()),
                           T.StructField("pacf", T.DoubleType())])

    def solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        out = _durbin_levinson(pdf[["lag", "acf"]])
        for name, value in reversed(list(zip(series_keys, key))):
            out.insert(0, name, value)
        return out

    series = acf if series_keys else acf.withColumn("_series", F.lit(0))
    return series.groupBy(*(series_keys or ["_series"])).applyInPandas(solve, schema)


def lag_features(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 lags: Sequence[int] = tuple(range(10, 101, 10))) -> DataFrame:
    """``value`` k rows earlier within each key, for every k in ``lags``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select(*keys, order, *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags])


def interpolate_time(df: DataFrame, keys: Sequence[str], date: str, value: str,
                     out: str) -> DataFrame:
    """Linear interpolation in elapsed days between known values per key.

    Leading NULLs stay NULL; trailing NULLs take the last known value.
    """
    up = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(date).alias("d"), F.col(value).cast("double").alias("v")))
    s = (df.withColumn("_prev", F.last(known, ignorenulls=True).over(up))
           .withColumn("_next", F.last(known, ignorenulls=True).over(down)))
    d0, v0, d1, v1 = F.col("_prev.d"), F.col("_prev.v"), F.col("_next.d"), F.col("_next.v")
    span = F.datediff(d1, d0)
    interp = v0 + (v1 - v0) * F.datediff(F.col(date), d0) / span
    filled = (F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
              .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_next").isNull(), v0)
              .otherwise(interp))
    return s.withColumn(out, filled).drop("_prev", "_next")
