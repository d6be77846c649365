"""Profiling operators: column kinds, missing values, cardinality, moments,
correlations, histograms, quantiles and box summaries.

Each returns the table behind a chart. Whole-table statistics are single
aggregates; exact quantiles count the rows of each distinct value, then take
running sums over range partitions (no group is collected into one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelcast.operators.relational import attach_scalars, null_safe_join, sized_broadcast
from panelcast.session import checkpoint

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)


def value_ranks(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values ``_v`` per group, how many rows have each (``_c``),
    how many have it or a smaller one (``_end``), and the group's rows (``n``).

    Rows are counted per value before anything is sorted, so a value that most
    rows share costs no more than a rare one.
    """
    groups = list(groups)
    values = (df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    placed = checkpoint(values.repartitionByRange(*groups, "_v").withColumn("_pid", F.spark_partition_id()))
    blocks = placed.groupBy("_pid", *groups).agg(F.sum("_c").alias("_rows"))
    group = Window.partitionBy(*groups)
    blocks = blocks.select("_pid", *groups, F.sum("_rows").over(group).alias("n"),
                           (F.sum("_rows").over(group.orderBy("_pid")) - F.col("_rows")).alias("_before"))
    within = Window.partitionBy("_pid", *groups).orderBy("_v")
    return null_safe_join(placed, sized_broadcast(blocks), ["_pid", *groups]).select(
        *groups, "_v", "_c", (F.col("_before") + F.sum("_c").over(within)).alias("_end"), "n")


def _quantiles(ranks: DataFrame, groups: Sequence[str], probs: dict[str, float]) -> DataFrame:
    def at(rank):
        return F.min(F.when(F.col("_end") > rank, F.col("_v")))

    out = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = at(F.floor(pos)), at(F.ceil(pos))
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return ranks.groupBy(*groups, "n").agg(*out)


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolated quantiles per group (position ``(n-1)·p``).

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    NULL values are skipped; NULL group keys form groups of their own.
    """
    return _quantiles(value_ranks(df, groups, value), groups, probs)


def classify_columns(df: DataFrame, threshold: int = 30, skip: Sequence[str] = ()) -> DataFrame:
    """Strings are categorical; numerics are discrete below ``threshold``
    distinct values (NULL counting as one) and continuous otherwise."""
    cols = [f for f in df.schema.fields if f.name not in set(skip)]
    aggs = []
    for f in cols:
        aggs += [F.countDistinct(F.col(f.name)).alias(f"{f.name}__d"),
                 F.max(F.col(f.name).isNull().cast("int")).alias(f"{f.name}__n")]
    row = df.agg(*aggs)
    kinds = []
    for f in cols:
        nd = F.col(f"{f.name}__d") + F.coalesce(F.col(f"{f.name}__n"), F.lit(0))
        if isinstance(f.dataType, T.StringType):
            kind = F.lit("categorical")
        else:
            kind = F.when(nd < threshold, "discrete").otherwise("continuous")
        kinds.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("kind"),
                              nd.cast("long").alias("n_distinct")))
    return row.select(F.explode(F.array(*kinds)).alias("k")).select("k.*")


def missing_profile(df: DataFrame, guide: float = 0.10) -> DataFrame:
    """Missing share of each column that has any NULL, largest first."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns]
    long = row.select("__rows", F.explode(F.array(*parts)).alias("p")).select("__rows", "p.*")
    share = (F.col("nulls") / F.col("__rows")).alias("missing_share")
    return (long.filter(F.col("nulls") > 0).select("column_name", share)
            .withColumn("above_guide", F.col("missing_share") > guide)
            .orderBy(F.desc("missing_share"), "column_name"))


def missing_impact(df: DataFrame, target: str) -> DataFrame:
    """Target mean and sample std where each column is missing and where it is not.

    Only columns with at least one NULL (other than the target) appear. One
    pass of conditional aggregates; no row multiplication.
    """
    cols = [c for c in df.columns if c != target]
    y = F.col(target).cast("double")
    aggs = []
    for c in cols:
        for miss in (True, False):
            cond = F.col(c).isNull() if miss else F.col(c).isNotNull()
            tag = f"{c}__{int(miss)}"
            aggs += [F.count_if(cond).alias(f"{tag}__n"),
                     F.avg(F.when(cond, y)).alias(f"{tag}__m"),
                     F.stddev_samp(F.when(cond, y)).alias(f"{tag}__s")]
    row = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column_name"), F.lit(miss).alias("is_missing"),
                      F.col(f"{c}__{int(miss)}__n").cast("long").alias("n_rows"),
                      F.col(f"{c}__{int(miss)}__m").alias("mean_actual"),
                      F.col(f"{c}__{int(miss)}__s").alias("std_actual"),
                      F.col(f"{c}__1__n").alias("_any_null"))
             for c in cols for miss in (True, False)]
    long = row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return (long.filter((F.col("_any_null") > 0) & (F.col("n_rows") > 0)).drop("_any_null")
            .withColumnRenamed("mean_actual", f"mean_{target}")
            .withColumnRenamed("std_actual", f"std_{target}"))


def _column_values(df: DataFrame) -> DataFrame:
    """A row for each non-NULL value: the position of its ``_column``, and the value in the
    one field of its type. Such rows are narrow, however many columns ``df`` has."""
    fields = df.schema.fields
    types = list(dict.fromkeys(f.dataType for f in fields))
    cells = [F.when(F.col(f.name).isNotNull(), F.struct(F.lit(i).alias("_column"), *[
        (F.col(f.name) if f.dataType == t else F.lit(None).cast(t)).alias(f"_value{j}") for j, t in enumerate(types)]))
        for i, f in enumerate(fields)]
    return df.select(F.explode(F.array(*cells)).alias("_cell")).filter("_cell IS NOT NULL").select("_cell.*")


def cardinality(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values per column, exact or by HyperLogLog++."""
    if approx:
        row = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in df.columns])
        name = "n_distinct_approx"
    else:
        row = _column_values(df).distinct().agg(
            *[F.count_if(F.col("_column") == i).alias(c) for i, c in enumerate(df.columns)])
        name = "n_distinct"
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias(name))
             for c in df.columns]
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def rare_categories(df: DataFrame, cols: Sequence[str], target: str, pct: float = 1.0) -> DataFrame:
    """Categories whose rows with a known target are under ``pct``% of all rows."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
             for c in cols]
    long = df.select(F.explode(F.array(*parts)).alias("p"), F.col(target)).select("p.*", target)
    counts = (long.filter(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(target).alias("n_target")))
    out = attach_scalars(counts, total).withColumn("share", F.col("n_target") / F.col("_total"))
    return out.filter(F.col("share") * 100 < pct).select("column_name", "category", "n_target", "share")


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, population std, bias-corrected skewness G1 and excess kurtosis G2,
    for each column raw and after a square root (negative values skipped)."""
    aggs = []
    forms = {"raw": lambda c: F.col(c).cast("double"),
             "sqrt": lambda c: F.when(F.col(c) >= 0, F.sqrt(F.col(c).cast("double")))}
    for c in cols:
        for form, fx in forms.items():
            x = fx(c)
            t = f"{c}__{form}"
            aggs += [F.count(x).alias(f"{t}__n"), F.avg(x).alias(f"{t}__m"),
                     F.stddev_pop(x).alias(f"{t}__s"), F.skewness(x).alias(f"{t}__g1"),
                     F.kurtosis(x).alias(f"{t}__g2")]
    row = df.agg(*aggs)
    parts = []
    for c in cols:
        for form in forms:
            t = f"{c}__{form}"
            n = F.col(f"{t}__n").cast("double")
            g1, g2 = F.col(f"{t}__g1"), F.col(f"{t}__g2")
            skew = F.when((n >= 3) & ~F.isnan(g1),
                          g1 * F.sqrt(n * (n - 1)) / (n - 2))
            kurt = F.when((n >= 4) & ~F.isnan(g2),
                          ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
            parts.append(F.struct(F.lit(c).alias("column_name"), F.lit(form).alias("form"),
                                  F.col(f"{t}__n").cast("long").alias("n"),
                                  F.col(f"{t}__m").alias("mean"), F.col(f"{t}__s").alias("std_pop"),
                                  skew.alias("skewness"), kurt.alias("kurtosis")))
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per ordered column pair on pairwise-complete rows.

    NULL when fewer than two complete rows or a column is constant on them.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"{a}__{b}__n"), F.regr_sxy(y, x).alias(f"{a}__{b}__sxy"),
                 F.regr_sxx(y, x).alias(f"{a}__{b}__sxx"), F.regr_syy(y, x).alias(f"{a}__{b}__syy")]
    row = df.agg(*aggs)
    parts = []
    for a, b in pairs:
        t = f"{a}__{b}"
        den = F.sqrt(F.col(f"{t}__sxx") * F.col(f"{t}__syy"))
        corr = F.when((F.col(f"{t}__n") >= 2) & (den > 0), F.col(f"{t}__sxy") / den)
        corr = F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))
        for x, y in {(a, b), (b, a)}:
            parts.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                  corr.alias("corr"), F.col(f"{t}__n").cast("long").alias("n_pairs")))
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram per column over its non-NULL values; the last bin
    is closed, empty bins appear with count 0, a constant column fills bin 1."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*").filter(F.col("x").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(i):
        return F.col("lo") + (i - 1) * F.col("w")

    raw = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    binned = long.join(F.broadcast(bounds), ["column_name"]).withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(raw))
    binned = binned.withColumn("bin", F.when((F.col("w") > 0) & (F.col("bin") > 1) & (F.col("x") < edge(F.col("bin"))),
                                             F.col("bin") - 1)
                               .when((F.col("w") > 0) & (F.col("bin") < bins) & (F.col("x") >= edge(F.col("bin") + 1)),
                                     F.col("bin") + 1)
                               .otherwise(F.col("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select("column_name", "bin",
                      edge(F.col("bin")).alias("bin_low"),
                      F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_high"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_summary(df: DataFrame, by: str | None, value: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts, per group of ``by``
    (NULL a group) or overall when ``by`` is None."""
    groups = [by] if by else []
    ranks = value_ranks(df, groups, value)
    q = _quantiles(ranks, groups, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = null_safe_join(ranks.drop("n"), sized_broadcast(q), groups)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A value lies outside the whiskers exactly when it lies outside the fences.
    return joined.groupBy(*groups, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("low_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("high_whisker"),
        F.sum(F.when((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence), F.col("_c")).otherwise(0)).alias("n_outliers"))
