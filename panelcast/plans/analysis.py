"""Analysis jobs over the wide table: cleaning, profiles, diagnostics and text.

Each job reads the raw tables through the extract-and-transform job and
returns the table behind one question. The wide table is written once per job
and read back (see :func:`panelcast.plans.etl.wide_table`), so jobs that scan
it several times do not recompute the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.dates import calendar_part_columns, weekday_sunday0
from panelcast.operators import profiling as prof
from panelcast.operators import quality as q
from panelcast.operators import textops
from panelcast.operators import timeseries as ts
from panelcast.operators.relational import attach_scalars, row_numbers
from panelcast.plans import etl

CUTOFF = "2018-09-03"
OUTLIER_N = 2.0
CATEGORICAL = ["entity", "period", "district"]


# ---------------------------------------------------------------- cleaning

def outlier_flags(wide: DataFrame, n: float = OUTLIER_N) -> DataFrame:
    """The wide rows with their (entity, period) mean, std and outlier flags."""
    return q.zscore_flags(wide, ["entity", "period"], "actual", n)


def normal_rows(wide: DataFrame, n: float = OUTLIER_N) -> DataFrame:
    """Wide rows of normal service days: no strike, zero, missing or outlier count."""
    flagged = outlier_flags(wide, n)
    return q.keep_normal_rows(flagged).drop("group_mean", "group_std", "upper_outlier", "lower_outlier")


def with_part(rows: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Add ``part``: 'train' before the cutoff, 'holdout' from it (NULL dates dropped)."""
    return rows.withColumn("part", q.split_label("date", cutoff)).filter(F.col("part").isNotNull())


def attendance_outlier_flags(spark: SparkSession, source_dir: str, n: float = OUTLIER_N) -> DataFrame:
    return outlier_flags(etl.wide_table(spark, source_dir), n).select(
        "entity", "date", "actual", "group_mean", "group_std", "upper_outlier", "lower_outlier")


def normal_day_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return normal_rows(etl.wide_table(spark, source_dir)).select(
        "entity", "date", "actual", "forecast", "period", "capacity")


def holiday_approach_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean meals and mean meals per head by days until the next holiday."""
    rows = normal_rows(etl.wide_table(spark, source_dir))
    r = F.when(F.col("capacity") > 0, F.col("actual") / F.col("capacity"))
    return rows.groupBy("days_until_holiday").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("actual").alias("mean_actual"),
        F.avg(r).alias("mean_ratio"))


def train_holdout_split(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return with_part(normal_rows(etl.wide_table(spark, source_dir)), cutoff).select("entity", "date", "part")


def near_holiday_flag(spark: SparkSession, source_dir: str, days: int = 3, mode: str = "both") -> DataFrame:
    wide = etl.wide_table(spark, source_dir)
    flagged = wide.withColumn("near_holiday", q.near_event_flag(
        "days_until_holiday", "days_since_holiday", days, mode))
    return flagged.groupBy("near_holiday").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.avg("actual").alias("mean_actual"))


def attendance_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    wide = etl.wide_table(spark, source_dir)
    return wide.select("entity", "date", q.ratio("actual", "capacity").alias("actual_ratio"),
                       q.ratio("forecast", "capacity").alias("forecast_ratio"))


def missing_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["forecast", "price_flat_m2", "longitude", "menu_text"]
    wide = etl.wide_table(spark, source_dir)
    return q.missing_flags(wide, cols).select("entity", "date", *[f"{c}_missing" for c in cols])


def category_crosses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crossed categories ``a_b`` for each pair of categorical columns."""
    wide = etl.wide_table(spark, source_dir)

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("missing"))

    pairs = [(a, b) for i, a in enumerate(CATEGORICAL) for b in CATEGORICAL[i + 1:]]
    return wide.select("entity", "date", *[F.concat_ws("_", txt(a), txt(b)).alias(f"{a}_{b}")
                                           for a, b in pairs])


# ---------------------------------------------------------------- profiles

def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["actual", "forecast", "capacity", "days_until_holiday", "days_since_holiday",
            "days_since_public", "price_flat_m2", "longitude", "latitude"]
    return prof.correlation_matrix(etl.wide_table(spark, source_dir), cols)


def value_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    return prof.histogram(etl.wide_table(spark, source_dir), ["actual", "forecast", "capacity"], bins)


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wide = etl.wide_table(spark, source_dir).select("period", "actual")
    cols = ["scope", "period", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers"]
    per = prof.box_summary(wide, "period", "actual").withColumn("scope", F.lit("period"))
    overall = (prof.box_summary(wide, None, "actual").withColumn("scope", F.lit("all"))
               .withColumn("period", F.lit(None).cast("string")))
    return per.select(*cols).unionByName(overall.select(*cols))


def approx_served_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of served per site from a mergeable quantile sketch."""
    feed = etl.feed(spark, source_dir).filter(F.col("served").isNotNull())
    qs = F.percentile_approx("served", [0.5, 0.9, 0.99], accuracy)
    out = feed.groupBy("site_name").agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("_q"))
    return out.select("site_name", "n_rows", *[F.col("_q")[i].cast("int").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ts.daily_totals(etl.canteen_day_panel(spark, source_dir))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and exact median of meals by weekday (Sunday = 0) and day of month."""
    wide = etl.wide_table(spark, source_dir).filter(F.col("actual").isNotNull())
    parts = F.array(F.struct(F.lit("weekday").alias("part"), weekday_sunday0(F.col("date")).cast("string").alias("value")),
                    F.struct(F.lit("day_of_month").alias("part"), F.date_format("date", "dd").alias("value")))
    long = wide.select(F.explode(parts).alias("p"), "actual").select("p.*", "actual")
    stats = long.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("actual").alias("mean_actual"))
    med = prof.exact_quantiles(long, ["part", "value"], "actual", {"median_actual": 0.5}).drop("n")
    return stats.join(med, ["part", "value"])


def group_mean_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and a 95% normal interval of mean meals per (period, near holiday)."""
    wide = etl.wide_table(spark, source_dir).withColumn(
        "near_holiday", q.near_event_flag("days_until_holiday", "days_since_holiday"))
    g = wide.filter(F.col("actual").isNotNull()).groupBy("period", "near_holiday").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("actual").alias("mean_actual"),
        F.stddev_samp("actual").alias("std_actual"))
    half = F.when(F.col("n_rows") >= 2, 1.96 * F.col("std_actual") / F.sqrt("n_rows"))
    return g.select("period", "near_holiday", "n_rows", "mean_actual",
                    F.when(F.col("n_rows") >= 2, F.col("std_actual")).alias("std_actual"),
                    (F.col("mean_actual") - half).alias("low"), (F.col("mean_actual") + half).alias("high"))


def classify_columns(spark: SparkSession, source_dir: str, threshold: int = 30) -> DataFrame:
    return prof.classify_columns(etl.wide_table(spark, source_dir), threshold, skip=["date"])


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.missing_profile(etl.wide_table(spark, source_dir))


def missing_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.missing_impact(etl.wide_table(spark, source_dir), "actual")


def column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.cardinality(etl.wide_table(spark, source_dir))


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    from panelcast.sources.tables import read_table
    return prof.cardinality(read_table(spark, source_dir, "meal_counts"), approx=True)


def rare_categories(spark: SparkSession, source_dir: str, pct: float = 1.0) -> DataFrame:
    return prof.rare_categories(etl.wide_table(spark, source_dir), CATEGORICAL, "actual", pct)


def shape_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.shape_moments(etl.wide_table(spark, source_dir), ["actual", "forecast", "capacity"])


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    dates = etl.canteen_day_panel(spark, source_dir).select("date").distinct()
    return dates.select("date", *[c.alias(n) for n, c in calendar_part_columns("date").items()])


def meals_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meals served per district and school year, with the totals of both.

    ``share`` is the district's part of the same school year's meals (of all meals where the
    row covers all years), ``rate`` the meals served per enrolled child and day. Canteens of
    no known district form one of their own.
    """
    known = F.col("actual").isNotNull() & F.col("capacity").isNotNull()
    canteens = etl.wide_table(spark, source_dir).groupBy("period", "district", "entity").agg(
        F.sum("actual").alias("meals"), F.sum(F.when(known, F.col("actual"))).alias("eaten"),
        F.sum(F.when(known, F.col("capacity"))).alias("enrolled"))
    groups = canteens.cube("period", "district").agg(
        F.grouping("period").alias("all_periods"), F.grouping("district").alias("all_districts"),
        F.countDistinct("entity").alias("n_entities"),
        F.coalesce(F.sum("meals"), F.lit(0)).cast("long").alias("meals"),
        F.try_divide(F.sum("eaten"), F.sum("enrolled")).alias("rate"))
    total = F.max(F.when(F.col("all_districts") == 1, F.col("meals"))).over(
        Window.partitionBy("all_periods", "period"))
    scope = (F.when(F.col("all_periods") + F.col("all_districts") == 2, "all").when(F.col("all_periods") == 1, "district")
             .when(F.col("all_districts") == 1, "year").otherwise("district_year"))
    return groups.select(scope.alias("scope"), "period", "district", "n_entities", "meals",
                         F.try_divide("meals", total).alias("share"), "rate")


# ---------------------------------------------------------------- time series

def _total_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return ts.daily_totals(etl.canteen_day_panel(spark, source_dir)).select("date", "total_actual")


def seasonal_decomposition(spark: SparkSession, source_dir: str, period: int = 100) -> DataFrame:
    return ts.seasonal_decompose(_total_series(spark, source_dir), "date", "total_actual", period)


def canteen_seasonal_decomposition(spark: SparkSession, source_dir: str, period: int = 300) -> DataFrame:
    """Trend, recurring season and remainder of each canteen's meals, by service days.

    A missing count is taken as 0. Canteens with fewer than two periods of days are left
    out, as their season couldn't be told from chance.
    """
    panel = etl.canteen_day_panel(spark, source_dir).select(
        "entity", "date", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
    days = F.count("*").over(Window.partitionBy("entity"))
    long_enough = panel.withColumn("n", days).filter(F.col("n") >= 2 * period).drop("n")
    return ts.seasonal_decompose(long_enough, "date", "actual", period, keys=["entity"])


def autocorrelation(spark: SparkSession, source_dir: str, max_lag: int = 200) -> DataFrame:
    return ts.autocorrelation(_total_series(spark, source_dir), "date", "total_actual", max_lag)


def partial_autocorrelation(spark: SparkSession, source_dir: str, max_lag: int = 200) -> DataFrame:
    return ts.partial_autocorrelation(autocorrelation(spark, source_dir, max_lag))


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ts.lag_features(etl.wide_table(spark, source_dir), ["entity"], "date", "actual")


def interpolate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    wide = etl.wide_table(spark, source_dir).select("entity", "date", "actual")
    return ts.interpolate_time(wide, ["entity"], "date", "actual", "actual_filled").select(
        "entity", "date", "actual_filled")


# ---------------------------------------------------------------- forecasts and folds

def regression_metrics(spark: SparkSession, source_dir: str, alpha: float = 0.9) -> DataFrame:
    """Accuracy of the staff forecast on holdout normal rows, overall and per canteen."""
    rows = with_part(normal_rows(etl.wide_table(spark, source_dir))).filter(F.col("part") == "holdout")
    return forecast_metrics(rows, "actual", "forecast", "entity", alpha)


def forecast_metrics(rows: DataFrame, label: str, prediction: str, by: str, alpha: float = 0.9) -> DataFrame:
    """n, RMSE, MAE, median absolute error, R², pinball loss and coverage,
    overall (``by`` NULL) and per value of ``by``."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    base = rows.filter(y.isNotNull() & p.isNotNull()).select(
        by, y.alias("_y"), p.alias("_p"))
    both = base.withColumn("_scope", F.explode(F.array(F.lit(True), F.lit(False))))
    both = both.withColumn(by, F.when(F.col("_scope"), F.lit(None).cast(base.schema[by].dataType))
                           .otherwise(F.col(by)))
    e = F.col("_y") - F.col("_p")
    agg = both.groupBy("_scope", by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop("_y").alias("_vy"),
        F.avg(F.greatest(alpha * e, (alpha - 1) * e)).alias("pinball"),
        F.avg((F.col("_y") <= F.col("_p")).cast("double")).alias("coverage"))
    r2 = F.when(F.col("_vy") > 0, 1 - F.col("_sse") / (F.col("_vy") * F.col("n")))
    med = prof.exact_quantiles(both.withColumn("_ae", F.abs(e)), ["_scope", by], "_ae",
                               {"medae": 0.5}).drop("n")
    out = prof.null_safe_join(agg, med, ["_scope", by])
    return out.select(by, "n", "rmse", "mae", "medae", r2.alias("r2"), "pinball", "coverage")


def time_fold_table(dates: DataFrame, k: int = 3) -> DataFrame:
    """``(date, fold, role)`` for expanding-window folds cut on distinct dates.

    The dates table is one row per distinct date (bounded by the calendar), so
    it is numbered with a single ordered window.
    """
    d = dates.select("date").distinct().withColumn("_i", F.row_number().over(Window.orderBy("date")) - 1)
    d = d.withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    d = d.withColumn("_b", F.floor(F.col("_d") / (k + 1)))
    d = d.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("_d") - (k - F.col("fold") + 1) * F.col("_b")
    stop = F.col("_d") - (k - F.col("fold")) * F.col("_b")
    role = F.when(F.col("_i") < start, "train").when(F.col("_i") < stop, "test")
    return d.select("date", F.col("fold").cast("int").alias("fold"), role.alias("role")) \
        .filter(F.col("role").isNotNull())


def training_normal_rows(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    rows = with_part(normal_rows(etl.wide_table(spark, source_dir)), cutoff)
    return rows.filter(F.col("part") == "train")


def time_series_folds(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    train = training_normal_rows(spark, source_dir).select("entity", "date")
    folds = time_fold_table(train, k)
    return train.join(F.broadcast(folds), ["date"]).select("fold", "entity", "date", "role")


def split_assignments(rows: DataFrame, keys: list[str], n_splits: int = 5, test_share: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """``(split, keys…, role)``: per split, exactly ``round(test_share·N)`` test rows,
    chosen by a seeded hash rank, so the result repeats for the same seed."""
    n = rows.agg(F.count(F.lit(1)).alias("_N"))
    exploded = rows.select(*keys).withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    exploded = exploded.withColumn("_h", F.xxhash64(F.lit(seed), "split", *keys))
    ranked = row_numbers(exploded, ["_h", *keys], "_rank", groups=["split"])
    ranked = attach_scalars(ranked, n)
    role = F.when(F.col("_rank") <= F.round(F.col("_N") * test_share), "test").otherwise("train")
    return ranked.select(F.col("split").cast("int").alias("split"), *keys, role.alias("role"))


def shuffle_splits(spark: SparkSession, source_dir: str, n_splits: int = 5, test_share: float = 0.2,
                   seed: int = 42) -> DataFrame:
    train = training_normal_rows(spark, source_dir).select("entity", "date")
    return split_assignments(train, ["entity", "date"], n_splits, test_share, seed)


# ---------------------------------------------------------------- menus

def top_menus_by_attendance(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` menu texts with the highest mean meals served."""
    wide = etl.wide_table(spark, source_dir).filter(F.col("menu_text").isNotNull() & F.col("actual").isNotNull())
    g = wide.groupBy("menu_text").agg(F.avg("actual").alias("mean_actual"), F.count(F.lit(1)).alias("n_rows"))
    top = g.orderBy(F.desc("mean_actual"), "menu_text").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_actual"), "menu_text"))
                          .cast("int")).select("rank", "menu_text", "mean_actual", "n_rows")


def menu_keyword_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    menus = etl.daily_menu_text(spark, source_dir)
    flags = textops.keyword_flags(menus, "menu_text")
    return flags.select("town", "menu_date", "meat", "pork", "greens", "organic", "fries", "fish")


def menu_term_frequencies(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return textops.term_frequencies(etl.daily_menu_text(spark, source_dir), ["town", "menu_date"], "menu_text", k)


def menu_bag_of_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return textops.bag_of_words(etl.wide_table(spark, source_dir), ["entity", "date"], "menu_text")
