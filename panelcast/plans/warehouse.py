"""Warehouse jobs: typed staging, the star schema, integrity checks, SQL reports.

The star schema has a daily fact table keyed by ``fact_id`` and four
dimensions: site (one row per canteen and school year), time and event (one
row per day), and menu (one row per day and town, since canteens in different
towns eat different menus). One key table per surrogate key is used on both
sides of every join, so a fact can never point at another canteen's row.
Surrogate keys are dense ranks computed with range partitions and offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.profiling import exact_quantiles
from panelcast.operators.relational import dense_keys, first_per_key, null_safe_join, row_numbers
from panelcast.plans import etl
from panelcast.session import job_dir, materialize, name_stored, stored
from panelcast.sources.warehouse import query_tables, read_published, write_staging, write_tables

_I, _L, _D, _S, _F = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.DateType()

STAGING_SCHEMA = T.StructType(
    [T.StructField("entity", _S), T.StructField("date", _F), T.StructField("year", _I),
     T.StructField("actual", _L), T.StructField("forecast", _L), T.StructField("period", _S),
     T.StructField("capacity", _L)]
    + [T.StructField(c, _I) for c in etl.WIDE_COLUMNS[6:23]]
    + [T.StructField("district", _S)]
    + [T.StructField(c, _D) for c in ["price_district_m2", "price_flat_m2", "price_house_m2",
                                      "longitude", "latitude"]]
    + [T.StructField("menu_text", _S)])

STAGE_COLUMNS = ["entity", "date", "year", "actual", "forecast", "period", "capacity",
                 "days_until_holiday", "days_since_holiday", "strike", "longitude", "latitude", "menu_text"]

SITE_ATTRS = ["capacity", "district", "price_district_m2", "price_flat_m2", "price_house_m2",
              "longitude", "latitude", "town"]
DISTANCES = etl.WIDE_COLUMNS[6:18]
FLAGS = etl.EVENT_KINDS

TRAINING_COLUMNS = ["date", "forecast", "actual", "entity", "period", "capacity", "district",
                    "price_district_m2", "price_flat_m2", "price_house_m2", "longitude", "latitude",
                    "days_since_holiday", "days_since_public", "days_since_jewish",
                    "days_until_ramadan", "days_since_ramadan", "strike"]


def stage(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    wide = etl.wide_frame(spark, source_dir).withColumn("year", F.year("date"))
    return write_staging(wide, STAGING_SCHEMA, path)


def stage_wide_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the typed staging table, partitioned by year, read back."""
    out_dir = out_dir or job_dir(spark, "stage_wide_table")
    return stage(spark, source_dir, f"{out_dir}/staging").select(*STAGE_COLUMNS)


def _conflict(attribute: str) -> Column:
    """The attribute's name where a group's rows disagree on it; NULL is a value too."""
    some = F.count(attribute)
    differs = F.coalesce(F.min(attribute) != F.max(attribute), F.lit(False)) | ((some > 0) & (some < F.count("*")))
    return F.when(differs, F.lit(attribute))


def build_star(wide: DataFrame, towns: DataFrame) -> dict[str, DataFrame]:
    """Split the wide table into fact, dimensions and a conflicts report."""
    days = dense_keys(wide, ["date"], "day_id").withColumn("day_id", F.col("day_id").cast("int"))
    sites = dense_keys(wide, ["entity", "period"], "site_id").withColumn("site_id", F.col("site_id").cast("int"))
    # every star table reads these rows, so they are materialised once
    rows = materialize(wide.join(towns, ["entity"], "left").join(F.broadcast(days), ["date"])
                       .join(sites, ["entity", "period"]))
    fact = row_numbers(rows.select("date", "entity", "day_id", "site_id", "actual", "forecast"),
                       ["date", "entity"], "fact_id")
    fact = fact.select("fact_id", "date", "day_id", "site_id", "actual", "forecast")
    site_rows = rows.select("site_id", "entity", "period", "date", *SITE_ATTRS)
    site = first_per_key(site_rows, ["site_id"], ["date"]).select("site_id", "entity", "period", *SITE_ATTRS)
    conflicts = site_rows.groupBy("site_id").agg(F.array_compact(F.array(*map(_conflict, SITE_ATTRS))).alias("found"))
    conflicts = conflicts.select("site_id", F.explode("found").alias("attribute"))
    per_day = rows.select("day_id", "date", *DISTANCES, *FLAGS)
    time = first_per_key(per_day.select("day_id", "date", *DISTANCES), ["day_id"], ["date"])
    event = first_per_key(per_day.select("day_id", "date", *FLAGS), ["day_id"], ["date"])
    menu = first_per_key(rows.select("day_id", "town", "date", "menu_text"), ["day_id", "town"], ["date"])
    return {"fact": fact, "site": site, "time": time, "menu": menu, "event": event,
            "site_conflicts": conflicts}


def canteen_towns(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.canteen_geography(spark, source_dir).select("entity", "town")


def write_star(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, str]:
    """Stage the wide table, build the star schema from it, and write all tables."""
    staged = stage(spark, source_dir, f"{out_dir}/staging").drop("year")
    return write_tables(build_star(staged, canteen_towns(spark, source_dir)), f"{out_dir}/star")


def load_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table, the four dimensions and the site-conflict report;
    return the fact table read back."""
    out_dir = out_dir or job_dir(spark, "load_star_schema")
    paths = write_star(spark, source_dir, out_dir)
    return spark.read.parquet(paths["fact"])


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key and not-null violations across the star tables."""
    keys = {"fact": ["fact_id"], "site": ["site_id"], "time": ["day_id"], "menu": ["day_id", "town"],
            "event": ["day_id"]}
    checks = []
    for name, key in keys.items():
        df = tables[name]
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))
        checks.append(dup.select(F.lit(name).alias("table_name"), F.lit("primary_key_duplicate").alias("check_name"),
                                 F.lit(",".join(key)).alias("column_name"), "violations"))
    fact = tables["fact"]
    for ref, col in [("time", "day_id"), ("menu", "day_id"), ("event", "day_id"), ("site", "site_id")]:
        ref_keys = tables[ref].select(col).distinct()
        missing = fact.join(ref_keys, [col], "left_anti").agg(F.count(F.lit(1)).cast("long").alias("violations"))
        checks.append(missing.select(F.lit("fact").alias("table_name"), F.lit("foreign_key_missing").alias("check_name"),
                                     F.lit(f"{col}->{ref}").alias("column_name"), "violations"))
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in ["date", "day_id", "site_id"]])
    for c in ["date", "day_id", "site_id"]:
        checks.append(nulls.select(F.lit("fact").alias("table_name"), F.lit("not_null").alias("check_name"),
                                   F.lit(c).alias("column_name"), F.col(c).alias("violations")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_star_integrity(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "check_star_integrity")
    paths = write_star(spark, source_dir, out_dir)
    return integrity_report({n: spark.read.parquet(p) for n, p in paths.items()})


def training_set(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact left-joined to site, time and event: the 18 training columns."""
    fact = tables["fact"]
    out = (fact.join(tables["site"], ["site_id"], "left")
           .join(tables["time"].drop("date"), ["day_id"], "left")
           .join(tables["event"].drop("date"), ["day_id"], "left"))
    return out.select(*TRAINING_COLUMNS)


def use_star(spark: SparkSession, source_dir: str, out_dir: str | None) -> None:
    """Let jobs on ``source_dir`` read the star tables that :func:`load_star_schema` wrote to
    ``out_dir`` instead of building them."""
    name_stored(spark, "starTables", source_dir, out_dir)


def star_training_set(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 18 training columns per canteen day, from the star tables that :func:`use_star`
    named, or from new ones."""
    root = stored(spark, "starTables", source_dir)
    if not root:
        root = out_dir or job_dir(spark, "star_training_set")
        write_star(spark, source_dir, root)
    return training_set({name: read_published(spark, f"{root}/star/{name}") for name in ("fact", "site", "time", "event")})


# Report rows: meals per canteen day with its school year and weekday (Sunday = 0).
WEEKDAY_ROWS_SQL = """
SELECT s.period, CAST(dayofweek(f.date) - 1 AS INT) AS weekday, f.actual
FROM fact f JOIN site s ON s.site_id = f.site_id
WHERE f.actual IS NOT NULL
"""


def warehouse_sql_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and exact median meals by weekday per school year, from SQL over the
    stored fact and site tables. The SQL selects the rows; the exact median is
    computed with distributed ranks instead of collecting each group."""
    out_dir = out_dir or job_dir(spark, "warehouse_sql_report")
    paths = write_star(spark, source_dir, out_dir)
    rows = query_tables(spark, {k: paths[k] for k in ("fact", "site")}, WEEKDAY_ROWS_SQL)
    stats = rows.groupBy("period", "weekday").agg(F.count(F.lit(1)).alias("n_rows"),
                                                  F.avg("actual").alias("mean_actual"))
    med = exact_quantiles(rows, ["period", "weekday"], "actual", {"median_actual": 0.5}).drop("n")
    return null_safe_join(stats, med, ["period", "weekday"]).select(
        "period", "weekday", "n_rows", "mean_actual", "median_actual")
