"""Extract and transform: from the raw tables to the daily wide table.

The wide table has one row per canteen and service day that falls in a school
year and has a headcount, with the calendar distances, event flags, geography
and the day's menu text. Its parts are also jobs of their own.

Join strategy: the per-day features (distances, flags) form one table with a
row per calendar day of the service span, bounded by the span and not by the
fact volume, so it is broadcast. Tables that grow with the number of canteens
or towns (capacity, geography, menus) are plain joins; adaptive execution
turns them into broadcasts at run time when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import parse_date, parse_worded_date
from panelcast.functions.text import clean_tokens, coordinate, strip_last_word
from panelcast.operators import calendar as cal
from panelcast.operators.relational import assign_interval, first_per_key, interval_days
from panelcast.session import job_dir, name_stored, stored
from panelcast.sources.feed import clean_counts, clean_feed, write_clean_feed
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import publish

FEAST_KINDS = ["christian", "jewish", "muslim", "ramadan"]
EVENT_KINDS = [*FEAST_KINDS, "strike"]
HOLIDAY_ZONE = "B"

WIDE_COLUMNS = [
    "entity", "date", "actual", "forecast", "period", "capacity",
    "days_until_holiday", "days_since_holiday", "days_until_public", "days_since_public",
    *[f"days_{d}_{k}" for k in FEAST_KINDS for d in ("until", "since")],
    *EVENT_KINDS,
    "district", "price_district_m2", "price_flat_m2", "price_house_m2",
    "longitude", "latitude", "menu_text",
]


# ---------------------------------------------------------------- feed and panel

def reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw meal-count reports."""
    return read_table(spark, source_dir, "meal_counts")


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean meal-count feed, lazily."""
    return clean_feed(reports(spark, source_dir))


def ingest_meal_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed, write the clean feed and its quarantine, return the clean feed."""
    out_dir = out_dir or job_dir(spark, "ingest_meal_counts")
    return write_clean_feed(spark, read_table(spark, source_dir, "meal_counts"), out_dir)


def panel_of(clean: DataFrame) -> DataFrame:
    """One row per canteen and service day: counts summed over dining rooms."""
    return (clean.groupBy(F.col("site_name").alias("entity"), F.col("service_date").alias("date"))
            .agg(F.sum("served").cast("long").alias("actual"),
                 F.sum("planned").cast("long").alias("forecast"),
                 F.count(F.lit(1)).cast("int").alias("rooms")))


def canteen_day_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily panel: entity, date, actual, forecast, rooms."""
    return panel_of(clean_counts(reports(spark, source_dir)))


def service_spine(reported: DataFrame) -> DataFrame:
    """Every day from the first to the last service day of the reports, raw or clean:
    cleaning keeps a report of each day, so both span the same days."""
    return cal.date_spine(reported, "service_date", "date")


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the panel's span with the number of canteens reporting that day."""
    panel = canteen_day_panel(spark, source_dir)
    spine = cal.date_spine(panel, "date")
    counts = panel.groupBy("date").agg(F.countDistinct("entity").alias("n"))
    return (spine.join(F.broadcast(counts), ["date"], "left")
            .select("date", F.coalesce("n", F.lit(0)).cast("long").alias("n_entities")))


# ---------------------------------------------------------------- school years, capacity

def school_year_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """School years as ``(period, start_date, end_date)`` dates, parsed from trimmed ISO text."""
    years = read_table(spark, source_dir, "school_years")
    return years.select(F.col("year_label").alias("period"),
                        parse_date("start_date").alias("start_date"),
                        parse_date("end_date").alias("end_date"))


def with_school_year(panel: DataFrame, years: DataFrame) -> DataFrame:
    return assign_interval(panel, "date", years, "period")


def assign_school_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each panel row with the school year holding its date (NULL when none)."""
    panel = canteen_day_panel(spark, source_dir).select("entity", "date")
    return with_school_year(panel, school_year_intervals(spark, source_dir)) \
        .select("entity", "date", "period")


def canteen_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per school year and canteen: rolls summed over the schools it feeds."""
    rolls = read_table(spark, source_dir, "school_rolls").distinct()
    links = read_table(spark, source_dir, "school_canteens",
                       ["school_name", "canteen_name"]).distinct()
    return (rolls.join(links, ["school_name"])
            .groupBy(F.col("school_year").alias("period"), F.col("canteen_name").alias("entity"))
            .agg(F.sum("headcount").cast("long").alias("capacity")))


# ---------------------------------------------------------------- calendars

def holiday_days(spark: SparkSession, source_dir: str, zone: str = HOLIDAY_ZONE) -> DataFrame:
    """``(kind='holiday', date)`` for every day of the zone's school holidays."""
    hol = (read_table(spark, source_dir, "school_holidays").filter(F.col("zone") == zone)
           .select(parse_date("start_date").alias("s"), parse_date("end_date").alias("e")))
    return (interval_days(hol, "s", "e", "date")
            .select(F.lit("holiday").alias("kind"), "date").distinct())


def public_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(kind='public', date)`` for every distinct public holiday date."""
    ph = read_table(spark, source_dir, "public_holidays")
    return (ph.select(F.lit("public").alias("kind"), parse_date("holiday_date").alias("date"))
            .filter(F.col("date").isNotNull()).distinct())


def parse_feast_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feast calendars with one parsed ``feast_date`` per distinct row."""
    fd = read_table(spark, source_dir, "feast_days").distinct()
    c = F.col("calendar")
    date = (F.when(c.isin("christian", "jewish"), parse_worded_date("day_text", "month_year_text"))
            .when(c == "muslim", parse_date("date_text", "dd/MM/yyyy", strip="all"))
            .when(c == "ramadan", F.try_to_date("date_text", "dd/MM/yyyy")))
    return fd.select("calendar", "feast_name", "day_text", "month_year_text", "date_text",
                     date.alias("feast_date"))


def feast_event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(kind, date)``: the distinct parsed days of each feast calendar."""
    return (parse_feast_dates(spark, source_dir).filter(F.col("feast_date").isNotNull())
            .select(F.col("calendar").alias("kind"), F.col("feast_date").alias("date")).distinct())


def parse_strike_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct strike days, parsed as ``yyyy-MM-dd`` or else ``dd/MM/yy``."""
    sd = read_table(spark, source_dir, "strike_days")
    d = parse_date("strike_date", "yyyy-MM-dd", "dd/MM/yy", strip="all")
    return (sd.withColumn("d", d).filter(F.col("d").isNotNull())
            .groupBy(F.col("d").alias("strike_date"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.sort_array(F.collect_set("source")).alias("sources")))


def strike_event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_strike_dates(spark, source_dir).select(
        F.lit("strike").alias("kind"), F.col("strike_date").alias("date"))


def holiday_proximity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service-span day: days until the next and since the last zone holiday day."""
    spine = service_spine(reports(spark, source_dir))
    return cal.event_proximity(spine, holiday_days(spark, source_dir), ["holiday"],
                               until="days_until_{}", since="days_since_{}")


def public_holiday_proximity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service-span day: days until the next and since the last public holiday."""
    spine = service_spine(reports(spark, source_dir))
    return cal.event_proximity(spine, public_days(spark, source_dir), ["public"])


def feast_proximity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service-span day: days until and since each feast calendar's nearest day."""
    spine = service_spine(reports(spark, source_dir))
    out = cal.event_proximity(spine, feast_event_days(spark, source_dir), FEAST_KINDS)
    return out.select("date", *[f"days_{d}_{k}" for k in FEAST_KINDS for d in ("until", "since")])


def event_calendar(spark: SparkSession, source_dir: str, reported: DataFrame | None = None) -> DataFrame:
    """Per service-span day: 0/1 flags for each feast calendar and strikes."""
    spine = service_spine(reported if reported is not None else reports(spark, source_dir))
    events = feast_event_days(spark, source_dir).unionByName(strike_event_days(spark, source_dir))
    return cal.event_flags(spine, events, EVENT_KINDS)


def build_event_calendar(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the event table and return it read back."""
    out_dir = out_dir or job_dir(spark, "build_event_calendar")
    return spark.read.parquet(publish(event_calendar(spark, source_dir), f"{out_dir}/event_table"))


def all_event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(kind, date)`` for every calendar: holiday, public, the feasts and strikes."""
    return (holiday_days(spark, source_dir)
            .unionByName(public_days(spark, source_dir))
            .unionByName(feast_event_days(spark, source_dir))
            .unionByName(strike_event_days(spark, source_dir)))


def event_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive event days per calendar kind."""
    return cal.event_runs(all_event_days(spark, source_dir)).select(
        "kind", "first_day", "last_day", "n_days")


def day_features(spark: SparkSession, source_dir: str, reported: DataFrame) -> DataFrame:
    """One row per service-span day with every distance and event flag."""
    spine = service_spine(reported)
    events = all_event_days(spark, source_dir)
    dist = cal.event_proximity(spine, events, ["holiday", "public", *FEAST_KINDS])
    flags = cal.event_flags(spine, events.filter(F.col("kind").isin(EVENT_KINDS)), EVENT_KINDS)
    return dist.join(flags, ["date"])


# ---------------------------------------------------------------- geography and menus

def canteen_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One geography row per canteen, matched on names without their type word."""
    links = (read_table(spark, source_dir, "school_canteens", ["school_name", "canteen_name"])
             .groupBy(strip_last_word("school_name").alias("name_key"))
             .agg(F.min("canteen_name").alias("entity")))
    geo = read_table(spark, source_dir, "site_geo").withColumn(
        "name_key", strip_last_word("establishment_name"))
    matched = geo.join(links, ["name_key"])
    tie = [c for c in geo.columns if c not in ("name_key", "establishment_name", "price_flat_m2")]
    best = first_per_key(matched.drop("name_key"), ["entity"],
                         ["establishment_name", F.col("price_flat_m2").isNull(), "price_flat_m2", *tie])
    return best.select(
        "entity", "town", "district",
        F.col("price_district_m2").cast("double").alias("price_district_m2"),
        F.col("price_flat_m2").cast("double").alias("price_flat_m2"),
        F.col("price_house_m2").cast("double").alias("price_house_m2"),
        coordinate("lon_lat", 0).alias("longitude"),
        coordinate("lon_lat", 1).alias("latitude"))


def daily_menu_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned, space-joined token string per town and day, lines in order."""
    lines = read_table(spark, source_dir, "menu_lines").withColumn("tokens", clean_tokens("dish"))
    days = lines.groupBy("town", "menu_date").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "dish", "tokens"))).alias("lines"))
    return days.select("town", "menu_date", F.array_join(
        F.flatten(F.transform("lines", lambda x: x["tokens"])), " ").alias("menu_text"))


# ---------------------------------------------------------------- the wide table

def wide_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table as a lazy DataFrame."""
    raw = reports(spark, source_dir)
    return wide_rows(spark, source_dir, clean_counts(raw), raw)


def wide_rows(spark: SparkSession, source_dir: str, clean: DataFrame, reported: DataFrame | None = None) -> DataFrame:
    """The wide rows of the canteen days in ``clean``, which must hold all reports of each
    of them. A day's row depends on no other day's reports. ``reported``, by default
    ``clean``, is read for the span of days alone; raw reports spare cleaning them for that."""
    panel = panel_of(clean)
    rows = with_school_year(panel, school_year_intervals(spark, source_dir)) \
        .filter(F.col("period").isNotNull())
    rows = rows.join(canteen_capacity(spark, source_dir), ["period", "entity"])
    rows = rows.join(F.broadcast(day_features(spark, source_dir, clean if reported is None else reported)), ["date"], "left")
    rows = rows.join(canteen_geography(spark, source_dir), ["entity"], "left")
    menus = daily_menu_text(spark, source_dir).withColumnRenamed("menu_date", "date")
    rows = rows.join(menus, ["town", "date"], "left")
    return rows.select(*WIDE_COLUMNS)


def build_attendance_wide(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The extract-and-transform job: write the event table and the wide table,
    return the wide table read back."""
    out_dir = out_dir or job_dir(spark, "build_attendance_wide")
    publish(event_calendar(spark, source_dir), f"{out_dir}/event_table")
    return spark.read.parquet(publish(wide_frame(spark, source_dir), f"{out_dir}/wide"))


def use_wide_table(spark: SparkSession, source_dir: str, path: str | None) -> None:
    """Let jobs on ``source_dir`` read the wide table at ``path`` instead of building it."""
    name_stored(spark, "wideTable", source_dir, path)


def wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of ``source_dir`` that :func:`use_wide_table` named.

    Without one it is built, written and read back, so a job that scans it several times
    builds it once."""
    path = stored(spark, "wideTable", source_dir)
    if not path:
        path = f"{job_dir(spark, 'wide')}/wide"
        wide_frame(spark, source_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
