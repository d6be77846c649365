"""The meal-count feed: from raw reports to one clean report per room and day.

The raw feed repeats whole rows, re-sends corrected counts under new record
ids and arrives late. The clean feed keeps, per (site, room, day), the report
received last (equal times: the larger record id), normalises the site type
and turns negative error codes into NULL. Negative counts also go to a
quarantine table with the field and the raw value, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.relational import first_per_key
from panelcast.sources.keyed import KeyedTable
from panelcast.sources.tables import SCHEMAS
from panelcast.sources.warehouse import publish

FEED_KEY = ["site_name", "room_name", "service_date"]
FEED_COLUMNS = ["record_id", "service_date", "site_name", "room_name", "site_code",
                "site_type", "planned", "served", "received_at"]
COUNT_FIELDS = ["planned", "served"]


def latest_reports(raw: DataFrame) -> DataFrame:
    """Per (site, room, day), the report with the latest ``received_at``, then
    the larger ``record_id``. Copies of one record collapse in the same pass."""
    cols = [c for c in FEED_COLUMNS if c not in FEED_KEY]
    picked = first_per_key(raw.select(*FEED_COLUMNS), FEED_KEY,
                           order=["received_at", "record_id"], last=True)
    return picked.select(*FEED_COLUMNS) if cols else picked


def normalise_reports(reports: DataFrame) -> DataFrame:
    """Trim and upper-case the site type; negative counts become NULL."""
    out = reports.withColumn("site_type", F.upper(F.trim("site_type")))
    for c in COUNT_FIELDS:
        out = out.withColumn(c, F.when(F.col(c) >= 0, F.col(c)))
    return out.select(*FEED_COLUMNS)


def quarantine_rows(reports: DataFrame) -> DataFrame:
    """One row per kept report and negative count field: the raw value and its field."""
    bad = F.array(*[F.when(F.col(c) < 0, F.struct(F.lit(c).alias("field"),
                                                  F.col(c).alias("raw_value")))
                    for c in COUNT_FIELDS])
    return (reports.select("record_id", *FEED_KEY, F.explode(F.filter(bad, lambda x: x.isNotNull()))
                           .alias("bad"))
            .select("record_id", *FEED_KEY, "bad.field", "bad.raw_value"))


def clean_feed(raw: DataFrame) -> DataFrame:
    """The clean feed as a lazy DataFrame (no write)."""
    return normalise_reports(latest_reports(raw))


def clean_counts(raw: DataFrame) -> DataFrame:
    """The clean feed's keys and counts alone, which takes much narrower rows to find."""
    picked = first_per_key(raw.select(*FEED_KEY, "received_at", "record_id", *COUNT_FIELDS), FEED_KEY,
                           order=["received_at", "record_id"], last=True)
    return picked.select(*FEED_KEY, *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in COUNT_FIELDS])


def write_clean_feed(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Publish the clean feed at ``out_dir/clean_feed`` and what was wrong at
    ``out_dir/quarantine``, in place of earlier ones; return the clean feed read back.
    Rerunning on the same input leaves the same rows."""
    kept = spark.read.parquet(publish(latest_reports(raw), f"{out_dir}/kept_reports"))
    publish(quarantine_rows(kept), f"{out_dir}/quarantine")
    return spark.read.parquet(publish(normalise_reports(kept), f"{out_dir}/clean_feed"))


def month_number(date: str) -> Column:
    """The month of a date as a whole number, such as 201903: stored tables lie in months."""
    return F.year(date) * 100 + F.month(date)


def feed_table(spark: SparkSession, root: str) -> KeyedTable:
    """The clean feed as a stored table that takes in :func:`normalise_reports` rows."""
    schema = StructType([SCHEMAS["meal_counts"][c] for c in FEED_COLUMNS])
    return KeyedTable(spark, root, schema, FEED_KEY, month_number("service_date"), ["received_at", "record_id"])
