"""Declared schemas of the raw input tables, and a reader that enforces them.

Every raw table is read with its declared ``StructType`` so a change in the
files shows up as an error at the scan, not as a silent type drift further
down. Only the named columns are projected; Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "meal_counts": T.StructType([
        T.StructField("record_id", _L), T.StructField("service_date", _D),
        T.StructField("site_name", _S), T.StructField("site_type", _S),
        T.StructField("room_name", _S), T.StructField("site_code", _L),
        T.StructField("planned", _I), T.StructField("served", _I),
        T.StructField("planned_alt", _I), T.StructField("served_alt", _I),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "school_rolls": T.StructType([
        T.StructField("school_name", _S), T.StructField("school_year", _S),
        T.StructField("year_start", _S), T.StructField("headcount", _I),
    ]),
    "school_canteens": T.StructType([
        T.StructField("school_name", _S), T.StructField("canteen_name", _S),
        T.StructField("canteen_type", _S),
    ]),
    "site_geo": T.StructType([
        T.StructField("establishment_name", _S), T.StructField("official_name", _S),
        T.StructField("address", _S), T.StructField("postcode", _S),
        T.StructField("town", _S), T.StructField("price_flat_m2", _I),
        T.StructField("price_house_m2", _I), T.StructField("district_id", _I),
        T.StructField("district", _S), T.StructField("price_district_m2", _I),
        T.StructField("district_detail_id", _S), T.StructField("district_detail", _S),
        T.StructField("price_detail_m2", _I), T.StructField("lon_lat", _S),
    ]),
    "menu_lines": T.StructType([
        T.StructField("town", _S), T.StructField("menu_date", _D),
        T.StructField("line_no", _I), T.StructField("dish", _S),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", _L), T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", _S),
    ]),
    "school_years": T.StructType([
        T.StructField("year_label", _S), T.StructField("start_date", _S),
        T.StructField("end_date", _S),
    ]),
    "school_holidays": T.StructType([
        T.StructField("year_label", _S), T.StructField("holiday_name", _S),
        T.StructField("start_date", _S), T.StructField("end_date", _S),
        T.StructField("zone", _S), T.StructField("is_holiday", _I),
    ]),
    "public_holidays": T.StructType([
        T.StructField("holiday_date", _S), T.StructField("is_holiday", _I),
        T.StructField("holiday_name", _S),
    ]),
    "feast_days": T.StructType([
        T.StructField("calendar", _S), T.StructField("day_text", _S),
        T.StructField("month_year_text", _S), T.StructField("date_text", _S),
        T.StructField("feast_name", _S),
    ]),
    "strike_days": T.StructType([
        T.StructField("strike_date", _S), T.StructField("is_strike", _I),
        T.StructField("source", _S),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df
