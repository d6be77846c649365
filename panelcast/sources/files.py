"""Delimited files: reading raw CSV exports with a declared schema, and
exporting result tables as CSV with a header.

Raw exports come with ``,`` or ``;`` separators, with or without a header
line, in UTF-8 or ISO-8859-1. The schema is always declared, so a file that
drifts shows up at the scan; without a header, columns are taken by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited file or folder with ``schema``; rows that do not fit
    the schema keep NULL in the fields that fail."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line; the folder must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)
