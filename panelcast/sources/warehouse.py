"""Staging and warehouse storage: typed full-refresh writes and SQL over stored tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "published_at long, version string"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``root`` by the rows of ``df``; returns the path of the new version.

    The rows go to a folder of their own, which then joins the list of versions in
    ``root/versions``. Readers take the last one listed, so they see a whole table at any
    time, and earlier versions stay readable.
    """
    at = time.time_ns()
    version = f"{at}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{version}")
    df.sparkSession.createDataFrame([(at, version)], VERSIONS).coalesce(1).write.mode("append").parquet(
        f"{root}/versions")
    return f"{root}/{version}"


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The table that was last published at ``root``."""
    versions = spark.read.schema(VERSIONS).parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/{versions.agg(F.max_by('version', 'published_at')).first()[0]}")


def write_staging(df: DataFrame, schema: T.StructType, path: str, partition_by: str = "year") -> DataFrame:
    """Full refresh of a typed table partitioned by ``partition_by``; returns it read back.

    A refresh replaces the table published at ``path``, so running it twice leaves the
    same rows as running it once. Large partitions are split over tasks and files.
    """
    typed = conform(df, schema).hint("rebalance", partition_by).sortWithinPartitions(partition_by)
    return df.sparkSession.read.schema(schema).parquet(publish(typed, path, [partition_by])).select(
        *schema.fieldNames())


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Publish each table at ``root/<name>``; returns the paths of the new versions."""
    return {name: publish(df, f"{root}/{name}") for name, df in tables.items()}


def query_tables(spark: SparkSession, paths: dict[str, str], sql: str) -> DataFrame:
    """Register stored tables as temporary views under their names and run ``sql``."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.sql(sql)
