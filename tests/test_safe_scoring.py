"""Requests and saved models that are not what they should be, and large partitions."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from panelcast.sources.warehouse import write_staging


def test_large_year_is_split(spark, tmp_path):
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).select(
            F.xxhash64("id").alias("value"), F.when(F.col("id") < 100, 2019).otherwise(2020).alias("year"))
        schema = T.StructType([T.StructField("value", T.LongType()), T.StructField("year", T.IntegerType())])
        out = write_staging(rows, schema, str(tmp_path / "staged"))
        assert out.count() == 200_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(list((tmp_path / "staged").glob("*/year=2020/*.parquet"))) > 1
