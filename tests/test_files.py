"""Delimited-file reading and CSV export round trips. The files are made up for the test."""

import os
import tempfile

from pyspark.sql import types as T

from panelcast.sources.files import read_delimited, write_csv

SCHEMA = T.StructType([T.StructField("town", T.StringType()), T.StructField("price", T.IntegerType())])


def test_semicolon_latin1_with_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "geo.csv")
    with open(path, "wb") as f:
        f.write("town;price\nSaint-Étienne;2100\nBéziers;abc\n".encode("iso-8859-1"))
    rows = read_delimited(spark, path, SCHEMA, sep=";", encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [("Saint-Étienne", 2100), ("Béziers", None)]


def test_positional_columns_without_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "rolls.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Arles,12\nNîmes,7\n")
    rows = read_delimited(spark, path, SCHEMA, header=False).collect()
    assert sorted(tuple(r) for r in rows) == [("Arles", 12), ("Nîmes", 7)]


def test_export_reads_back(spark):
    df = spark.createDataFrame([("A", 1), ("B", None), (None, 3)], SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_delimited(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)
