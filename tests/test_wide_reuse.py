"""Stored tables: refreshes replace them, and jobs read a wide table that the session names."""

from pyspark.sql import functions as F

from panelcast.plans import etl, warehouse
from panelcast.session import stored
from panelcast.sources.warehouse import publish, read_published

from oracle import data_dir


def test_publishing_again_replaces_the_rows(spark, tmp_path):
    root = str(tmp_path / "table")
    first = publish(spark.range(5), root)
    publish(spark.range(3), root)
    assert read_published(spark, root).count() == 3
    assert spark.read.parquet(first).count() == 5


def test_refreshing_twice_leaves_the_same_table(spark, tmp_path):
    for job, table in ((warehouse.stage_wide_table, "staging"), (etl.ingest_meal_counts, "clean_feed")):
        once = job(spark, data_dir("sf0.001"), str(tmp_path))
        twice = job(spark, data_dir("sf0.001"), str(tmp_path))
        assert once.exceptAll(twice).count() == 0
        assert read_published(spark, str(tmp_path / table)).count() == once.count() == twice.count()


def test_jobs_read_the_named_tables_of_their_own_folder(spark, tmp_path):
    wide = publish(spark.range(2).select(F.col("id").alias("actual")), str(tmp_path / "wide"))
    etl.use_wide_table(spark, "here", wide)
    try:
        assert etl.wide_table(spark, "here/").count() == 2
        assert stored(spark, "wideTable", "there") is None
    finally:
        etl.use_wide_table(spark, "here", None)
    folder = data_dir("sf0.001")
    built = warehouse.star_training_set(spark, folder)
    warehouse.load_star_schema(spark, folder, str(tmp_path / "out"))
    warehouse.use_star(spark, "unread", str(tmp_path / "out"))
    assert warehouse.star_training_set(spark, "unread").exceptAll(built).isEmpty()


def test_conflicting_site_attributes_are_named(spark):
    rows = etl.wide_table(spark, data_dir("sf0.001")).limit(30)
    first = rows.agg(F.min("date")).first()[0]
    odd = rows.withColumn("capacity", F.when(F.col("date") == F.lit(first), F.col("capacity") + 1).otherwise(F.col("capacity")))
    again = rows.withColumns({"date": F.date_add("date", 7), "district": F.lit(None).cast("string")})
    towns = rows.select("entity").distinct().withColumn("town", F.lit("t"))
    found = warehouse.build_star(odd.union(again).dropDuplicates(["entity", "date"]), towns)["site_conflicts"].collect()
    assert {r["attribute"] for r in found} == {"capacity", "district"}
