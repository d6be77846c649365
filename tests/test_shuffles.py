"""What jobs shuffle: each large table once, and in narrow rows."""

import re

import pytest
from panelcast.plans import etl

from oracle import data_dir


@pytest.fixture
def no_small_tables(spark):
    """As if no table were small enough to be broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_are_cleaned_once_for_the_wide_table(spark):
    wide = etl.wide_frame(spark, data_dir("sf0.001"))
    cleaning = re.findall(r"Exchange hashpartitioning\(site_name#\d+, room_name", plan(wide))
    assert len(cleaning) == 1
