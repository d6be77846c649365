"""panelcast: daily demand analytics and forecasting for many sites on Spark.

The library turns raw per-site daily counts (meals served per canteen and day),
their calendars, rolls, geography and menus into an analysis-ready wide table,
a star schema, profiles, diagnostics and a quantile forecaster, all as Spark
DataFrame jobs that partition and shuffle their work.

Layout:

* ``sources``   readers and writers: raw tables with declared schemas, the
                clean feed, scoring requests, staging and warehouse tables.
* ``functions`` column expressions: date parsing, calendar parts, text cleaning.
* ``operators`` DataFrame -> DataFrame operators and fitted ``pyspark.ml`` stages.
* ``plans``     the jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.
* ``streaming`` Structured Streaming versions of the feed and scoring jobs.
"""

__version__ = "0.1.0"
