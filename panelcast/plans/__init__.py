"""Jobs. Each public job takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is the folder holding the raw Parquet tables. Jobs that write
tables put them in a new folder below the session's shared work folder
(see :mod:`panelcast.session`) unless an ``out_dir`` is given.
"""
