"""starloom: raw files to checked analytical tables, as Spark DataFrame jobs.

The library stages raw event logs, song catalogue files, CSV exports, label
programs and arrival records against declared schemas; builds star schemas,
keyed lookup tables and code tables from them; loads those tables under an
explicit conflict policy (append, replace, insert-if-absent, upsert, last write
wins); and verifies the result with constraint and data-quality checks.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job: filters reach the Parquet scan, only the needed columns are read,
and joins and aggregations shuffle once on their keys.

Sub-packages:

* ``functions`` -- column expressions (time parts, keys, strict casts, text).
* ``sources``   -- readers and stagers for the raw inputs.
* ``operators`` -- schema binding, skew-safe joins, table loads, checks.
* ``plans``     -- the star-schema profiles, keyed tables, arrivals model,
  reports and scheduled runs, each as a job of ``(spark, source_dir)``.
* ``streaming`` -- Structured Streaming jobs over the event log.
"""

__version__ = "0.1.0"
