"""Jobs: the star-schema profiles, keyed tables, arrivals model, reports and runs.

Each job is a function of ``(spark, source_dir)`` that reads the raw tables
of a source folder and returns a DataFrame; jobs that load tables also take a
``target_dir`` (a new folder under the session's work folder by default).
"""
