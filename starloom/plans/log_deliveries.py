"""Stored plays kept equal to a log whose files are corrected, added or withdrawn after they were loaded.

``loaded_files`` records the rows and a fingerprint of each file as loaded.  Only days with a file that differs are loaded
again.  The record is written last, so a run that stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.tables import TableStore
from starloom.plans.star_daily import file_day, songplays_from, stage_events, stage_songs

FILES_DDL = "src_file string, rows bigint, fingerprint decimal(38,0)"


def file_fingerprints(events: DataFrame) -> DataFrame:
    """Rows of each log file, and a sum of their hashes: equal for the same rows in any order."""
    row = F.xxhash64(*[c for c in sorted(events.columns) if c != "src_file"]).cast("decimal(38,0)")
    return events.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).cast("decimal(38,0)").alias("fingerprint"))


def update_plays(store: TableStore, events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Bring ``songplays`` up to date with ``events``; one report row per file of this or the last delivery."""
    now = store.spark.createDataFrame(file_fingerprints(events).collect(), FILES_DDL)
    before = store.read("loaded_files", now.schema)
    same = F.col("b.fingerprint").eqNullSafe(F.col("n.fingerprint")) & F.col("b.rows").eqNullSafe(F.col("n.rows"))
    status = (
        F.when(F.col("b.src_file").isNull(), "new")
        .when(F.col("n.src_file").isNull(), "withdrawn")
        .otherwise(F.when(same, "unchanged").otherwise("changed"))
    )
    files = before.alias("b").join(now.alias("n"), F.col("b.src_file") == F.col("n.src_file"), "full_outer").select(
        F.coalesce("n.src_file", "b.src_file").alias("src_file"),
        status.alias("status"),
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("n.rows", F.lit(0)).alias("rows_now"),
    )
    # One row per log file.
    files = files.withColumn("run_date", file_day("src_file"))
    files = store.spark.createDataFrame(files.collect(), files.schema)
    days = {r.run_date for r in files.where("status != 'unchanged'").collect()}
    if days:
        listed = [r.src_file for r in files.collect() if r.run_date in days]
        staged, rejected = stage_events(events.where(F.col("src_file").isin(listed)))
        songs, _ = stage_songs(song_records)
        store.replace_slices("staging_events_quarantine", rejected, "src_file", listed)
        store.replace_slices("songplays", songplays_from(staged, songs), "run_date", sorted(days))
        store.replace("loaded_files", now)
    day = F.col("run_date").cast("date").alias("run_date")
    stored = store.read("songplays").groupBy(day).agg(F.count(F.lit(1)).alias("songplays_rows"))
    return files.join(stored, "run_date", "left").select(
        "src_file", "status", "rows_before", "rows_now", F.coalesce("songplays_rows", F.lit(0)).alias("songplays_rows")
    )
