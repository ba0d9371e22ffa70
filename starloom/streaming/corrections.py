"""Hourly play counts that late log rows correct, however late they arrive.

Each batch of log files adds its plays to the stored counts of their hours and rewrites only the days it touches.  The
number of the batch is published together with the counts, so a batch that runs again after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.tables import TableStore
from starloom.plans.star_daily import file_day
from starloom.sources.logs import plays
from starloom.streaming.plays import COMPACT_AFTER_SEGMENTS, read_log_stream

TABLE = "corrected_hourly_plays"
COUNTS_SCHEMA = "window_start timestamp_ntz, plays bigint, paid_plays bigint, late_plays bigint, last_file_day date"
COLUMNS = [column.split()[0] for column in COUNTS_SCHEMA.split(", ")]


def counts_by_hour(rows: DataFrame) -> DataFrame:
    """Plays per UTC hour.  A play is late if its file is of a later day than the play."""
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts")).cast("timestamp_ntz")
    filed = plays(rows).where(F.col("ts").isNotNull()).select(
        hour.alias("window_start"), "level", file_day("src_file").alias("filed")
    )
    return filed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_if(F.col("filed") > F.to_date("window_start")).alias("late_plays"),
        F.max("filed").alias("last_file_day"),
    )


def stored_counts(store: TableStore) -> DataFrame:
    """The stored counts, one row per hour with plays."""
    if not store.exists(TABLE):
        return store.spark.createDataFrame([], COUNTS_SCHEMA)
    return store.read(TABLE).select(*COLUMNS)


def add_batch(store: TableStore, rows: DataFrame, batch_id: int) -> None:
    """Add the plays of one batch of log rows to the stored counts, unless that was done before."""
    done = store.notes(TABLE)
    if done and int(done[-1]) >= batch_id:
        return
    # One row per hour, so neither the batch nor its log rows are read again for the days.
    new = counts_by_hour(rows).checkpoint()
    days = [r[0] for r in new.select(F.to_date("window_start")).distinct().collect()]
    if not days:
        return
    old = stored_counts(store).where(F.to_date("window_start").isin(days))
    corrected = old.unionByName(new).groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("plays", "paid_plays", "late_plays")], F.max("last_file_day").alias("last_file_day")
    )
    store.write(
        TABLE,
        corrected.withColumn("day", F.to_date("window_start")),
        "replace_slices",
        partition_by=["day"],
        slice_column="day",
        slices=days,
        note=lambda: str(batch_id),
    )


def correct_hourly_plays(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add all log files that landed since the last run to the stored hourly counts; return these."""
    query = (
        read_log_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_batch(store, batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if store.exists(TABLE) and len(store.live_segments(TABLE)) > COMPACT_AFTER_SEGMENTS:
        store.compact(TABLE, ["day"])
    return stored_counts(store)
