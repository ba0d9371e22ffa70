"""Structured Streaming over the event log.

Log files land in a folder laid out by file name (``src_file=<name>/``, the
layout a partitioned writer produces), and are picked up oldest first.  Two jobs:

* :func:`hourly_play_counts` -- plays and paid plays per event-time hour.  A row more than three days
  older than the newest event of all earlier log files is too late and does not count.  Files are put in
  order by name inside a batch, and the newest event of the batches before is stored with the counts, so
  the result does not depend on how files are spread over batches.
* :func:`ingest_plays` -- appends plays to a Parquet table, dropping rows
  that repeat one already seen in any batch.  The file sink commits each
  batch exactly once, and the de-duplication state lives in the checkpoint,
  so a stop and restart neither loses nor repeats a row.

Both run with an ``availableNow`` trigger: process everything that has
landed, then stop; schedule them to keep results current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.tables import TableStore
from starloom.session import ensure_conf
from starloom.sources.logs import PLAY_PAGE, RAW_LOG_DDL, user_id_int

#: Schema of one log file's rows as they land (the app's JSON names).
_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in (c.split() for c in RAW_LOG_DDL.split(", "))])

#: How far behind the newest earlier event a row may be and still count.
LATENESS_MS = 3 * 86_400_000
#: Segments of per-batch counts kept before they are folded into one.
COMPACT_AFTER_SEGMENTS = 64

COUNTS_SCHEMA = "window_start timestamp_ntz, plays bigint, paid_plays bigint"

#: The state of seen plays lies on disk.  A batch saves only its own changes, and rows are not counted, which takes a
#: lookup for each one.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed log as a stream, oldest file first; by default one batch takes all that has landed."""
    ensure_conf(spark)
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing_dir)


def timely_rows(batch: DataFrame, newest_before: int | None) -> DataFrame:
    """Rows at most three days older than the newest event of all earlier files.

    ``newest_before`` is the newest ``ts`` of earlier batches.  Within the batch, files come in the order
    of their names; only one row for each file is ordered.
    """
    earlier = Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    files = batch.groupBy("src_file").agg(F.max("ts").alias("newest"))
    limits = files.select(
        F.col("src_file").alias("file"), F.greatest(F.max("newest").over(earlier), F.lit(newest_before)).alias("newest")
    )
    timely = F.col("newest").isNull() | (F.col("ts") >= F.col("newest") - LATENESS_MS)
    return batch.join(limits, F.col("src_file").eqNullSafe(F.col("file"))).where(timely).drop("file", "newest")


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Plays and paid plays per UTC event hour."""
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts")).cast("timestamp_ntz")
    return (
        rows.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())
        .groupBy(hour.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
    )


def hourly_play_counts(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count everything that has landed since the last run; return the counts of all runs.

    Each batch appends its own counts under its batch id, with its newest event.  A batch that is replayed
    after a failure appends the same rows again, and repeats of a batch and hour count once.  With
    ``files_per_batch`` files must land in the order of their names.
    """
    table = "hourly_plays"

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        before = None
        if store.exists(table):
            before = store.read(table).where(F.col("batch_id") < batch_id).agg(F.max("newest_ts")).first()[0]
        newest = batch.agg(F.max("ts")).first()[0]
        # The row without an hour keeps the newest event of a batch that has no plays.
        mark = store.spark.createDataFrame([(None, 0, 0)], COUNTS_SCHEMA)
        counts = hourly_counts(timely_rows(batch, before)).unionByName(mark)
        store.append(table, counts.withColumns({"newest_ts": F.lit(newest).cast("bigint"), "batch_id": F.lit(batch_id).cast("bigint")}))

    query = (
        read_log_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append_counts)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if store.exists(table) and len(store.live_segments(table)) > COMPACT_AFTER_SEGMENTS:
        # All batches are committed here, so none of the folded ones can be replayed.
        newest = store.read(table).agg(F.max("newest_ts")).first()[0]
        folded = summed_counts(store, table).unionByName(spark.createDataFrame([(None, 0, 0)], COUNTS_SCHEMA))
        store.replace(table, folded.withColumns({"newest_ts": F.lit(newest).cast("bigint"), "batch_id": F.lit(-1).cast("bigint")}))
    return summed_counts(store, table)


def summed_counts(store: TableStore, table: str = "hourly_plays") -> DataFrame:
    """Hourly counts over all batches."""
    if not store.exists(table):
        return store.spark.createDataFrame([], COUNTS_SCHEMA)
    once = store.read(table).where(F.col("window_start").isNotNull()).dropDuplicates(["batch_id", "window_start"])
    return once.groupBy("window_start").agg(F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"))


def distinct_plays(stream: DataFrame) -> DataFrame:
    """Plays with exact repeats dropped across all batches.

    The state keeps a SHA-256 of each distinct row rather than the row, so
    its size is 32 bytes per distinct play.
    """
    plays = stream.where(F.col("page") == PLAY_PAGE)
    row_key = F.sha2(F.to_json(F.struct(*[F.col(f.name) for f in LOG_SCHEMA.fields])), 256)
    unique = plays.withColumn("__row", row_key).dropDuplicates(["__row"])
    return unique.select(
        user_id_int("userId").alias("user_id"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "level",
        "song",
        "artist",
        "length",
        "src_file",
    )


def ingest_plays(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 4
) -> DataFrame:
    """Append distinct plays to the Parquet table at ``table_dir``; return the table."""
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    query = (
        distinct_plays(read_log_stream(spark, landing_dir, files_per_batch))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def landing_layout_path(landing_dir: str, src_file: str) -> str:
    """Where a log file sits in the landing folder (``src_file=<name>`` layout)."""
    from urllib.parse import quote

    return os.path.join(landing_dir, f"src_file={quote(src_file, safe='')}")
