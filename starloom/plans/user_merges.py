"""The users table kept up to date day by day.

Each log file is merged into the stored users by id.  A user's names are those of their first play and the level is that
of their latest one, in whatever order the files arrive.  Files are applied in text order of their names, and a run that
stopped goes on with the next file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merges import bucket_of, merge_reports, merge_states, read_states
from starloom.operators.tables import TableStore, table_store
from starloom.plans import inputs
from starloom.plans.star_upsert import PLAY_ORDER, validate_plays
from starloom.session import new_run_dir
from starloom.sources.logs import plays, user_id_int

REPORT_DDL = "src_file string, users bigint, new_users bigint, level_changes bigint, stored_users bigint"
TABLE = "users"


def user_states(events: DataFrame) -> DataFrame:
    """Per log file and user: the first play with the user's names, and the last one with the level."""
    return plays(events).groupBy("src_file", user_id_int("userId").alias("user_id")).agg(
        F.min(F.struct(*PLAY_ORDER, "firstName", "lastName", "gender")).alias("first"),
        F.max(F.struct(*PLAY_ORDER, "level")).alias("last"),
    )


def merge_log_files(store: TableStore, events: DataFrame, buckets: int = 16) -> DataFrame:
    """Apply every log file not applied yet; one report row per file ever applied."""
    spark = store.spark
    reports = merge_reports(store, TABLE)
    validate_plays(events)
    new = events.where(~F.col("src_file").isin([r["label"] for r in reports])) if reports else events
    # One pass over the log; each merge then reads the folder of its file.
    states = user_states(new)
    path = new_run_dir(spark, "user-states")
    states.hint("rebalance", "src_file").write.partitionBy("src_file").parquet(path)
    states = spark.read.schema(states.schema).parquet(path)
    was_stored = F.col("was").isNotNull()
    measures = {
        "users": F.count_if("in_batch"),
        "new_users": F.count_if(~was_stored),
        "level_changes": F.count_if(was_stored & ~F.col("was.last.level").eqNullSafe(F.col("now.last.level"))),
    }
    combine = {"first": F.min, "last": F.max}
    # One row per log file, with at most ``buckets`` numbers.
    files = states.groupBy("src_file").agg(F.collect_set(bucket_of("user_id", buckets))).collect()
    for src_file, touched in sorted(files):
        day = states.where(F.col("src_file") == src_file)
        reports.append(merge_states(store, TABLE, day, "user_id", combine, measures, src_file, buckets, touched))
    rows, stored = [], 0
    for r in reports:
        stored += r["new_users"]
        rows.append((r["label"], r["users"], r["new_users"], r["level_changes"], stored))
    return spark.createDataFrame(rows, REPORT_DDL)


def stored_users(store: TableStore) -> DataFrame:
    """The users table as it stands."""
    return read_states(store, TABLE).select(
        "user_id",
        F.col("first.firstName").alias("first_name"),
        F.col("first.lastName").alias("last_name"),
        "first.gender",
        "last.level",
    )


def users_daily_merge(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the log into the stored users file by file; new users and level changes of each."""
    return merge_log_files(table_store(spark, target_dir, "daily-users"), inputs.events(spark, source_dir))


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

USERS_DAILY_MERGE_SQL = """
WITH days AS (
    SELECT src_file, CAST(userId AS INTEGER) AS user_id,
           max({'ts': ts, 's': sessionId, 'i': itemInSession, 'level': level}) AS last
    FROM listen_events WHERE page = 'NextSong' GROUP BY ALL
),
levels AS (
    SELECT src_file, user_id, max(last) OVER (PARTITION BY user_id ORDER BY src_file) AS now FROM days
),
changes AS (
    SELECT src_file, now.level AS level, lag(now.level) OVER w AS before, row_number() OVER w = 1 AS is_new
    FROM levels WINDOW w AS (PARTITION BY user_id ORDER BY src_file)
),
files AS (
    SELECT src_file, count(*) AS users, count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (NOT is_new AND level IS DISTINCT FROM before) AS level_changes
    FROM changes GROUP BY src_file
)
SELECT *, CAST(sum(new_users) OVER (ORDER BY src_file) AS BIGINT) AS stored_users FROM files
"""
