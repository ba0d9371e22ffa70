"""Exact listener counts for any range of days, from a small stored record of who listened on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.tables import TableStore, table_store
from starloom.plans import inputs
from starloom.sources.logs import plays

RANGE_DAYS = (1, 7, 30)


def store_listening_days(store: TableStore, events: DataFrame) -> None:
    """Replace ``listening_days``: one row per user and day with plays, and their number."""
    day = F.to_date(F.timestamp_millis("ts")).alias("day")
    counts = plays(events).where("userId != ''").groupBy(F.col("userId").alias("user_id"), day).agg(F.count(F.lit(1)).alias("plays"))
    store.replace("listening_days", counts)


def range_listeners(record: DataFrame, lengths: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """Distinct listeners and plays of the ranges of ``lengths`` days that end on each day of the record.

    A user's listening day makes them a listener of the range that ends on it and of the following ones, until the
    day leaves the range or they listen again.  So each day of a user adds one at its start and takes it back at that
    end, and a running total over the calendar gives every range.  Users are never counted range by range.
    """
    each_length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = record.select("day", "plays", following.alias("next_day")).select("*", each_length)
    steps = spans.selectExpr(
        "days",
        """inline(array(
            named_struct('last_day', day, 'listeners', 1, 'plays', plays),
            named_struct('last_day', least(next_day, date_add(day, days)), 'listeners', -1, 'plays', 0L),
            named_struct('last_day', date_add(day, days), 'listeners', 0, 'plays', -plays)))""",
    )
    steps = steps.groupBy("days", "last_day").agg(F.sum("listeners").alias("listeners"), F.sum("plays").alias("plays"))
    bounds = record.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("last_day")).select("last_day", each_length)
    # One row per day and length from here on.
    so_far = Window.partitionBy("days").orderBy("last_day")
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("listeners", "plays")]
    return calendar.join(steps, ["days", "last_day"], "left").select("last_day", "days", *totals)


def listeners_any_period(
    spark: SparkSession, source_dir: str, lengths: tuple[int, ...] = RANGE_DAYS, target_dir: str | None = None
) -> DataFrame:
    """Store who listened on which day, then count the listeners of all ranges from that record."""
    store = table_store(spark, target_dir, "listening")
    store_listening_days(store, inputs.events(spark, source_dir))
    return range_listeners(store.read("listening_days"), lengths)


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

LISTENERS_ANY_PERIOD_SQL = f"""
WITH plays AS (
    SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId FROM listen_events WHERE page = 'NextSong' AND userId <> ''
),
ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS last_day FROM plays),
ranges AS (SELECT last_day, days FROM ends, (SELECT unnest({list(RANGE_DAYS)}) AS days))
SELECT last_day, days, count(DISTINCT userId) AS listeners, count(userId) AS plays
FROM ranges LEFT JOIN plays ON day <= last_day AND day > last_day - days
GROUP BY last_day, days
"""
