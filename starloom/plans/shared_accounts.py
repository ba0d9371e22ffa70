"""Accounts that several people use: sessions of one user that play music at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.plans import inputs
from starloom.sources.logs import plays

#: Width of the time slots that plays are cut into, so that no task orders all plays of a busy account.
SLOT_MS = 3_600_000


def play_spans(events: DataFrame) -> DataFrame:
    """When each play starts and ends (``userId, sessionId, start, end``), without repeats."""
    spans = plays(events).where((F.col("userId") != "") & (F.col("length") >= 1) & (F.col("length") < float("inf")))
    return spans.select(
        "userId", "sessionId", F.col("ts").alias("start"), (F.col("ts") + F.floor("length") * 1000).alias("end")
    ).distinct()


def _levels(changes: DataFrame, keys: list[str], **sums) -> DataFrame:
    """The sum of all changes up to each moment (``level``) and up to the one before (``before``), per key and slot."""
    moments = changes.groupBy(*keys, "slot", "at").agg(F.sum("change").alias("change"), *[F.sum(c).alias(c) for c in sums])
    so_far = F.sum("change").over(Window.partitionBy(*keys, "slot").orderBy("at"))
    return moments.withColumn("level", so_far).withColumn("before", F.col("level") - F.col("change"))


def sessions_at_once(spans: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """Per user, how many sessions there are, how many play at once at most, since when, and for how long two or more do.

    Plays are cut at the borders of time slots.  Inside a slot, a session counts from the moment its first play starts
    until none of its plays goes on, and a user's sessions are then counted in the same way.
    """
    slots = F.sequence(F.floor(F.col("start") / slot_ms), F.floor((F.col("end") - 1) / slot_ms))
    pieces = spans.withColumn("slot", F.explode(slots)).select(
        "userId",
        "sessionId",
        "slot",
        F.greatest("start", F.col("slot") * slot_ms).alias("start"),
        F.least("end", (F.col("slot") + 1) * slot_ms).alias("end"),
    )
    edges = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    of_session = _levels(pieces.select("userId", "sessionId", "slot", edges), ["userId", "sessionId"])
    playing, played = F.col("level") > 0, F.col("before") > 0
    session = Window.partitionBy("userId", "sessionId")
    changes = of_session.where(playing != played).select(
        "userId",
        "slot",
        "at",
        F.when(playing, 1).otherwise(-1).alias("change"),
        (F.col("at") == F.min("at").over(session)).cast("int").alias("new_session"),
    )
    until = F.lead("at").over(Window.partitionBy("userId", "slot").orderBy("at"))
    of_user = _levels(changes, ["userId"], new_session=True).withColumn("until", until)
    return of_user.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("new_session").alias("sessions"),
        F.max("level").alias("peak_sessions"),
        epoch_ms_to_timestamp(F.min_by("at", F.struct(-F.col("level"), F.col("at")))).alias("peak_start"),
        (F.coalesce(F.sum(F.when(F.col("level") > 1, F.col("until") - F.col("at"))), F.lit(0)) / 1000).alias("shared_seconds"),
    )


def shared_account_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many sessions of each account play at the same time."""
    return sessions_at_once(play_spans(inputs.events(spark, source_dir)))


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

SHARED_ACCOUNT_REPORT_SQL = """
WITH spans AS (
    SELECT DISTINCT userId, sessionId, ts AS s, ts + CAST(floor(length) AS BIGINT) * 1000 AS e
    FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND length >= 1 AND length < 'inf'::DOUBLE
),
moments AS (SELECT userId, s AS t FROM spans UNION SELECT userId, e FROM spans),
parts AS (SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS until FROM moments),
levels AS (
    SELECT p.userId, t, until, count(DISTINCT sessionId) AS n
    FROM parts p JOIN spans ON spans.userId = p.userId AND s <= t AND e > t GROUP BY ALL
),
sessions AS (SELECT userId, count(DISTINCT sessionId) AS sessions FROM spans GROUP BY userId)
SELECT userId AS user_id, any_value(sessions) AS sessions, max(n) AS peak_sessions,
       make_timestamp(arg_min(t, (-n, t)) * 1000) AS peak_start,
       coalesce(sum(until - t) FILTER (n > 1), 0) / 1000 AS shared_seconds
FROM levels JOIN sessions USING (userId) GROUP BY userId
"""
