"""How listeners behave over time: whether they return, and what they play next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_date
from starloom.plans import inputs
from starloom.sources.logs import plays

#: Width of the time buckets that split a long session for ordered scans.
SESSION_BUCKET_MS = 3_600_000


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of first listening: how many of its listeners played in each later week.

    Plays are reduced to one row per listener and week before anything is ordered.
    """
    week = F.trunc(epoch_ms_to_date("ts"), "week").alias("week")
    active = plays(events).where((F.col("userId") != "") & F.col("ts").isNotNull()).select("userId", week).distinct()
    first = F.min("week").over(Window.partitionBy("userId"))
    cohorts = active.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("listeners"))
    # Every listener of a cohort played in its first week, which is the cohort's largest count.
    return cohorts.withColumn("cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "listeners",
        "cohort_size",
        (F.col("listeners") / F.col("cohort_size")).alias("retention"),
    )


def listener_retention_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new listeners who still play songs in the weeks after."""
    return weekly_retention(inputs.events(spark, source_dir))


def transitions(events: DataFrame, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """(``song``, ``artist``, ``next_song``, ``next_artist``, ``transitions``) over all sessions.

    A session's plays are put in order inside time buckets, so no task sorts a whole long session.  The last
    play of each bucket is then followed by the first of the session's next bucket.
    """
    place = F.struct("ts", "itemInSession", "song", "artist").alias("play")
    rows = (
        plays(events)
        .where((F.col("userId") != "") & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select("userId", "sessionId", F.floor(F.col("ts") / bucket_ms).alias("bucket"), place)
        .distinct()
    )
    bucket = ["userId", "sessionId", "bucket"]
    inside = rows.select("play", F.lead("play").over(Window.partitionBy(*bucket).orderBy("play")).alias("after"))
    ends = rows.groupBy(*bucket).agg(F.min("play").alias("first"), F.max("play").alias("play"))
    across = ends.select("play", F.lead("first").over(Window.partitionBy("userId", "sessionId").orderBy("bucket")).alias("after"))
    moves = inside.unionByName(across).where("after IS NOT NULL")
    return (
        moves.where("play.song != after.song OR play.artist != after.artist")
        .groupBy("play.song", "play.artist", F.col("after.song").alias("next_song"), F.col("after.artist").alias("next_artist"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def suggest_next(events: DataFrame, k: int = 5) -> DataFrame:
    """For each song the ``k`` songs that most often follow it."""
    song = Window.partitionBy("song", "artist")
    best = song.orderBy(F.desc("transitions"), "next_song", "next_artist")
    ranked = transitions(events).withColumns(
        {"rank": F.row_number().over(best), "share": F.col("transitions") / F.sum("transitions").over(song)}
    )
    return ranked.where(F.col("rank") <= k).select(
        "song", "artist", "rank", "next_song", "next_artist", "transitions", "share"
    )


def next_song_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five songs to play after each song, by what listeners played next."""
    return suggest_next(inputs.events(spark, source_dir))


# -- reference SQL (DuckDB, over the raw tables) used to test these jobs ------

LISTENER_RETENTION_WEEKLY_SQL = """
WITH active AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
    FROM listen_events WHERE page = 'NextSong' AND userId <> ''
),
firsts AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (userId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
"""

NEXT_SONG_SUGGESTIONS_SQL = """
WITH p AS (
    SELECT DISTINCT * FROM listen_events
    WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL
),
moves AS (
    SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist FROM p
    WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, song, artist)
),
counts AS (
    SELECT song, artist, next_song, next_artist, count(*) AS transitions FROM moves
    WHERE next_song IS NOT NULL AND (song <> next_song OR artist <> next_artist) GROUP BY ALL
),
ranked AS (
    SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist
                                                 ORDER BY transitions DESC, next_song, next_artist) AS INTEGER) AS rank,
           next_song, next_artist, transitions, transitions / sum(transitions) OVER (PARTITION BY song, artist) AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
"""
