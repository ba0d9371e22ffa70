"""Catalogue songs meant by plays that miss them only by letter case, outer white space or a fraction of a second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import inputs
from starloom.sources.logs import plays
from starloom.sources.songs import SONG_RECORDS_CTE_SQL

#: Most seconds between a logged length and the duration of the song that is meant.
SECONDS_OFF = 1.0


def _loose(name: str) -> Column:
    """Text without outer white space and letter case."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def near_matches(events: DataFrame, records: DataFrame, seconds_off: float = SECONDS_OFF) -> DataFrame:
    """One row per logged song that no record equals, with the nearest record if there is one.

    Songs meet records by loose title, loose artist and whole second, so that many versions of one title are not all
    compared with each other.
    """
    logged = ["song", "artist", "length"]
    songs = plays(events).dropna(subset=logged).groupBy(*logged).agg(F.count(F.lit(1)).alias("plays"))
    # A little more than the allowed distance, so that rounding loses no second.
    reach = seconds_off + 0.001
    seconds = F.sequence(F.floor(F.col("length") - reach), F.floor(F.col("length") + reach))
    wanted = songs.select("*", _loose("song").alias("t"), _loose("artist").alias("a"), F.explode(seconds).alias("s"))
    catalogue = records.select(
        _loose("title").alias("t"), _loose("artist_name").alias("a"), F.floor("duration").alias("s"),
        "title", "artist_name", "duration", "song_id", "artist_id",
    ).distinct()
    off = F.abs(F.col("duration") - F.col("length"))
    exact = (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist")) & (F.col("duration") == F.col("length"))
    near = off <= seconds_off
    candidate = F.when(near & F.col("song_id").isNotNull(), F.struct(
        off.alias("off"), "song_id", F.col("artist_id").isNull().alias("unnamed"), "artist_id"))
    found = wanted.join(catalogue, ["t", "a", "s"], "left").groupBy(*logged, "plays").agg(
        F.coalesce(F.bool_or(exact), F.lit(False)).alias("exact"),
        F.count_distinct(candidate["song_id"]).alias("candidates"),
        F.min(candidate).alias("best"),
    )
    return found.where(~F.col("exact")).select(
        *logged, "plays", "candidates", "best.song_id", "best.artist_id", F.col("best.off").alias("seconds_off")
    )


def near_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue song that each unmatched logged song most likely means."""
    return near_matches(inputs.events(spark, source_dir), inputs.song_records(spark, source_dir).rows)


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

NEAR_SONG_MATCHES_SQL = rf"""
WITH {SONG_RECORDS_CTE_SQL},
logged AS (
    SELECT song, artist, length, count(*) AS plays FROM listen_events
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL
),
missed AS (
    SELECT * FROM logged WHERE NOT EXISTS (
        SELECT 1 FROM song_records r WHERE r.title = song AND r.artist_name = artist AND r.duration = length)
),
near AS (
    SELECT m.song, m.artist, m.length, r.song_id, r.artist_id, abs(r.duration - m.length) AS off
    FROM missed m JOIN song_records r
      ON lower(regexp_replace(r.title, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
         = lower(regexp_replace(m.song, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
     AND lower(regexp_replace(r.artist_name, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
         = lower(regexp_replace(m.artist, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
     AND abs(r.duration - m.length) <= 1
    WHERE r.song_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY song, artist, length ORDER BY off, song_id, artist_id NULLS LAST) AS n FROM near
),
counted AS (SELECT song, artist, length, count(DISTINCT song_id) AS candidates FROM near GROUP BY ALL)
SELECT m.song, m.artist, m.length, plays, coalesce(candidates, 0) AS candidates, song_id, artist_id, off AS seconds_off
FROM missed m LEFT JOIN counted USING (song, artist, length)
LEFT JOIN (SELECT * FROM ranked WHERE n = 1) USING (song, artist, length)
"""
