"""The raw inputs of the song-play star, read from a source folder.

``listen_events`` is the app's event log and ``song_files`` holds one row per
catalogue file with its text.  Staging of both lives in :mod:`starloom.sources`;
these helpers only read the tables and pin the session settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import ensure_conf, read_input
from starloom.sources.songs import Staged, first_record_per_file, stage_song_records

EVENT_TABLE = "listen_events"
SONG_FILE_TABLE = "song_files"


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_input(spark, source_dir, EVENT_TABLE)


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_input(spark, source_dir, SONG_FILE_TABLE)


def song_records(spark: SparkSession, source_dir: str) -> Staged:
    """Every valid record line of every song file, typed."""
    return stage_song_records(song_files(spark, source_dir))


def first_song_records(spark: SparkSession, source_dir: str) -> Staged:
    """The first record of each song file, typed."""
    return first_record_per_file(song_files(spark, source_dir))
