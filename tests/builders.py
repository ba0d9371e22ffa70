"""Small raw inputs built in the tests (all names and values are made up)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from starloom.streaming.plays import LOG_SCHEMA


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw log rows with the app's column names; missing columns are NULL."""
    defaults = {
        "auth": "Logged In", "gender": "F", "lastName": "Doe", "location": "Town, ST", "method": "PUT",
        "registration": 1540000000000.0, "status": 200, "userAgent": '"Agent"', "itemInSession": 0,
        "src_file": "log_data/2018/11/2018-11-04-events.json",
    }
    full = []
    for r in rows:
        row = {**defaults, **r}
        full.append(tuple(row.get(f.name) for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)


def song_body(**fields) -> str:
    record = {
        "num_songs": 1, "artist_id": None, "artist_latitude": None, "artist_longitude": None,
        "artist_location": None, "artist_name": None, "song_id": None, "title": None, "duration": None, "year": 2000,
    }
    record.update(fields)
    return json.dumps(record)


def song_files(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(files, "path string, body string")


def star_fixture(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Six log rows and four song files whose results differ between profiles."""
    songs = song_files(
        spark,
        [
            ("song_data/A/a1.json", song_body(song_id="S1", title="Alpha", artist_id="A1", artist_name="Ana",
                                              artist_location="Oslo", artist_latitude=59.9, duration=200.25)),
            ("song_data/A/a2.json", song_body(song_id="S2", title="Beta", artist_id="A1", artist_name="Ana",
                                              artist_location="Rome", artist_latitude=41.9, duration=180.5)),
            ("song_data/B/b1.json", song_body(song_id="S3", title="Gamma", artist_id="A2", artist_name="Bo",
                                              duration=99.75)),
            ("song_data/B/b2.json", song_body(song_id="S3", title="Gamma", artist_id="A2", artist_name="Bo",
                                              duration=99.75)),
        ],
    )
    day1 = "log_data/2018/11/2018-11-04-events.json"
    day2 = "log_data/2018/11/2018-11-05-events.json"
    day3 = "log_data/2018/12/2018-12-31-events.json"
    events = log_rows(
        spark,
        [
            dict(ts=1541289600100, page="NextSong", userId="1", firstName="Kim", level="free", sessionId=10,
                 itemInSession=0, song="Alpha", artist="Ana", length=200.25, src_file=day1),
            dict(ts=1541289600900, page="NextSong", userId="1", firstName="Kim", level="free", sessionId=10,
                 itemInSession=1, song="Alpha", artist="Ana", length=200.25, src_file=day1),
            dict(ts=1541376000000, page="NextSong", userId="1", firstName="Kimi", level="paid", sessionId=11,
                 itemInSession=0, song="Beta", artist="Ana", length=180.25, src_file=day2),
            dict(ts=1546214400000, page="NextSong", userId="2", firstName="Lee", level="free", sessionId=12,
                 itemInSession=0, song="Gamma", artist="Bo", length=99.75, src_file=day3),
            dict(ts=1546214460000, page="NextSong", userId="2", firstName="Lee", level="free", sessionId=12,
                 itemInSession=1, song="Delta", artist="Cy", length=50.0, src_file=day3),
            dict(ts=1546214520000, page="Home", userId="", firstName=None, level="free", sessionId=13,
                 itemInSession=0, src_file=day3),
        ],
    )
    return events, songs
