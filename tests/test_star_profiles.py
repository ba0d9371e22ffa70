"""The four star profiles on a hand-made input where each returns different rows."""

import datetime as dt

import pytest
from builders import star_fixture
from pyspark.sql import functions as F

from starloom.operators.quality import QualityError
from starloom.plans import  star_upsert
from starloom.sources.songs import first_record_per_file, stage_song_records


@pytest.fixture(scope="module")
def star_input(spark):
    events, files = star_fixture(spark)
    return events, files, stage_song_records(files).rows


def test_upsert_profile(star_input, spark):
    events, files, _ = star_input
    first = first_record_per_file(files).rows
    songs = star_upsert.merge_songs(None, first)
    artists = star_upsert.merge_artists(None, first)
    assert songs.count() == 3
    a1 = artists.where("artist_id = 'A1'").first()
    assert (a1.name, a1.location) == ("Ana", "Rome")  # name from the first record, location from the last
    users = {r.user_id: r for r in star_upsert.merge_users(None, events).collect()}
    assert len(users) == 2 and (users[1].first_name, users[1].level) == ("Kim", "paid")
    time = star_upsert.merge_time(None, events).collect()
    assert len(time) == 5
    assert [r.weekday for r in time if r.start_time.date() == dt.date(2018, 11, 4)] == ["6", "6"]
    sp = star_upsert.songplays_batch(events, songs, artists).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in sp] == [1, 2, 3, 4, 5]
    assert [r.song_id for r in sp] == ["S1", "S1", None, "S3", None]


def test_upsert_rejects_play_without_user(spark, star_input):
    events, _, _ = star_input
    bad = events.withColumn("userId", F.when(F.col("sessionId") == 12, F.lit("")).otherwise(F.col("userId")))
    with pytest.raises(QualityError):
        star_upsert.validate_plays(bad)


def test_upsert_merge_keeps_stored_rows_first(spark, star_input):
    events, files, _ = star_input
    first = first_record_per_file(files).rows
    stored = spark.createDataFrame([("S1", "Old title", "A9", 1999, 1.0)], "song_id string, title string, artist_id string, year int, duration double")
    merged = {r.song_id: r for r in star_upsert.merge_songs(stored, first).collect()}
    assert merged["S1"].title == "Old title" and len(merged) == 3
