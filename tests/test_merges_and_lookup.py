"""Merges by key into stored buckets, and lookups in one stored table (all rows are made up)."""

import glob

import pytest
from builders import log_rows
from pyspark.sql import functions as F

from starloom.operators.merges import merge_states
from starloom.operators.quality import QualityError
from starloom.operators.tables import TableStore
from starloom.plans import play_lookup, user_merges

DAYS = ["log_data/2025/01/2025-01-01-events.json", "log_data/2025/01/2025-01-02-events.json"]


def play(user, ts, level, day, name="Kim", **more):
    return dict(page="NextSong", userId=user, ts=ts, level=level, sessionId=1, firstName=name, src_file=DAYS[day], **more)


def files(store):
    return set(glob.glob(f"{store.root}/users/seg-*/**/*.parquet", recursive=True))


def test_a_merge_rewrites_only_the_buckets_of_its_batch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    count = {"rows": F.count(F.lit(1)), "fresh": F.count_if(F.col("was").isNull())}
    everyone = spark.range(100).select("id", F.lit(1).alias("best"))
    assert merge_states(store, "users", everyone, "id", {"best": F.max}, count, "a", 8)["fresh"] == 100
    before = files(store)
    one = spark.createDataFrame([(5, 3)], "id long, best int")
    report = merge_states(store, "users", one, "id", {"best": F.max}, count, "b", 8)
    assert report["fresh"] == 0 and 1 < report["rows"] < 50
    assert len(before) == 8 and len(before - files(store)) == 1 and len(files(store)) == 8


def test_late_plays_and_stopped_runs_leave_the_right_users(spark, tmp_path):
    first = [play("1", 500, "free", 0), play("2", 100, "paid", 0), play("2", 100, "paid", 0)]
    # The second file brings an older play of user 1, a newer one of user 2 and a new user.
    second = [play("1", 400, "paid", 1, "Kimi"), play("2", 900, "free", 1), play("3", 1, "free", 1)]
    expected = [(DAYS[0], 2, 2, 0, 2), (DAYS[1], 3, 1, 1, 3)]
    store = TableStore(spark, str(tmp_path / "store"))
    report = user_merges.merge_log_files(store, log_rows(spark, first), buckets=2)
    assert [tuple(r) for r in report.collect()] == expected[:1]
    for _ in range(2):  # the second time there is nothing left to do
        store = TableStore(spark, store.root)
        report = user_merges.merge_log_files(store, log_rows(spark, first + second), buckets=2)
        assert [tuple(r) for r in report.collect()] == expected
    users = {r.user_id: (r.first_name, r.level) for r in user_merges.stored_users(store).collect()}
    assert users == {1: ("Kimi", "free"), 2: ("Kim", "free"), 3: ("Kim", "free")}
    with pytest.raises(QualityError):
        user_merges.merge_log_files(store, log_rows(spark, [play("", 1, "free", 0)]))


def rows_read(found):
    """Rows that the scan of a collected result took from its files."""
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_lookups_read_a_small_part_of_the_plays(spark, tmp_path):
    rows = [play(str(i % 90), i, "free", 0, song=f"Song {i % 101}") | {"sessionId": i % 270} for i in range(9090)]
    store = TableStore(spark, str(tmp_path / "store"))
    play_lookup.store_plays(store, log_rows(spark, rows))
    stored = store.read("plays")
    for kind, value, expected in [("user", "7", 101), ("song", "Song 3", 90), ("session", "12", 34)]:
        found = play_lookup.plays_of(stored, kind, [value])
        assert len(found.collect()) == expected
        assert rows_read(found) < len(rows) / 4
    for kind, value in play_lookup.ABSENT.items():
        found = play_lookup.plays_of(stored, kind, [value])
        assert found.collect() == [] and rows_read(found) == 0


def test_every_request_is_answered(spark, tmp_path):
    rows = [play("7", 1, "free", 0, song="A"), play("7", 1, "free", 0, song="A"), play("8", 2, "free", 0, song=None)]
    store = TableStore(spark, str(tmp_path / "store"))
    play_lookup.store_plays(store, log_rows(spark, rows), files=2)
    requests = [("user", "7"), ("song", "A"), ("session", "01"), ("song", "a"), ("user", "8")]
    got = play_lookup.answer_requests(store.read("plays"), requests).collect()
    assert sorted((r.kind, r.value, r.user_id) for r in got if r.user_id) == [
        ("song", "A", "7"), ("song", "A", "7"), ("user", "7", "7"), ("user", "7", "7"), ("user", "8", "8")
    ]
    assert {(r.kind, r.value) for r in got if r.user_id is None} == {("session", "01"), ("song", "a")}
