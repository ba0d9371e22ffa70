"""Keyed tables, the arrivals model, backfills and streaming restarts (made-up rows)."""

import datetime as dt
import os

import pytest
from builders import log_rows
from pyspark.sql import functions as F

from starloom.operators.quality import QualityError
from starloom.operators.tables import TableStore
from starloom.plans import immigration, keyed, listening
from starloom.sources.labels import code_rows_or_fail
from starloom.streaming import plays as streams


def _csv_events(spark):
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"
    line = "{a},Logged In,{fn},F,{item},Doe,{length},free,Here,PUT,NextSong,1.0,{sid},{song},200,1,{uid}"
    rows = [
        ("d1.csv", 0, header),
        ("d1.csv", 1, line.format(a="Ana", fn="Kim", item=0, length="1.5", sid=10, song="S", uid=7)),
        ("d1.csv", 2, line.format(a="Bo", fn="Kim", item=1, length="2.5", sid=10, song="T", uid=7)),
        ("d2.csv", 0, header),
        # session 10 also used by another user: last in file order wins in the session table
        ("d2.csv", 1, line.format(a="Cy", fn="Lee", item=0, length="3.25", sid=10, song="S", uid=8)),
        ("d2.csv", 2, line.format(a="", fn="Lee", item=1, length="", sid=10, song="", uid=8)),
        ("d2.csv", 3, line.format(a="Dee", fn="Kimberly", item=5, length="1", sid=11, song="S", uid=7)),
    ]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_keyed_tables_keep_the_last_row_per_key(spark):
    events = keyed.consolidate(_csv_events(spark))
    items = {(r.session_id, r.item_in_session): r for r in keyed.session_items_from(events).collect()}
    assert items[(10, 0)].artist_name == "Cy" and items[(10, 1)].artist_name == "Bo"
    assert len(items) == 3
    listeners = {(r.song_title, r.user_id): r.first_name for r in keyed.song_listeners_from(events).collect()}
    assert listeners[("S", 7)] == "Kimberly" and ("S", 8) in listeners
    pick = keyed.most_heard_song_listeners(keyed.song_listeners_from(events)).collect()
    assert [r.user_id for r in pick] == [7, 8]
    playlist = keyed.busiest_user_session(keyed.user_sessions_from(events)).collect()
    assert [r.item_in_session for r in playlist] == [0, 1] and playlist[0].artist_name == "Ana"
    last = keyed.busiest_session_item(keyed.session_items_from(events)).first()
    assert (last.artist_name, last.song_title) == ("Bo", "T")


LABELS = "value i94cntyl\n 100 = 'ALPHA'\n 100 = 'ALPHA AGAIN'\n 200 = 'BETA'\n;\nvalue $i94prtl\n 'AAA' = 'PORT A'\n;\nvalue i94model\n 1 = 'Air'\n;\nvalue i94addrl\n 'CA' = 'STATE'\n;\n/* I94VISA\n 1 = Business\n*/ run;"


def test_decode_keeps_every_row_and_first_labels(spark):
    rows = code_rows_or_fail(spark.createDataFrame([("l.sas", LABELS)], "path string, body string"))
    from starloom.sources.labels import CODE_TABLE_MARKERS, code_table

    lookups = {t: code_table(rows, t, first_only=True) for _, t in CODE_TABLE_MARKERS}
    fact = spark.createDataFrame(
        [(1.0, 100.0, 200.0, "AAA", 1.0, "CA", 1.0), (2.0, 999.0, None, "aaa", None, "ca", 2.0)],
        "cicid double, i94cit double, i94res double, i94port string, i94mode double, i94addr string, i94visa double",
    )
    out = {r.cicid: r for r in immigration.decode(fact, lookups).collect()}
    assert len(out) == 2
    assert (out[1.0].citizenship, out[1.0].residence, out[1.0].port, out[1.0].state) == ("ALPHA", "BETA", "PORT A", "STATE")
    assert (out[2.0].citizenship, out[2.0].port, out[2.0].state, out[2.0].visa_category) == (None, None, None, None)


def test_arrival_rules_and_age_groups(spark):
    df = spark.createDataFrame(
        [(-1.0, 10.0, 5.0, 1.0, 1.0, 2000.0, 2025.0), (17.5, 1.0, 2.0, 13.0, 0.0, None, 2025.0)],
        "i94bir double, arrdate double, depdate double, i94mon double, count double, biryear double, i94yr double",
    )
    got = {r.rule: r.violations for r in immigration.rule_violations(df, immigration.ARRIVAL_RULES).collect()}
    assert got == {"age_non_negative": 1, "departure_not_before_arrival": 1, "month_in_range": 1,
                   "count_positive": 1, "birth_year_consistent": 1}
    groups = [r.g for r in df.select(immigration.age_group(F.col("i94bir")).alias("g")).collect()]
    assert groups == ["unknown", "0-17"]


def test_month_backfill_is_idempotent(spark, tmp_path, sf001):
    raw = immigration.arrivals(spark, sf001)
    store = TableStore(spark, str(tmp_path / "model"))
    immigration.backfill_months(store, raw, [1.0, 2.0])
    first = sorted(map(tuple, immigration.month_report(store, [1.0, 2.0]).collect()))
    immigration.backfill_months(store, raw, [2.0])
    immigration.backfill_months(store, raw, [1.0, 2.0])
    again = sorted(map(tuple, immigration.month_report(store, [1.0, 2.0]).collect()))
    expected = sorted(map(tuple, raw.where("i94mon in (1, 2)").groupBy(F.col("i94mon").cast("int")).count().collect()))
    assert first == again == expected
    assert store.read("immigration").count() == sum(n for _, n in expected)


def test_code_table_checks_fail_once_listing_all(spark):
    rows = spark.createDataFrame(
        [("p", "i94cit_res", 1, "x", None, "L"), ("p", "i94port", 1, "AAA", None, "L")],
        "path string, table_name string, line_pos int, code string, code_num double, label string",
    )
    report = immigration.code_table_report(rows).collect()
    assert {r.table_name: r.passed for r in report} == {
        "i94cit_res": False, "i94port": True, "i94mode": True, "i94addr": True, "i94visa": True
    }
    with pytest.raises(QualityError, match="i94cit_res"):
        immigration.check_code_tables(rows)


def test_level_history_matches_a_sequential_scan(spark):
    rows = []
    levels = ["free", "free", "paid", "paid", "free", "paid"]
    for i, lv in enumerate(levels):
        rows.append(dict(ts=1_000 + i * 2_000_000, page="NextSong", userId="3", level=lv, sessionId=1, itemInSession=i))
    rows.append(dict(ts=5, page="NextSong", userId="4", level="paid", sessionId=2, itemInSession=0))
    events = log_rows(spark, rows)
    got = sorted((r.user_id, r.level, r.plays, r.valid_to is None) for r in listening.level_runs(events, bucket_ms=3_000_000).collect())
    assert got == sorted([(3, "free", 2, False), (3, "paid", 2, False), (3, "free", 1, False), (3, "paid", 1, True), (4, "paid", 1, True)])


def _land(spark, events, landing, names):
    events.where(F.col("src_file").isin(names)).repartition("src_file").write.mode("append").partitionBy("src_file").json(landing)


def test_ingest_stream_restart_gives_same_table(spark, tmp_path):
    days = [f"log_data/2025/03/2025-03-0{d}-events.json" for d in (1, 2, 3)]
    rows = []
    for i, day in enumerate(days):
        for j in range(4):
            rows.append(dict(ts=1740787200000 + i * 86_400_000 + j, page="NextSong", userId="1", level="free",
                             sessionId=i, itemInSession=j, song="S", artist="A", length=1.0, src_file=day))
        rows.append(rows[-1])  # an exact repeat inside the file
    events = log_rows(spark, rows)
    landing = str(tmp_path / "landing")
    _land(spark, events, landing, days[:1])
    table, checkpoint = str(tmp_path / "plays"), str(tmp_path / "chk")
    streams.ingest_plays(spark, landing, table, checkpoint)
    _land(spark, events, landing, days[1:])
    out = streams.ingest_plays(spark, landing, table, checkpoint)
    assert out.count() == 12
    assert out.select("src_file", "session_id", "item_in_session").distinct().count() == 12


def test_ingest_stream_saves_only_the_changes_of_a_batch(spark, tmp_path):
    day = "log_data/2025/03/2025-03-01-events.json"
    events = log_rows(spark, [dict(ts=1740787200000, page="NextSong", userId="1", level="free", sessionId=1, itemInSession=0, src_file=day)])
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "chk"
    _land(spark, events, landing, [day])
    assert streams.ingest_plays(spark, landing, str(tmp_path / "plays"), str(checkpoint)).count() == 1
    assert list(checkpoint.glob("state/**/*.changelog"))


def test_hourly_stream_counts(spark, tmp_path):
    day = "log_data/2025/03/2025-03-01-events.json"
    rows = [dict(ts=1740787200000 + k * 600_000, page="NextSong", userId="1", level=("paid" if k % 2 else "free"),
                 sessionId=1, itemInSession=k, src_file=day) for k in range(9)]
    events = log_rows(spark, rows)
    landing = str(tmp_path / "landing")
    _land(spark, events, landing, [day])
    store = TableStore(spark, str(tmp_path / "store"))
    got = {r.window_start: (r.plays, r.paid_plays) for r in streams.hourly_play_counts(spark, landing, store, str(tmp_path / "chk")).collect()}
    assert got == {dt.datetime(2025, 3, 1, 0, 0): (6, 3), dt.datetime(2025, 3, 1, 1, 0): (3, 1)}
    assert os.path.isdir(str(tmp_path / "chk"))


def test_hourly_stream_restart_gives_the_same_counts(spark, tmp_path):
    days = [f"log_data/2025/03/2025-03-0{d}-events.json" for d in (1, 2)]
    rows = [
        dict(ts=1740787200000 + i * 86_400_000 + k * 900_000, page="NextSong", userId="1",
             level=("paid" if k % 3 == 0 else "free"), sessionId=i, itemInSession=k, src_file=day)
        for i, day in enumerate(days)
        for k in range(6)
    ]
    events = log_rows(spark, rows)
    once_landing, twice_landing = str(tmp_path / "once"), str(tmp_path / "twice")
    _land(spark, events, once_landing, days)
    once = streams.hourly_play_counts(spark, once_landing, TableStore(spark, str(tmp_path / "s1")), str(tmp_path / "c1"))
    store = TableStore(spark, str(tmp_path / "s2"))
    _land(spark, events, twice_landing, days[:1])
    streams.hourly_play_counts(spark, twice_landing, store, str(tmp_path / "c2"))
    _land(spark, events, twice_landing, days[1:])
    twice = streams.hourly_play_counts(spark, twice_landing, store, str(tmp_path / "c2"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert sum(r.plays for r in once.collect()) == 12


def test_late_plays_count_alike_however_files_are_batched(spark, tmp_path):
    days = [f"log_data/2025/03/2025-03-{d:02d}-events.json" for d in (10, 11, 12)]
    noon, day = 1741608000000, 86_400_000  # 2025-03-10 12:00 UTC
    rows = [dict(ts=noon + i * day, page="NextSong", userId="1", level="free", sessionId=i, itemInSession=0, src_file=f)
            for i, f in enumerate(days)]
    # Filed on the last day: six days late, two days late, and exactly three days before the newest earlier event.
    rows += [dict(ts=noon + day - late, page="NextSong", userId="2", level="paid", sessionId=9, itemInSession=k, src_file=days[2])
             for k, late in enumerate((6 * day, 2 * day, 3 * day, 3 * day + 1))]
    events = log_rows(spark, rows)
    results = []
    for name, parts in {"one": [days], "each": [[d] for d in days], "two": [days[:1], days[1:]]}.items():
        store = TableStore(spark, str(tmp_path / name / "store"))
        for part in parts:
            _land(spark, events, str(tmp_path / name / "landing"), part)
            got = streams.hourly_play_counts(spark, str(tmp_path / name / "landing"), store, str(tmp_path / name / "chk"))
        results.append({r.window_start: r.plays for r in got.collect()})
    expected = {dt.datetime(2025, 3, d, 12): 1 for d in (8, 9, 10, 11, 12)}
    assert results == [expected] * 3
