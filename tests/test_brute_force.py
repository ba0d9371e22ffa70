"""Jobs without exact reference SQL, checked against brute-force results at sf0.01."""

import bisect
import csv
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import immigration, inputs, keyed, listening


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("listen_events", "song_files", "event_csv_lines", "arrivals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def test_daily_users_estimate_within_two_percent(spark, sf001):
    est = {r.day: (r.users_estimate, r.plays) for r in listening.daily_active_users_approx(spark, sf001).collect()}
    exact = {r.day: (r.users, r.plays) for r in listening.daily_active_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, (users, plays) in exact.items():
        assert abs(est[day][0] - users) <= 0.02 * users and est[day][1] == plays


def test_song_listener_estimate_within_five_percent(spark, sf001):
    got = listening.song_listeners_approx(spark, sf001)
    p = inputs.events(spark, sf001).where((F.col("page") == "NextSong") & (F.col("userId") != ""))
    exact = p.groupBy("song", "artist").agg(F.count_distinct("userId").alias("n"), F.count(F.lit(1)).alias("plays"))
    joined = got.join(exact, [got.song.eqNullSafe(exact.song), got.artist.eqNullSafe(exact.artist)], "full_outer")
    bad = joined.where(
        F.col("n").isNull() | F.col("listeners_estimate").isNull() | (F.abs(F.col("listeners_estimate") - F.col("n")) > 0.05 * F.col("n"))
        | (got.plays != exact.plays)
    )
    assert bad.count() == 0


def _rank_ok(values, x, p, tolerance):
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
    target = p * len(values)
    return x in values and (lo - tolerance <= target <= hi + tolerance)


def test_stay_quantiles_are_stays_of_the_right_rank(spark, sf001):
    a = immigration.arrivals(spark, sf001).where(F.col("depdate") >= F.col("arrdate"))
    stays = {}
    for r in a.select("i94visa", (F.col("depdate") - F.col("arrdate")).alias("s")).collect():
        stays.setdefault(r.i94visa, []).append(r.s)
    for r in immigration.stay_length_quantiles_approx(spark, sf001).collect():
        values = stays[r.i94visa]
        tol = max(1, 0.01 * len(values))
        assert r.stays == len(values)
        assert _rank_ok(values, r.p50_days, 0.5, tol) and _rank_ok(values, r.p90_days, 0.9, tol)


def test_session_duration_quantiles_are_durations_of_the_right_rank(spark, sf001):
    durations = [r.duration_seconds for r in listening.session_summary(spark, sf001).collect()]
    for r in listening.session_duration_quantiles_approx(spark, sf001).collect():
        assert _rank_ok(durations, r.duration_seconds, r.p, 0.01 * len(durations))


def _csv_brute_force(duck):
    """Consolidated events parsed with Python's csv module, in file order."""
    rows = []
    for path, line_no, line in duck.sql("SELECT path, line_no, line FROM event_csv_lines ORDER BY path, line_no").fetchall():
        if line_no == 0:
            continue
        fields = next(csv.reader([line]))
        fields += [""] * (17 - len(fields))
        if fields[0] != "":
            rows.append((path, line_no, [fields[i] for i, _ in keyed.KEPT_FIELDS]))
    return rows


def test_event_csv_consolidation_matches_python_csv(spark, sf001, duck):
    expected = sorted(tuple(f) for _, _, f in _csv_brute_force(duck))
    got = sorted(map(tuple, keyed.event_csv_consolidation(spark, sf001).collect()))
    assert got == expected


def test_keyed_tables_match_a_last_write_dictionary(spark, sf001, duck):
    names = [n for _, n in keyed.KEPT_FIELDS]
    items, listeners = {}, {}
    for _, _, f in _csv_brute_force(duck):
        row = dict(zip(names, f))
        items[(int(row["sessionId"]), int(row["itemInSession"]))] = (row["artist"], row["song"])
        if row["userId"] != "":
            listeners[(row["song"], int(row["userId"]))] = (row["firstName"], row["lastName"])
    got_items = {(r.session_id, r.item_in_session): (r.artist_name, r.song_title) for r in keyed.session_items_table(spark, sf001).collect()}
    got_listeners = {(r.song_title, r.user_id): (r.first_name, r.last_name) for r in keyed.song_listeners_table(spark, sf001).collect()}
    assert got_items == items
    assert got_listeners == listeners
