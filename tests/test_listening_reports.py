"""Shared accounts, payouts and near song matches on small made-up logs."""

import datetime as dt

import pytest

from starloom.plans.payouts import payout_shares
from starloom.plans.shared_accounts import play_spans, sessions_at_once
from starloom.plans.song_matches import near_matches
from tests.builders import log_rows

MIDNIGHT = 1_541_376_000_000  # 2018-11-05 00:00 UTC


def play(user, session, second, length, **fields):
    return dict(page="NextSong", userId=user, sessionId=session, ts=MIDNIGHT + second * 1000, length=length, level="paid", **fields)


def test_sessions_that_play_at_once_across_midnight(spark):
    rows = [
        play("1", 1, -100, 200.9), play("1", 1, 50, 100.0),  # overlapping plays of one session count once
        play("1", 2, -50, 100.0), play("1", 2, -50, 100.0),
        play("1", 3, 149, 1.5), play("1", 3, 150, 10.0),  # the first session ends at 150
        play("2", 4, 0, 10.0), play("2", 5, 10, 10.0), play("2", 6, 30, 0.5),
    ]
    for slot_ms in (7_000, 3_600_000):
        found = {r.user_id: tuple(r)[1:] for r in sessions_at_once(play_spans(log_rows(spark, rows)), slot_ms).collect()}
        assert found == {
            "1": (3, 2, dt.datetime(2018, 11, 4, 23, 59, 10), 101.0),
            "2": (2, 1, dt.datetime(2018, 11, 5), 0.0),
        }


def test_no_listener_pays_more_than_one_fee(spark):
    rows = [play("1", 1, k, 100.0, artist="Ana") for k in range(3)] + [play("1", 1, 9, 100.0, artist="ANA")]
    rows += [play("1", 1, 10, 100.0, artist="Bo")] * 2 + [play("2", 2, 0, 100.0, artist="Bo")]
    found = {r.artist: (r.plays, r.listeners, r.fees, r.fee_share) for r in payout_shares(log_rows(spark, rows)).collect()}
    assert found == {"ana": (4, 1, pytest.approx(0.8), pytest.approx(0.4)), "bo": (2, 2, pytest.approx(1.2), pytest.approx(0.6))}


def test_nearest_song_is_found_despite_case_and_space(spark):
    records = spark.createDataFrame(
        [
            ("Alpha", "Ana", 200.0, "S2", "A1"), (" ALPHA ", "ana", 200.0, "S1", None), ("alpha", "Ana", 198.9, "S0", "A1"),
            ("Beta", "Ana", 100.0, None, "A1"), ("Gamma", "Bo", 50.25, "S3", "A2"),
        ],
        "title string, artist_name string, duration double, song_id string, artist_id string",
    )
    rows = [
        play("1", 1, 0, 199.0, song="alpha", artist="Ana"), play("2", 2, 0, 199.0, song="alpha", artist="Ana"),
        play("1", 1, 1, 100.0, song="Beta", artist="Ana"), play("1", 1, 2, 100.5, song="Beta", artist="Ana"),
        play("1", 1, 3, 50.25, song="Gamma", artist="Bo"), play("1", 1, 4, 50.0, song="Gámma", artist="Bo"),
    ]
    found = {(r.song, r.length): tuple(r)[3:] for r in near_matches(log_rows(spark, rows), records).collect()}
    assert found == {
        ("alpha", 199.0): (2, 3, "S0", "A1", pytest.approx(0.1)),
        ("Beta", 100.5): (1, 0, None, None, None),
        ("Gámma", 50.0): (1, 0, None, None, None),
    }
