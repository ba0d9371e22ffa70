"""Risks of leaving, on a made-up log in which listeners leave after five 'Thumbs Down' in four weeks."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starloom.plans.leaving import leaving_risks, learning_dates
from tests.builders import log_rows

FIRST = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DATE = dt.date(2024, 4, 22)
DAY_MS = 86_400_000


@pytest.fixture(scope="module")
def log(spark):
    """600 users who play weekly; one in five is annoyed in some four weeks and leaves in the following ones."""
    start = int(FIRST.timestamp() * 1000)
    rows = []
    for user in range(600):
        visits = [(7 * week + user % 7, "NextSong") for week in range(20)]
        period = user // 5 % 4 + 1
        if user % 5 == 0:
            visits += [(28 * (period - 1) + 3 * k, "Thumbs Down") for k in range(5 + user % 3)]
            visits += [(28 * period + user % 28, "Submit Downgrade")]
        else:
            visits += [(28 * (period - 1) + 5 * k, "Thumbs Down") for k in range(user % 5)]
        rows += [dict(ts=start + day * DAY_MS, page=page, userId=str(user), level="paid", sessionId=user) for day, page in visits]
    return log_rows(spark, rows).cache()


def test_leavers_have_higher_risks(log):
    found = leaving_risks(log, DATE).collect()
    leavers, stayers = ([r.risk for r in found if r.has_left is left] for left in (True, False))
    assert len(found) == 600 and len(leavers) >= 30
    ahead = sum(a > b for a in leavers for b in stayers) / (len(leavers) * len(stayers))
    share = len(leavers) / len(found)
    error = sum((r.risk - r.has_left) ** 2 for r in found) / len(found)
    assert ahead >= 0.9
    assert error <= share * (1 - share) + 0.02


def test_later_rows_do_not_change_risks(log):
    end = int(dt.datetime.combine(DATE, dt.time(), dt.timezone.utc).timestamp() * 1000)
    whole = {r.user_id: r.risk for r in leaving_risks(log, DATE).collect()}
    cut = {r.user_id: (r.has_left, r.risk) for r in leaving_risks(log.where(F.col("ts") < end), DATE).collect()}
    assert {user: risk for user, (_, risk) in cut.items()} == pytest.approx(whole, abs=1e-4)
    assert not any(left for left, _ in cut.values())


def test_logs_without_leavers_or_rows(spark, log):
    stayers = log.where(F.col("page") == "NextSong")
    risks = {r.risk for r in leaving_risks(stayers, DATE).collect()}
    assert len(risks) == 1 and 0 < risks.pop() < 0.01
    assert leaving_risks(log.limit(0)).collect() == []


def test_risks_in_a_session_that_observed_a_query(spark, log):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert len(leaving_risks(log, DATE).collect()) == 600


def test_learning_dates_end_before_the_date():
    dates = learning_dates(dt.date(2024, 2, 26), DATE)
    assert dates == [dt.date(2024, 3, 25)]
    assert learning_dates(dt.date(2024, 1, 1), DATE)[-1] == dt.date(2024, 3, 4)
