"""Physical plans: pushed filters, pruned columns, no cartesian products."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starloom.plans import immigration, listening, star_upsert
from starloom.plans import inputs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = plan_text(listening.daily_active_users(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "userId" in read_schema and "ts" in read_schema and "page" in read_schema
    assert "userAgent" not in read_schema and "location" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, d: star_upsert.songplays_batch(
            inputs.events(spark, d),
            star_upsert.merge_songs(None, inputs.first_song_records(spark, d).rows),
            star_upsert.merge_artists(None, inputs.first_song_records(spark, d).rows),
        ),
        listening.play_match_rate_daily,
        immigration.decode_arrivals,
        immigration.arrivals_orphan_codes,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_plays_meet_the_song_lookup_once(spark, sf001):
    """The lookup comes after numbering, and the numbered plays are no longer read from the log."""
    records = inputs.first_song_records(spark, sf001).rows
    songs = star_upsert.merge_songs(None, records)
    fact = star_upsert.songplays_batch(inputs.events(spark, sf001), songs, star_upsert.merge_artists(None, records))
    assert "listen_events" not in plan_text(fact)
    tree = plan_text(fact).split("\n\n")[0]
    lookup = star_upsert.song_lookup(songs, star_upsert.merge_artists(None, records))
    # The joins of one lookup, its join to the plays (salted on both sides) and the one that numbers them.
    assert tree.count("Join") <= plan_text(lookup).split("\n\n")[0].count("Join") + 4


def test_code_tables_are_broadcast(spark, sf001):
    plan = plan_text(immigration.decode_arrivals(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_orphan_codes_read_arrivals_once(spark, sf001):
    plan = plan_text(immigration.arrivals_orphan_codes(spark, sf001))
    assert sum("Location" in line and "arrivals.parquet" in line for line in plan.splitlines()) == 1


def test_broadcast_only_below_the_checked_bound(spark):
    from starloom.operators.joins import broadcast_if_small

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only an explicit hint can broadcast
    try:
        hinted = plan_text(spark.range(100).join(broadcast_if_small(spark.range(10), 50), "id"))
        unhinted = plan_text(spark.range(100).join(broadcast_if_small(spark.range(1000), 50), "id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted and "SortMergeJoin" in unhinted
