"""Stored hourly counts do not depend on how log files are batched, nor on a stop (rows are made up)."""

import datetime as dt

from starloom.operators.tables import TableStore
from starloom.streaming.corrections import add_batch, stored_counts
from tests.builders import log_rows

HOUR_MS = 3_600_000
MONDAY = 1_541_376_000_000  # 2018-11-05 00:00 UTC


def rows_of(spark, day, *hours):
    name = f"log_data/2018/11/2018-11-{day:02d}-events.json"
    return log_rows(spark, [dict(page="NextSong", ts=MONDAY + h * HOUR_MS, level="paid" if h % 2 else "free", src_file=name) for h in hours])


def counts(store):
    return {(r.window_start, r.plays, r.paid_plays, r.late_plays, r.last_file_day) for r in stored_counts(store).collect()}


def test_late_plays_correct_their_hour_in_any_order(spark, tmp_path):
    files = [rows_of(spark, 5, 0, 1, 1), rows_of(spark, 6, 25), rows_of(spark, 30, 1, 25)]
    expected = {
        (dt.datetime(2018, 11, 5, 0), 1, 0, 0, dt.date(2018, 11, 5)),
        (dt.datetime(2018, 11, 5, 1), 3, 3, 1, dt.date(2018, 11, 30)),
        (dt.datetime(2018, 11, 6, 1), 2, 2, 1, dt.date(2018, 11, 30)),
    }
    for name, order in (("old first", files), ("new first", files[::-1])):
        store = TableStore(spark, str(tmp_path / name))
        assert counts(store) == set()
        for batch_id, batch in enumerate(order):
            add_batch(store, batch, batch_id)
        assert counts(store) == expected
        # A process that stopped before the stream noted the batch runs it again.
        add_batch(TableStore(spark, str(tmp_path / name)), order[-1], 2)
        assert counts(TableStore(spark, str(tmp_path / name))) == expected
