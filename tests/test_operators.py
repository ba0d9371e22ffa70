"""Merges, skew-safe joins, dense numbering, the table store and quality checks."""

import csv
import glob
import random

import pytest
from pyspark.sql import functions as F

from starloom.functions.keys import hash_key, identity_key
from starloom.operators import folders, joins
from starloom.operators.loads import insert_ignore, last_write_wins, read_csv_quoted, upsert_columns, write_csv_quoted
from starloom.operators.quality import (
    QualityError,
    check_collect_all,
    check_fail_fast,
    foreign_key_violations,
    primary_key_violations,
    profile_columns,
)
from starloom.operators.tables import TableStore

SCHEMA = "k int, a string, b string, seq int"


def _batches(seed: int):
    rng = random.Random(seed)
    seq = 0
    out = []
    for _ in range(3):
        batch = []
        for _ in range(rng.randint(0, 12)):
            seq += 1
            a = rng.choice(["x", "y", None])
            b = rng.choice(["p", "q", None])
            batch.append((rng.randint(1, 5), a, b, seq))
        out.append(batch)
    return out


def _model(batches, policy):
    """Row-by-row dictionary model of each conflict policy."""
    table = {}
    for batch in batches:
        for k, a, b, seq in batch:
            if k not in table:
                table[k] = (k, a, b, seq)
            elif policy == "upsert":
                old = table[k]
                table[k] = (k, old[1], b, old[3])  # b is updated, a and seq keep the first value
            elif policy == "last":
                table[k] = (k, a, b, seq)
    return sorted(table.values())


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("policy", ["ignore", "upsert", "last"])
def test_merges_match_row_by_row_model(spark, seed, policy):
    batches = _batches(seed)
    target = None
    for batch in batches:
        df = spark.createDataFrame(batch, SCHEMA)
        if policy == "ignore":
            merged = insert_ignore(target, df, ["k"], ["seq"])
        elif policy == "upsert":
            merged = upsert_columns(target, df, ["k"], ["b"], ["seq"])
        else:
            merged = last_write_wins(target, df, ["k"], ["seq"])
        target = spark.createDataFrame(merged.collect(), SCHEMA)
    assert sorted(map(tuple, target.collect())) == _model(batches, policy)


def test_skew_join_equals_plain_join(spark):
    rng = random.Random(7)
    left_rows = [("hot", i % 5) for i in range(400)] + [(f"k{rng.randint(0, 30)}", i) for i in range(200)]
    left_rows += [("hot", 0)] * 50 + [(None, 1)] * 5  # copies and NULL keys
    right_rows = [("hot", "h1"), ("hot", "h2")] + [(f"k{i}", f"v{i}") for i in range(0, 30, 2)] + [(None, "n")]
    left = spark.createDataFrame(left_rows, "key string, val int")
    right = spark.createDataFrame(right_rows, "key string, payload string")
    for how in ("inner", "left"):
        expected = sorted(map(tuple, left.join(right, ["key"], how).collect()), key=repr)
        for collapse, bound in ((False, False), (True, False), (False, True)):
            got = joins.skew_join(left, right, ["key"], how, hot_share=0.05, collapse_copies=collapse, bound_copies=bound)
            assert sorted(map(tuple, got.select("key", "val", "payload").collect()), key=repr) == expected


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i % 3 if i < 900 else i,) for i in range(1000)], "key int")
    rows, total = joins.hot_keys(df, ["key"], 0.1)
    assert total == 1000 and sorted(r["key"] for r in rows) == [0, 1, 2]


def test_identity_key_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 10_000), rng.randint(0, 3), i) for i in range(300)]
    df = spark.createDataFrame(rows, "ts long, s long, i long")
    numbered = identity_key(df, [F.col("ts"), F.col("s"), F.col("i")], 1, "id")
    got = [r.i for r in numbered.orderBy("id").collect()]
    assert got == [r[2] for r in sorted(rows)]
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 301))


def test_identity_key_spreads_a_busy_minute(spark):
    """Half of all rows share one value of the first key, yet no range gets much more than its share."""
    from starloom.session import staged_frames

    df = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("ts"), "id")
    before = staged_frames()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would be joined
    try:
        numbered = identity_key(df, ["ts", "id"], 1, "n")
        (placed,) = staged_frames() - before
        sizes = [r["count"] for r in placed.groupBy(F.shiftright("__place", 33)).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 1000
    rows = sorted(numbered.collect(), key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(1, 4001))
    assert [(r.ts, r.id) for r in rows] == sorted((r.ts, r.id) for r in rows)


def test_identity_key_of_no_rows(spark):
    df = spark.createDataFrame([], "ts long, n long")
    assert identity_key(df, ["ts"]).columns == ["ts", "n", "id"]
    assert identity_key(df, ["ts"], weight="n").collect() == []


def test_hash_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("10", "2018-11-04 00:00:00"), (None, "x")], "a string, b string")
    keys = [r.h for r in df.select(hash_key("a", "b").alias("h")).collect()]
    assert keys == ["561547e2cb33e82c6a10b4aff3a41896", None]


def test_table_store_replace_append_and_slices(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    a = spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string")
    store.replace("t", a, partition_by=["day"])
    store.append("t", spark.createDataFrame([(3, "d1")], "v int, day string"))
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2, 3]
    store.replace_slices("t", spark.createDataFrame([(9, "d1")], "v int, day string"), "day", ["d1"])
    assert sorted((r.v, r.day) for r in store.read("t").collect()) == [(2, "d2"), (9, "d1")]
    store.replace_slices("t", spark.createDataFrame([(9, "d1")], "v int, day string"), "day", ["d1"])
    assert sorted((r.v, r.day) for r in store.read("t").collect()) == [(2, "d2"), (9, "d1")]
    store.replace("t", spark.createDataFrame([(5, "d3")], "v int, day string"))
    assert [r.v for r in store.read("t").collect()] == [5]


def test_table_store_keeps_old_data_when_a_write_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.createDataFrame([(1,)], "v int"))
    failing = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("v"))
    with pytest.raises(Exception):
        store.replace("t", failing)  # ANSI cast error inside the write
    assert [r.v for r in store.read("t").collect()] == [1]


def test_quoted_csv_round_trip(spark, tmp_path):
    rows = [("a, b", 'say "hi"', ""), ("  padded  ", "line", "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = str(tmp_path / "out.csv")
    write_csv_quoted(df, path)
    text = "".join(open(f).read() for f in glob.glob(path + "/*.csv"))
    assert text.splitlines()[0] == '"c1","c2","c3"'
    assert sorted(map(tuple, read_csv_quoted(spark, path, ["c1", "c2", "c3"]).collect())) == sorted(rows)


def test_many_tasks_write_and_read_one_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "PIECE_BYTES", 1000)
    rows = [(f"é {i}", 'say "hi", \r ' * (i % 3), " x ") for i in range(500)]
    df = spark.createDataFrame(rows, "c1 string, `c\"2` string, c3 string").repartition(4)
    path = str(tmp_path / "out.csv")
    write_csv_quoted(df, path)
    (file,) = glob.glob(path + "/*")
    with open(file, encoding="utf-8", newline="") as text:
        header, *written = csv.reader(text)
    assert header == df.columns and sorted(map(tuple, written)) == sorted(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        back = read_csv_quoted(spark, path, df.columns, line_breaks=False)
        assert back.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_key_checks_report_failing_and_passing_inputs(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (None,)], "pid int")
    assert primary_key_violations(parent, ["id"]).first().violations == 3
    assert primary_key_violations(parent.where("id = 1"), ["id"]).first().violations == 0
    assert foreign_key_violations(child, parent, ["pid"], ["id"]).first().violations == 1
    assert foreign_key_violations(child.where("pid = 1"), parent, ["pid"], ["id"]).first().violations == 0


def test_fail_fast_stops_at_first_mismatch(spark):
    one = spark.createDataFrame([(0,)], "v long")
    empty = spark.createDataFrame([], "v long")
    checks = [(lambda: one, 0), (lambda: empty, 0), (lambda: one, 0)]
    report = check_fail_fast(checks, raise_on_failure=False).collect()
    assert [(r.check_index, r.actual, r.passed) for r in report] == [(0, 0, True), (1, None, False)]
    with pytest.raises(QualityError, match="check 1"):
        check_fail_fast(checks)


def test_collect_all_lists_every_failure(spark):
    ok = spark.createDataFrame([(0,)], "violations long")
    bad = spark.createDataFrame([(2,)], "violations long")
    with pytest.raises(QualityError, match="b, c"):
        check_collect_all(spark, [("a", ok), ("b", bad), ("c", bad)])
    report = check_collect_all(spark, [("a", ok), ("b", bad)], raise_on_failure=False).collect()
    assert [(r.check_name, r.passed) for r in report] == [("a", True), ("b", False)]


def test_profile_counts_nan_as_present(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, "x")], "d double, s string")
    rows = {r.column_name: r for r in profile_columns(df).collect()}
    assert (rows["d"].position, rows["d"].data_type, rows["d"].non_null, rows["d"].nulls) == (1, "double", 1, 1)
    assert (rows["s"].non_null, rows["s"].nulls) == (1, 1)


def test_compaction_keeps_contents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for i in range(3):
        store.append("t", spark.createDataFrame([(i,)], "v int"))
    store.compact("t")
    assert len(store.live_segments("t")) == 1
    assert sorted(r.v for r in store.read("t").collect()) == [0, 1, 2]


def test_bucketed_keyed_table_aggregates_without_a_shuffle(spark, tmp_path):
    import contextlib
    import io

    from starloom.operators.loads import write_bucketed

    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int")
    table = write_bucketed(df, "keyed_probe", ["k"], ["k", "v"], 4, str(tmp_path / "keyed"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        table.groupBy("k").count().explain()
    assert "Exchange hashpartitioning" not in buf.getvalue()
    assert table.count() == 100
    spark.sql("DROP TABLE keyed_probe")


def test_weighted_identity_key_numbers_copies_as_blocks(spark):
    rows = [(5, "a", 3), (1, "b", 1), (5, "c", 2), (90_000, "d", 4)]
    df = spark.createDataFrame(rows, "ts long, v string, n long")
    numbered = identity_key(df, [F.col("ts"), F.col("v")], 10, "first", weight="n")
    got = {r.v: r.first for r in numbered.collect()}
    assert got == {"b": 10, "a": 11, "c": 14, "d": 16}


def test_store_lists_its_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.tables() == []
    store.replace("b", spark.createDataFrame([(1,)], "v int"))
    store.append("a", spark.createDataFrame([(1,)], "v int"))
    assert store.tables() == ["a", "b"]


def test_salts_are_capped_by_the_copies_of_the_other_side(spark, monkeypatch):
    from pyspark.sql import types as T

    monkeypatch.setattr(joins, "COPY_BUDGET_ROWS", 10)
    left = spark.createDataFrame([("hot",)], "key string")
    table = joins._salt_table(spark, left, ["key"], [{"key": "hot", "__rows": 90}], 100, 100, {("hot",): 4})
    assert table.first()["__salts"] == 2
    table = joins._salt_table(spark, left, ["key"], [{"key": "hot", "__rows": 90}], 100, 100, {})
    assert table.first()["__salts"] == 91
    assert isinstance(table.schema["__salts"].dataType, T.IntegerType)
