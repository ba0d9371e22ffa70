"""Run helpers, schema audits and file sources (made-up files written by the tests)."""

import json
import os

import pandas as pd
import pytest

from starloom.operators.tables import TableStore
from starloom.plans import runs


def test_load_from_query_and_audits(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    runs.load_from_query(spark, store, "t", "SELECT 1 AS a UNION ALL SELECT 2", "replace")
    runs.load_from_query(spark, store, "t", lambda s: s.createDataFrame([(3,)], "a int"), "append")
    assert sorted(r.a for r in store.read("t").collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        runs.load_from_query(spark, store, "t", "SELECT 1 AS a", "merge")
    report = {r.table_name: (r.exists, r.rows) for r in runs.audit_tables(store, ["t", "missing"]).collect()}
    assert report == {"t": (True, 3), "missing": (False, None)}


def test_spec_audits_report_missing_keys_and_types(spark):
    specs = [
        runs.TableSpec("a", "id int, v string", key=["id"], conflict=None),
        runs.TableSpec("b", "id int, v string"),
    ]
    keys = {(r.table_name, r.issue) for r in runs.audit_keys(spark, specs).collect()}
    assert keys == {("a", "no_conflict_policy"), ("b", "no_primary_key")}
    cols = {(r.table_name, r.column_name, r.issue) for r in runs.audit_columns(spark, specs, {"a.v": {"int"}}).collect()}
    assert cols == {("a", "v", "type"), ("a", "v", "not_null")}


def test_spec_checks_count_violations(spark):
    spec = [s for s in runs.UPSERT_STAR_SPECS if s.name == "songs"][0]
    df = spark.createDataFrame(
        [("S1", None, "A", -1, 1.0), ("S2", "t", "A", 2000, -5.0), ("S3", "t", "A", None, None)],
        spec.ddl,
    )
    got = {r.constraint_name: r.violations for r in runs.spec_checks(df, spec).collect()}
    assert got == {"title_nn": 1, "duration_nn": 1, "year_check": 1, "duration_check": 1}


def test_namespace_and_table_reset(spark, tmp_path):
    runs.reset_namespace(spark, "starloom_test_ns")
    runs.reset_tables(spark, runs.UPSERT_STAR_SPECS[:2], str(tmp_path / "wh"))
    assert {t.name for t in spark.catalog.listTables("starloom_test_ns")} >= {"songplays", "users"}
    assert spark.table("users").count() == 0
    spark.sql("INSERT INTO users VALUES (1, 'Ann', 'Lee', 'F', 'free')")
    assert os.path.isdir(str(tmp_path / "wh" / "users"))
    runs.reset_tables(spark, runs.UPSERT_STAR_SPECS[:2], str(tmp_path / "wh"))
    assert spark.table("users").count() == 0
    spark.catalog.setCurrentDatabase("default")


def test_conform_schema_by_name_and_position(spark):
    from starloom.operators.conform import conform_schema

    df = spark.createDataFrame([("1", "2.5"), ("x", "3")], "a string, b string")
    by_name = conform_schema(df, "a int, b double", by="name")
    assert [tuple(r) for r in by_name.rows.collect()] == [(1, 2.5)]
    assert [r.failed_columns for r in by_name.quarantine.collect()] == ["a"]
    by_pos = conform_schema(df, "p string, q double", by="position")
    assert sorted(map(tuple, by_pos.rows.collect())) == [("1", 2.5), ("x", 3.0)]


def test_manifest_keeps_old_table_when_an_entry_fails(spark, tmp_path, sf001):
    from starloom.plans import immigration

    store = TableStore(spark, str(tmp_path / "model"))
    good = [e for e in immigration.default_manifest() if e["table"] == "airport_codes"]
    immigration.load_manifest(spark, sf001, store, good)
    before = store.read("airport_codes").count()
    broken = [{**good[0], "ddl": "ident string"}]  # wrong column count: the entry fails
    report = {r.table_name: r.row_count for r in immigration.load_manifest(spark, sf001, store, broken).collect()}
    assert report == {"airport_codes": before}
    with pytest.raises(Exception):
        immigration.load_manifest(spark, sf001, store, broken, raise_on_failure=True)


def test_failed_code_checks_do_not_hide_failed_entries(spark, tmp_path, sf001):
    from starloom.operators.quality import QualityError
    from starloom.plans import immigration

    store = TableStore(spark, str(tmp_path / "model"))
    store.replace("i94visa", spark.createDataFrame([(None, "made-up label")], "code double, label string"))
    broken = [{"table": "airport_codes", "kind": "declared", "source": "airport_codes", "ddl": "ident string"}]
    with pytest.raises(QualityError, match="i94visa.*manifest entries failed: airport_codes"):
        immigration.load_manifest(spark, sf001, store, broken)


def test_recommended_conf_scales_with_input():
    from starloom.session import recommended_conf

    big = recommended_conf(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = recommended_conf(10 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_a_cluster_session_needs_a_shared_folder():
    from types import SimpleNamespace

    from starloom.session import work_root

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session)
