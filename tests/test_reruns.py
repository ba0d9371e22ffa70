"""Reruns and restarts of the loads: merges, day slices and partition read-back."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.tables import TableStore
from starloom.plans import  star_upsert


def test_upsert_rerun_keeps_dimensions_and_continues_ids(spark, tmp_path, data_dir):
    source = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path / "upsert"))
    first = spark.read.parquet(star_upsert.load_upsert_star(spark, source, store))
    dims = {n: sorted(map(tuple, store.read(n).collect())) for n in ("songs", "artists", "users", "time")}
    n = first.count()
    assert sorted(r.songplay_id for r in first.collect()) == list(range(1, n + 1))
    second = spark.read.parquet(star_upsert.load_upsert_star(spark, source, store))
    assert sorted(r.songplay_id for r in second.collect()) == list(range(n + 1, 2 * n + 1))
    for name, rows in dims.items():
        assert sorted(map(tuple, store.read(name).collect())) == rows
    assert store.read("songplays").count() == 2 * n
    # A fresh setup starts all five tables again.
    star_upsert.load_upsert_star(spark, source, store, fresh=True)
    assert sorted(r.songplay_id for r in store.read("songplays").collect()) == list(range(1, n + 1))
    assert {name: sorted(map(tuple, store.read(name).collect())) for name in dims} == dims


def test_a_failed_fresh_setup_leaves_the_tables(spark, tmp_path, data_dir):
    import pytest

    from starloom.operators.quality import QualityError

    store = TableStore(spark, str(tmp_path / "upsert"))
    store.recreate("songs", star_upsert.TABLES["songs"])
    source = tmp_path / "source"
    for table in ("song_files", "listen_events"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        if table == "listen_events":
            rows = rows.withColumn("userId", F.lit(""))  # plays without a user, made up for the test
        rows.write.parquet(str(source / f"{table}.parquet"))
    with pytest.raises(QualityError, match="userId"):
        star_upsert.load_upsert_star(spark, str(source), store, fresh=True)
    assert store.tables() == ["songs"] and len(store.live_segments("songs")) == 1


def test_replaced_slices_match_whatever_number_type_the_caller_uses(spark, tmp_path):
    from starloom.operators.tables import TableStore

    store = TableStore(spark, str(tmp_path / "t"))
    store.replace_slices("fact", spark.sql("select 4.0D as m, 1 as x"), "m", [4])
    store.replace_slices("fact", spark.sql("select 4.0D as m, 2 as x"), "m", [4])
    assert [r.x for r in store.read("fact").collect()] == [2]
