"""Jobs that rewrite stored tables: erasure of a user, loads by a file manifest, the rebuild of a star."""

import glob

import pytest
from builders import star_fixture
from pyspark.sql import functions as F

from starloom.operators.quality import QualityError, profile_values
from starloom.operators.tables import TableStore
from starloom.plans import file_manifest, runs

PLAYS = "songplay_id long, user_id string, year int, month int"


@pytest.fixture
def star(spark, tmp_path):
    """A made-up store: users 1 and 7 play in January, 1 and 2 in February, 7 alone in March."""
    store = TableStore(spark, str(tmp_path / "star"))
    users = [("1", "Ann"), ("7", "Bo"), ("7", "Bob"), ("07", "Cy"), ("2", "Di")]
    store.replace("users", spark.createDataFrame(users, "user_id string, first_name string"))
    plays = [(1, "1", 2025, 1), (2, "7", 2025, 1), (3, "1", 2025, 2), (4, "2", 2025, 2), (5, "7", 2025, 3), (6, "7", 2024, 2)]
    store.replace("songplays", spark.createDataFrame(plays, PLAYS), partition_by=["year", "month"])
    return store


def files(store, table="songplays"):
    return {f.removeprefix(store.root) for f in glob.glob(f"{store.root}/{table}/seg-*/**/*.parquet", recursive=True)}


def stored_ids(store):
    """User ids in any file of the store, in force or not."""
    return {
        r[0]
        for table in ("users", "songplays")
        for f in files(store, table)
        for r in store.spark.read.parquet(store.root + f).select("user_id").collect()
    }


def plays_left(store):
    stored = TableStore(store.spark, store.root).read("songplays")
    return sorted((r.songplay_id, r.user_id, r.year, r.month) for r in stored.collect())


def test_profile_counts_distinct_values_exactly(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (1.5, "a ", None), (None, "", None), (float("nan"), None, None)]
    report = profile_values(spark.createDataFrame(rows, "x double, y string, z int"))
    found = {r.column_name: (r.position, r.data_type, r.row_count, r.nulls, r.distinct_values) for r in report.collect()}
    assert found == {"x": (1, "double", 5, 1, 3), "y": (2, "string", 5, 1, 4), "z": (3, "int", 5, 5, 0)}
    assert [r.row_count for r in profile_values(spark.createDataFrame([], "x double")).collect()] == [0]


def test_broken_manifest_entry_keeps_its_table_and_fails_the_run_last(spark, tmp_path):
    header, row = ",".join("abcdefghijkl"), "X1,small,Name,12.5,NA,US,US-TX,,,,,'1,2'"
    for name, text in {"first": row, "second": row.replace("X1", "X2"), "bad": "only,three,values"}.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{text}\n".replace("'", '"'))
    temperatures = "dt,a,b,c,d,e,f\n1743-11-01,6.1,,Oslo,Norway,1N,2E\n"
    (tmp_path / "t.csv").write_text(temperatures)
    target = str(tmp_path / "model")

    def entry(name, file):
        return {"name": name, "path": str(tmp_path / file), "format": "csv", "separator": ","}

    report = file_manifest.load_file_manifest(spark, [entry("airport_codes", "first.csv")], target).collect()
    assert {r.column_name: r.nulls for r in report if r.nulls} == {"municipality": 1, "gps_code": 1, "iata_code": 1, "local_code": 1}
    with pytest.raises(QualityError, match="entries failed: airport_codes$"):
        manifest = [entry("airport_codes", "bad.csv"), entry("world_temperature", "t.csv")]
        file_manifest.load_file_manifest(spark, manifest, target)
    store = TableStore(spark, target)
    assert [(r.ident, r.coordinates) for r in store.read("airport_codes").collect()] == [("X1", "1,2")]
    assert [(str(r.dt), r.City) for r in store.read("world_temperature").collect()] == [("1743-11-01", "Oslo")]


def write_star_input(spark, root, **changes):
    events, songs = star_fixture(spark)
    events.withColumns(changes).write.parquet(f"{root}/listen_events.parquet")
    songs.write.parquet(f"{root}/song_files.parquet")
    return str(root)


def test_rebuild_twice_gives_the_same_audit(spark, tmp_path):
    source, target = write_star_input(spark, tmp_path / "in"), str(tmp_path / "out")
    first, second = (sorted(map(tuple, runs.star_rebuild(spark, source, target).collect()), key=str) for _ in range(2))
    assert first == second
    # Songs S3 come twice, so their play has two rows.
    assert ("songplays", 1, "playid", "string", 6, 0, 4) in first
    assert ("songs", 5, "duration", "decimal(18,0)", 3, 0, None) in first
    assert len(first) == 9 + 5 + 5 + 5 + 7


def test_failing_check_fails_the_rebuild_after_all_tables_are_stored(spark, tmp_path):
    source = write_star_input(spark, tmp_path / "in", level=F.lit("free"))
    target = str(tmp_path / "out")
    with pytest.raises(QualityError, match="check 1"):
        runs.star_rebuild(spark, source, target)
    store = TableStore(spark, target)
    assert all(store.read(s.name).count() for s in runs.DAILY_STAR_SPECS)


def test_play_without_user_fails_the_users_load(spark, tmp_path):
    source = write_star_input(spark, tmp_path / "in", userId=F.lit(""))
    with pytest.raises(QualityError, match="users load failed: a staged play has an empty userId"):
        runs.star_rebuild(spark, source, str(tmp_path / "out"))
