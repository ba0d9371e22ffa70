"""Small files written by the tasks themselves have the layout of Spark's partitioned tables."""

from pathlib import Path

import pytest

from starloom.operators.folders import many_small_files, write_folders


def _folders(root: Path) -> set[str]:
    return {str(f.parent.relative_to(root)) for f in root.rglob("*.parquet")}


def test_folders_and_rows_equal_those_of_spark(spark, tmp_path):
    # Made-up ids with characters that a folder name cannot hold, and missing ones.
    ids = ["A", "a b", "É+ü", "x/y:z", "50%", "q=1?", "[b]{c}^", "tab\t'\"#*\\", "", None]
    rows = [(k, 2000 + k % 2 if k % 5 else None, a, f"t{k}") for k, a in enumerate(ids * 3)]
    df = spark.createDataFrame(rows, "n int, year int, id string, title string").repartition(4, "year", "id")
    df.write.partitionBy("year", "id").parquet(str(tmp_path / "spark"))
    write_folders(df, str(tmp_path / "own"), ["year", "id"])
    assert _folders(tmp_path / "own") == _folders(tmp_path / "spark")
    own, other = [spark.read.parquet(str(tmp_path / d)).select("n", "year", "id", "title") for d in ("own", "spark")]
    assert sorted(own.collect(), key=lambda r: r.n) == sorted(other.collect(), key=lambda r: r.n)
    # Nothing but the tables' files: no checksum files, no hidden ones.
    assert all(f.suffix == ".parquet" for f in (tmp_path / "own").rglob("*") if f.is_file())


def test_a_folder_may_span_batches_and_a_table_may_be_empty(spark, tmp_path):
    df = spark.range(25_000).selectExpr("id", "'one' AS k").repartition(2, "k")
    write_folders(df, str(tmp_path / "long"), ["k"])
    assert len(list((tmp_path / "long").rglob("*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "long")).selectExpr("sum(id)").first()[0] == sum(range(25_000))
    write_folders(df.where("id < 0"), str(tmp_path / "none"), ["k"])
    assert spark.read.schema("id long, k string").parquet(str(tmp_path / "none")).count() == 0


def test_the_setting_for_small_files_ends_with_its_block(spark):
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), many_small_files(spark):
        assert spark.conf.get(name) == "65536"
        raise KeyError
    assert spark.conf.get(name) == before
