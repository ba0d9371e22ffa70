"""The arrivals model's tables loaded from files that a manifest names.

A manifest has one entry per target table, with its ``name``, ``path``, ``format`` (``parquet`` or ``csv``) and, for CSV,
``separator``.  Each entry replaces its own table, and one that fails leaves the table as it was.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import QualityError, profile_values
from starloom.operators.tables import TableStore, table_store
from starloom.plans.immigration import (
    AIRPORTS_DDL,
    DEMOGRAPHICS_DDL,
    FACT_DDL,
    TEMPERATURE_DDL,
    load_declared,
    load_fact,
    temperatures_from,
)
from starloom.session import ensure_conf
from starloom.sources.files import stage_csv

log = logging.getLogger(__name__)

TARGETS = {
    "immigration": FACT_DDL,
    "us_cities_demographics": DEMOGRAPHICS_DDL,
    "airport_codes": AIRPORTS_DDL,
    "world_temperature": TEMPERATURE_DDL,
}


def read_entry(spark: SparkSession, entry: dict[str, str]) -> DataFrame:
    """The rows of an entry's files; CSV columns are text, in the order of the target's declared columns."""
    if entry["format"] == "parquet":
        return spark.read.parquet(entry["path"])
    if entry["format"] == "csv":
        columns = T.StructType.fromDDL(TARGETS[entry["name"]]).names
        return stage_csv(spark, entry["path"], columns, entry.get("separator", ","))
    raise ValueError(f"unknown file format {entry['format']!r}")


def load_entry(store: TableStore, entry: dict[str, str]) -> None:
    """Replace the entry's target table with the rows of its files."""
    name = entry["name"]
    if name not in TARGETS:
        raise ValueError(f"unknown target table {name!r}")
    rows = read_entry(store.spark, entry)
    if name == "immigration":
        load_fact(store, rows)
    elif name == "world_temperature":
        load_declared(store, name, temperatures_from(rows), TEMPERATURE_DDL)
    else:
        load_declared(store, name, rows, TARGETS[name])


def load_file_manifest(spark: SparkSession, manifest: list[dict[str, str]], target_dir: str | None = None) -> DataFrame:
    """Load every entry, then profile the stored tables: one row per table and column.

    The run fails at the end if an entry failed, and names it.
    """
    ensure_conf(spark)
    store = table_store(spark, target_dir, "arrivals-model")
    failed = []
    for entry in manifest:
        try:
            load_entry(store, entry)
        except Exception as err:
            log.error("load of %s failed: %s", entry["name"], err)
            failed.append(entry["name"])
    if failed:
        raise QualityError(f"manifest entries failed: {', '.join(failed)}")
    reports = [
        profile_values(store.read(e["name"]).select(*T.StructType.fromDDL(TARGETS[e["name"]]).names)).select(
            F.lit(e["name"]).alias("table_name"), "*"
        )
        for e in manifest
    ]
    return reduce(DataFrame.unionByName, reports)
