"""Runs: table specs, loads from a user's query, the rebuild of a whole star, and audits.

A :class:`TableSpec` declares what a database would enforce (types, keys,
required columns, checks, text lengths) together with the table's load
policy.  Parquet enforces none of it, so the specs drive the checks and the
audits here instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import audit_stored, union_reports
from starloom.operators.tables import LOAD_MODES, TableStore, table_store
from starloom.plans import star_daily


@dataclass
class TableSpec:
    name: str
    ddl: str
    key: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    conflict: str | None = None  # 'ignore', 'update' or None (plain insert)

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


#: The upsert star as declared: keys, required columns, checks, conflict policies.
UPSERT_STAR_SPECS = [
    TableSpec("songplays", "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
              "artist_id string, session_id bigint, location string, user_agent string",
              key=["songplay_id"], not_null=["start_time", "user_id", "level", "session_id"]),
    TableSpec("users", "user_id int, first_name string, last_name string, gender string, level string",
              key=["user_id"], not_null=["level"], lengths={"gender": 1}, conflict="update"),
    TableSpec("songs", "song_id string, title string, artist_id string, year int, duration double",
              key=["song_id"], not_null=["title", "duration"], checks={"year": "year >= 0", "duration": "duration >= 0"},
              conflict="ignore"),
    TableSpec("artists", "artist_id string, name string, location string, latitude double, longitude double",
              key=["artist_id"], not_null=["name"], conflict="update"),
    TableSpec("time", "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday string",
              key=["start_time"], not_null=["hour", "day", "week", "month", "year", "weekday"], conflict="ignore"),
]

#: The daily-load star as declared.  Nothing enforces its keys; repeats are kept and reported.
DAILY_STAR_SPECS = [
    TableSpec("songplays", "playid string, start_time timestamp_ntz, userid int, level string, songid string, "
              "artistid string, sessionid bigint, location string, user_agent string", key=["playid"]),
    TableSpec("users", "userid int, first_name string, last_name string, gender string, level string", key=["userid"]),
    TableSpec("songs", "songid string, title string, artistid string, year int, duration decimal(18,0)", key=["songid"]),
    TableSpec("artists", "artistid string, name string, location string, lattitude decimal(18,0), longitude decimal(18,0)"),
    TableSpec("time", "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string",
              key=["start_time"]),
]


def load_from_query(
    spark: SparkSession, store: TableStore, table: str, query: str | Callable[[SparkSession], DataFrame], mode: str
) -> str:
    """Load a table from the user's SQL text or transform function under a load mode."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    df = spark.sql(query) if isinstance(query, str) else query(spark)
    return store.write(table, df, mode)


def temp_view_sql(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a frame for SQL and run a query over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def reset_namespace(spark: SparkSession, name: str) -> None:
    """Drop and recreate a catalog database, then make it current."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE `{name}`")
    spark.catalog.setCurrentDatabase(name)


def reset_tables(spark: SparkSession, specs: list[TableSpec], location: str) -> None:
    """Drop each spec's table and create it empty, in a new folder below ``location``.

    Files of the dropped table stay where they are, for whoever owns them to remove.
    """
    run = uuid.uuid4().hex[:12]
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS `{spec.name}`")
        spark.sql(f"CREATE TABLE `{spec.name}` ({spec.ddl}) USING parquet LOCATION '{location}/{spec.name}/{run}'")


def recreate_stored(store: TableStore, specs: list[TableSpec]) -> None:
    """Start every spec's stored table again, empty, with its declared columns."""
    for spec in specs:
        store.recreate(spec.name, spec.ddl)


def audit_star(store: TableStore, specs: list[TableSpec]) -> DataFrame:
    """Types, rows, missing values and repeated keys of the stored tables, one row per column."""
    reports = [
        audit_stored(store.read(spec.name), spec.key[0] if spec.key else None).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in specs
    ]
    return union_reports(reports)


def star_rebuild(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rebuild the daily-load star from the whole input, check it and audit what was stored.

    The five tables are dropped and recreated first.  All of them are loaded before the checks run, so a
    failing check fails the run but leaves the tables to look at.
    """
    store = table_store(spark, target_dir, "daily-star")
    recreate_stored(store, DAILY_STAR_SPECS)
    star_daily.load_whole_star(spark, source_dir, store)
    for spec in DAILY_STAR_SPECS:
        store.remove_superseded(spec.name)
    star_daily.check_stored_star(store)
    return audit_star(store, DAILY_STAR_SPECS)


def audit_tables(store: TableStore, names: list[str]) -> DataFrame:
    """Which tables exist after a load, with their row counts."""
    rows = [(n, store.exists(n), store.read(n).count() if store.exists(n) else None) for n in names]
    return store.spark.createDataFrame(rows, "table_name string, exists boolean, rows bigint")


def audit_columns(spark: SparkSession, specs: list[TableSpec], allowed: dict[str, set[str]]) -> DataFrame:
    """Warn when a column's declared type is outside its allowed set or it lacks NOT NULL.

    ``allowed`` maps ``table.column`` to the type names it may have; a column
    listed there must also be declared NOT NULL or be part of the key.
    """
    rows = []
    for spec in specs:
        for f in spec.schema().fields:
            ref = f"{spec.name}.{f.name}"
            if ref not in allowed:
                continue
            type_name = f.dataType.simpleString()
            if type_name not in allowed[ref]:
                rows.append((spec.name, f.name, "type", f"{type_name} not in {sorted(allowed[ref])}"))
            if f.name not in spec.not_null and f.name not in spec.key:
                rows.append((spec.name, f.name, "not_null", "column may be NULL"))
    return spark.createDataFrame(rows, "table_name string, column_name string, issue string, detail string")


def audit_keys(spark: SparkSession, specs: list[TableSpec]) -> DataFrame:
    """Warn when a table declares no primary key, or a merged dimension no conflict policy."""
    rows = []
    for spec in specs:
        if not spec.key:
            rows.append((spec.name, "no_primary_key"))
        elif spec.name != "songplays" and spec.conflict is None:
            rows.append((spec.name, "no_conflict_policy"))
    return spark.createDataFrame(rows, "table_name string, issue string")


def spec_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of one spec's required columns, checks and lengths, in one scan."""
    from starloom.operators.quality import check_violations, length_violations, not_null_violations, table_report

    counts = {
        **not_null_violations(spec.not_null),
        **check_violations({f"{c}_check": F.expr(e) for c, e in spec.checks.items()}),
        **{f"{c}_length": v for c, v in length_violations(spec.lengths).items()},
    }
    return table_report(df, spec.name, counts)


# -- reference SQL (DuckDB, over the raw tables) used to test the rebuild ------


def _audit_sql(spec: TableSpec) -> str:
    """One row per declared column of ``spec``, from a relation of the same name."""
    key = spec.key[0] if spec.key else None
    repeated = f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {spec.name} WHERE {key} IS NOT NULL GROUP BY {key}) WHERE n > 1)"
    return "\nUNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({name}) AS nulls, "
        f"CAST({repeated if name == key else 'NULL'} AS BIGINT) AS repeated_keys FROM {spec.name}"
        for i, (name, kind) in enumerate((c.split(" ") for c in spec.ddl.split(", ")), start=1)
    )


STAR_REBUILD_SQL = f"""
WITH songplays AS ({star_daily.DAILY_SONGPLAYS_SQL}), users AS ({star_daily.DAILY_USERS_SQL}),
songs AS ({star_daily.DAILY_SONGS_SQL}), artists AS ({star_daily.DAILY_ARTISTS_SQL}), time AS ({star_daily.DAILY_TIME_SQL})
{"\nUNION ALL ".join(map(_audit_sql, DAILY_STAR_SPECS))}
"""
