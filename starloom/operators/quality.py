"""Constraint and data-quality checks that return report DataFrames.

Parquet tables enforce no keys, references or checks, so each declared
constraint becomes an aggregation that counts its violations.  Checks over one
table are fused into a single ``agg`` (one scan); raising is a separate step,
so a run can report every failure before it stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """A load or check found data that breaks a declared rule."""


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("constraint_name", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


def count_where(predicate: Column) -> Column:
    """Rows for which ``predicate`` is true (NULL counts as not true)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def not_null_violations(columns: list[str]) -> dict[str, Column]:
    return {f"{c}_nn": count_where(F.col(c).isNull()) for c in columns}


def check_violations(predicates: dict[str, Column]) -> dict[str, Column]:
    """``CHECK`` constraints: a row fails when the predicate is false; NULL passes."""
    return {name: count_where(~pred) for name, pred in predicates.items()}


def length_violations(limits: dict[str, int]) -> dict[str, Column]:
    """Text longer than its declared ``CHAR(n)``/``varchar(n)`` length."""
    return {c: count_where(F.length(F.col(c)) > n) for c, n in limits.items()}


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row frame: rows whose key is NULL or shared with another row."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null | (F.col("__n") > 1), F.col("__n"))), F.lit(0)).cast("bigint").alias("violations")
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    """One-row frame: child rows with a non-NULL key absent from the parent.

    Both sides are reduced to their distinct keys first (the child's with a
    row count, aggregated map-side), so the anti join shuffles one row per
    key and a hot key cannot gather its rows in one task.
    """
    names = [f"__k{i}" for i in range(len(child_cols))]
    keys = child.select(*[F.col(c).alias(n) for c, n in zip(child_cols, names)])
    for n in names:
        keys = keys.where(F.col(n).isNotNull())
    counted = keys.groupBy(*names).agg(F.count(F.lit(1)).alias("__rows"))
    parent_keys = parent.select(*[F.col(c).alias(n) for c, n in zip(parent_cols, names)]).distinct()
    orphans = counted.join(parent_keys, names, "left_anti")
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("violations"))


def table_report(df: DataFrame, table_name: str, counts: dict[str, Column]) -> DataFrame:
    """Evaluate many counting checks over one table in one scan, as report rows."""
    if not counts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    agg = df.agg(*[c.cast("bigint").alias(n) for n, c in counts.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in counts)
    return agg.selectExpr(f"stack({len(counts)}, {stack}) AS (constraint_name, violations)").select(
        F.lit(table_name).alias("table_name"), "constraint_name", F.col("violations").cast("bigint")
    )


def named_report(df: DataFrame, table_name: str, constraint_name: str) -> DataFrame:
    """Turn a one-row ``violations`` frame into a report row."""
    return df.select(F.lit(table_name).alias("table_name"), F.lit(constraint_name).alias("constraint_name"), "violations")


def union_reports(reports: list[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


FAIL_FAST_SCHEMA = T.StructType(
    [
        T.StructField("check_index", T.IntegerType()),
        T.StructField("actual", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def check_fail_fast(
    checks: list[tuple[Callable[[], DataFrame], int]], raise_on_failure: bool = True
) -> DataFrame:
    """Evaluate scalar checks in order and stop at the first mismatch.

    Each check is a function returning the value, or a frame whose first
    cell is the value; a check returning no row or a NULL fails.  The report lists the checks
    evaluated, up to and including the failing one; with ``raise_on_failure``
    a :class:`QualityError` naming the 0-based index follows the report.
    """
    rows = []
    spark = None
    failed_at = None
    for i, (make, expected) in enumerate(checks):
        value = make()
        if isinstance(value, DataFrame):
            spark = value.sparkSession
            first = value.first()
            actual = None if first is None else first[0]
        else:
            actual = value
        passed = actual is not None and int(actual) == int(expected)
        rows.append((i, None if actual is None else int(actual), int(expected), passed))
        if not passed:
            failed_at = i
            break
    spark = spark or SparkSession.getActiveSession()
    report = spark.createDataFrame(rows, FAIL_FAST_SCHEMA)
    if failed_at is not None:
        log.error("data quality report: %s", rows)
        if raise_on_failure:
            raise QualityError(f"data quality check {failed_at} failed: {rows[-1]}")
    return report


def check_collect_all(
    spark: SparkSession, reports: list[tuple[str, DataFrame]], raise_on_failure: bool = True
) -> DataFrame:
    """Run every check, list all failures, raise once.

    ``reports`` pairs a check name with a one-row frame of ``violations``;
    the frames are unioned and evaluated as one job.
    """
    frames = [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")) for name, df in reports]
    report = union_reports(frames).withColumn("passed", F.col("violations") == 0)
    rows = report.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    result = spark.createDataFrame(rows, report.schema)
    if failed and raise_on_failure:
        log.error("data quality report: %s", [tuple(r) for r in rows])
        raise QualityError(f"data quality checks failed: {', '.join(failed)}")
    return result


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and present/missing counts of every column, in one scan.

    ``count(c)`` counts NaN as a value, as a present double should be.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString().lower()}', `__c{i}`" for i, f in enumerate(fields)
    )
    return agg.selectExpr(f"stack({len(fields)}, {stack}) AS (position, column_name, data_type, non_null)", "__rows").select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint"),
        (F.col("__rows") - F.col("non_null")).cast("bigint").alias("nulls"),
    )


def _column_list(df: DataFrame) -> DataFrame:
    """``position``, ``column_name`` and ``data_type`` of every column."""
    fields = [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(fields, "position int, column_name string, data_type string")


def profile_values(df: DataFrame) -> DataFrame:
    """Type, ``row_count``, ``nulls`` and exact ``distinct_values`` of every column, in one scan.

    Equal values of a column are folded before the shuffle, so a frequent value costs one row per task.
    """

    def text(f: T.StructField) -> Column:
        # Adding zero turns a negative zero into the equal positive one.
        value = F.col(f"`{f.name}`")
        return (value + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else value).cast("string")

    cells = [F.struct(F.lit(i).alias("position"), text(f).alias("value")) for i, f in enumerate(df.schema.fields, start=1)]
    values = df.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    measures = ["row_count", "nulls", "distinct_values"]
    return _column_list(df).join(counts, "position", "left").select(
        "position", "column_name", "data_type", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def audit_stored(df: DataFrame, key: str | None = None) -> DataFrame:
    """Type, ``row_count`` and ``nulls`` of every column, and ``repeated_keys`` of the key column.

    Repeated keys are the rows whose key another row shares; rows without a key don't count.
    """
    report = profile_columns(df).select(
        "position", "column_name", "data_type", (F.col("non_null") + F.col("nulls")).alias("row_count"), "nulls"
    )
    if key is None:
        return report.withColumn("repeated_keys", F.lit(None).cast("bigint"))
    sharing = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = sharing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("repeated_keys"))
    repeated = repeated.select(F.lit(key).alias("column_name"), "repeated_keys")
    return report.join(F.broadcast(repeated), "column_name", "left").select(*report.columns, "repeated_keys")
