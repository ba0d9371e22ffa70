"""Columns of the arrivals whose distribution moved from one month to the next.

Each month is stored as a summary of bounded size, so a new month is compared without reading earlier arrivals.  A
number column is summarised by ``QUANTILES`` quantiles, a text column by the values that hold at least ``LEAST_SHARE`` of its
rows.  Either keeps the reported shift within 0.01 of the exact one; shares of missing values are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.tables import TableStore, table_store
from starloom.plans.immigration import arrivals

MONTH = ["i94yr", "i94mon"]
QUANTILES = 200
#: A value below this share in both months cannot move by more than this.
LEAST_SHARE = 0.005
#: Rank error of a quantile, as one part in so many.
ACCURACY = 10_000


def number_summaries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per month and number column: rows, missing values and evenly spaced quantiles."""
    points = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    found = rows.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.count(c).alias("present"), F.percentile_approx(c, points, ACCURACY).alias("quantiles")
            ).alias(f"__{c}")
            for c in columns
        ],
    )
    return found.select(*MONTH, "rows", F.inline(F.array(*[f"__{c}" for c in columns]))).withColumn(
        "shares", F.lit(None).cast("map<string,double>")
    )


def text_summaries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per month and text column: rows, missing values and the shares of frequent values."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = rows.select(*MONTH, cells).groupBy(*MONTH, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    keys = [*MONTH, "column_name"]
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("rows"), F.sum(present).alias("present")).alias("t")
    # Null-safe, since a month may lack its number; one row per month and column on the right.
    same = reduce(Column.__and__, [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys])
    share = F.col("n") / F.col("present")
    frequent = F.when(F.col("value").isNotNull() & (share >= LEAST_SHARE), F.struct("value", share.alias("share")))
    joined = counts.alias("c").join(F.broadcast(totals), same).select("t.*", frequent.alias("frequent"))
    return joined.groupBy(*keys, "rows", "present").agg(F.map_from_entries(F.collect_list("frequent")).alias("shares")).select(
        *MONTH, "rows", "column_name", "present", F.lit(None).cast("array<double>").alias("quantiles"), "shares"
    )


def store_month_summaries(store: TableStore, rows: DataFrame) -> None:
    """Replace ``arrivals_summary`` with one row per month and column of ``rows``."""
    fields = [f for f in rows.schema.fields if f.name not in MONTH]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in fields if f.name not in text]
    store.replace("arrivals_summary", number_summaries(rows, numbers).unionByName(text_summaries(rows, text)))


def _shift() -> Column:
    """Largest difference of the two summaries of a column."""

    def up_to(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x)) / QUANTILES

    points = F.concat("quantiles", "old_quantiles")
    numbers = F.array_max(F.transform(points, lambda x: F.abs(up_to("quantiles", x) - up_to("old_quantiles", x))))
    values = F.array_union(F.map_keys("shares"), F.map_keys("old_shares"))
    none = F.lit(0.0)
    text = F.array_max(
        F.transform(values, lambda v: F.abs(F.coalesce(F.col("shares")[v], none) - F.coalesce(F.col("old_shares")[v], none)))
    )
    comparable = (F.col("present") > 0) & (F.col("old_present") > 0)
    # Without a frequent value in either month, no value can have moved far.
    return F.when(comparable, F.coalesce(numbers, text, none))


def compare_months(summaries: DataFrame) -> DataFrame:
    """Missing values and shift of every column, each month against the last earlier one."""
    earlier = Window.partitionBy("column_name").orderBy(*MONTH)
    old = [F.lag(c).over(earlier).alias(f"old_{c}") for c in ("rows", "present", "quantiles", "shares")]
    return summaries.select("*", *old).where("old_rows IS NOT NULL").select(
        F.col("i94yr").alias("year"),
        F.col("i94mon").alias("month"),
        "column_name",
        (1 - F.col("present") / F.col("rows")).alias("null_share"),
        (1 - F.col("old_present") / F.col("old_rows")).alias("previous_null_share"),
        _shift().alias("shift"),
    )


def arrivals_drift_report(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Summarise every month of arrivals, then compare neighbouring months from their summaries."""
    store = table_store(spark, target_dir, "arrivals-model")
    store_month_summaries(store, arrivals(spark, source_dir))
    return compare_months(store.read("arrivals_summary"))
