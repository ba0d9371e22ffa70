"""Equi-joins that stay balanced when a few keys carry much of the data.

Play logs are skewed: one account, one artist or one song can hold a large
share of all rows.  A plain shuffle join sends every row of such a key to one
task.  :func:`skew_join` finds those hot keys with one cheap aggregation,
spreads their rows over several salt buckets and copies the matching rows of
the other side once per bucket, so no task receives more than its share.

Salts are a hash of the row's content, not a random number, so a task that is
re-run after an executor is lost routes every row to the same bucket again.
Identical rows hash alike; :func:`skew_join` can first fold copies into one
row with a multiplicity (``collapse_copies``) and expand them after the join,
so a large group of copies does not land in one task either.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Share of the probe side above which a key is treated as hot.
DEFAULT_HOT_SHARE = 0.02
#: Row bound for sides that may be broadcast after counting.
DEFAULT_BROADCAST_ROWS = 200_000
#: Most rows of the other side copied for one hot key across all its salt buckets.
COPY_BUDGET_ROWS = 50_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has few rows.

    Above the bound the frame is returned unmarked and the planner is free to
    choose a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, keys: list[str], share: float = DEFAULT_HOT_SHARE) -> tuple[list, int]:
    """Keys holding at least ``share`` of the rows, with their row counts.

    At most ``1/share`` keys can qualify, so the result is bounded whatever
    the data size.  One job computes both the largest keys (a top-k over the
    per-key counts) and the total; the two branches share one exchange.
    """
    limit = int(math.ceil(1 / share))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    top = counts.orderBy(F.desc("__rows")).limit(limit).withColumn("__total", F.lit(None).cast("bigint"))
    total_row = counts.agg(F.sum("__rows").cast("bigint").alias("__total"))
    for k in keys:
        total_row = total_row.withColumn(k, F.lit(None).cast(df.schema[k].dataType))
    both = top.unionByName(total_row.withColumn("__rows", F.lit(None).cast("bigint")))
    rows = both.collect()
    total = next((r["__total"] for r in rows if r["__total"] is not None), 0) or 0
    if total == 0:
        return [], 0
    threshold = max(2, int(math.ceil(share * total)))
    return [r for r in rows if r["__rows"] is not None and r["__rows"] >= threshold], total


def _salt_table(
    spark, df: DataFrame, keys: list[str], rows: list, total: int, buckets: int, other_rows: dict | None = None
) -> DataFrame:
    """Salt buckets per hot key: proportional to its share of the probe side.

    Each bucket receives a copy of the key's rows from the other side, so the
    bucket count is also capped to keep those copies within
    ``COPY_BUDGET_ROWS`` per key.
    """
    fields = [f for f in df.schema.fields if f.name in keys]
    fields = sorted(fields, key=lambda f: keys.index(f.name))
    schema = T.StructType([*fields, T.StructField("__salts", T.IntegerType())])
    data = []
    for r in rows:
        key = tuple(r[k] for k in keys)
        salts = max(2, min(buckets * 4, int(math.ceil(r["__rows"] / total * buckets)) + 1))
        copies = (other_rows or {}).get(key, 0)
        if copies:
            salts = max(2, min(salts, COPY_BUDGET_ROWS // copies))
        data.append(key + (salts,))
    return spark.createDataFrame(data, schema)


def _other_side_counts(right: DataFrame, on: list[str], hot: DataFrame) -> dict:
    """Rows of ``right`` per hot key (at most one row per hot key comes back)."""
    counts = right.join(hot.select(*on), on, "left_semi").groupBy(*on).agg(F.count(F.lit(1)).alias("__n")).collect()
    return {tuple(r[k] for k in on): r["__n"] for r in counts}


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    hot_share: float = DEFAULT_HOT_SHARE,
    collapse_copies: bool = False,
    detect_on: DataFrame | None = None,
    bound_copies: bool = False,
) -> DataFrame:
    """Equi-join ``left`` (the large, possibly skewed side) to ``right`` on ``on``.

    ``how`` is ``inner`` or ``left``.  Results equal ``left.join(right, on,
    how)`` row for row, duplicates included.  NULL keys never match.

    Hot keys are counted on ``detect_on`` when given: a cheaper frame with the
    same key distribution, such as the raw key columns before a
    de-duplication, so detection reads only the key columns of the scan.

    ``bound_copies`` counts the other side's rows of each hot key (one more
    pass over that side) and caps the salt buckets so the copies stay within
    a budget; use it where the other side fans out (many rows per key), not
    for lookups with a few rows per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    spark = left.sparkSession
    probe = left
    if collapse_copies:
        probe = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias("__copies"))
    rows, total = hot_keys((detect_on if detect_on is not None else left).select(*on), on, hot_share)
    if not rows:
        joined = probe.join(right, on, how)
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        salts = F.broadcast(_salt_table(spark, left, on, rows, total, buckets))
        if bound_copies:
            other = _other_side_counts(right, on, salts)
            salts = F.broadcast(_salt_table(spark, left, on, rows, total, buckets, other))
        content = [c for c in probe.columns if c != "__copies"]
        salted_left = probe.join(salts, on, "left").withColumn(
            "__salt",
            F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in content]), F.col("__salts")).cast("int")
            ),
        ).drop("__salts")
        salted_right = right.join(salts, on, "left").withColumn(
            "__salt",
            F.explode(
                F.when(F.col("__salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("__salts") - 1)
                )
            ),
        ).drop("__salts")
        joined = salted_left.join(salted_right, [*on, "__salt"], how).drop("__salt")
    if collapse_copies:
        joined = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop(
            "__copies", "__copy"
        )
    return joined


def lookup_first(
    facts: DataFrame, dim: DataFrame, on: list[str], pick: str, carry: list[str], detect_on: DataFrame | None = None
) -> DataFrame:
    """Left-join at most one ``dim`` row per fact: the one with the smallest ``pick``.

    The dimension is first reduced to one row per key with ``min_by`` (a
    partial aggregation, so no key is gathered in one task), which keeps the
    fact row count unchanged by construction.
    """
    return skew_join(facts, first_per_key(dim, on, pick, carry), on, "left", detect_on=detect_on)


def first_per_key(dim: DataFrame, on: list[str], pick: str, carry: list[str]) -> DataFrame:
    """One row per key: the smallest ``pick`` and the ``carry`` columns of that row."""
    return dim.groupBy(*on).agg(
        F.min(pick).alias(pick),
        *[F.min_by(F.col(c), F.col(pick)).alias(c) for c in carry if c != pick],
    )
