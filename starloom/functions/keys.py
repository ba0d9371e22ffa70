"""Surrogate keys: content hashes, dense identity numbers and unique ids."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stage


def hash_key(*columns) -> Column:
    """Lower-case hex MD5 of the columns' text, concatenated with no separator.

    Uses ``concat`` rather than ``concat_ws`` so that a NULL part makes the key
    NULL, as SQL string concatenation does.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.md5(F.concat(*[p.cast("string") for p in parts]))


def unique_key() -> Column:
    """Unique, non-consecutive, non-negative 64-bit id (partition id in the high bits)."""
    return F.monotonically_increasing_id()


#: Bits of :func:`unique_key` that count the rows of one partition; the higher ones give the partition.
_ROW_BITS = 33


def identity_key(df: DataFrame, order: list, start: int = 1, name: str = "id", weight: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order``.

    The rows are dealt to ranges of that order with about as many rows each, whatever the values, and
    written once in order (:func:`starloom.session.stage`).  A range is then shifted by the row count of
    all earlier ones.  Only these counts, one for each shuffle partition, are brought together.

    With ``weight`` (a column of positive counts) each row stands for that
    many identical rows and receives the first id of a block of that size,
    so copies are numbered without being sorted one by one.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", unique_key())
    placed = stage(ordered, "numbering").withColumn("__range", F.shiftright("__place", _ROW_BITS))
    w = F.col(weight) if weight else F.lit(1)
    counts = sorted(placed.groupBy("__range").agg(F.sum(w)).collect())
    firsts = accumulate((n for _, n in counts), initial=start)
    offsets = df.sparkSession.createDataFrame([(r, first) for (r, _), first in zip(counts, firsts)], "__range long, __first long")
    if weight:
        earlier = Window.partitionBy("__range").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum(w).over(earlier), F.lit(0))
    else:
        inside = F.col("__place") - F.shiftleft("__range", _ROW_BITS)
    return (
        placed.withColumn("__inside", inside)
        .join(F.broadcast(offsets), "__range")
        .withColumn(name, (F.col("__first") + F.col("__inside")).cast("bigint"))
        .drop("__place", "__range", "__inside", "__first")
    )
