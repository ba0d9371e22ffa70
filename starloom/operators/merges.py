"""Merging batches into a stored table by key, writing again only what holds the batch's keys.

The table is kept in buckets of a hash of the key.  A merge reads and rewrites the buckets of its batch; the files of
all others stay as they are.  Each key has one row of mergeable states, such as the first and the last event seen, so
merging a batch again changes nothing, and batches may come in any order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.tables import TableStore
from starloom.session import made_here, remove_made


def bucket_of(key: str, buckets: int) -> Column:
    """Bucket that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_states(
    store: TableStore,
    table: str,
    batch: DataFrame,
    key: str,
    combine: Mapping[str, Callable[[str], Column]],
    measures: Mapping[str, Column],
    label: str,
    buckets: int,
    touched: list[int] | None = None,
) -> dict:
    """Merge ``batch`` (``key`` and the states named in ``combine``) into ``table``; returns ``label`` and the measures.

    ``combine`` gives the aggregate that merges each state, e.g. ``F.min``.  ``measures`` are aggregates over the
    merged rows, in which ``was`` holds the stored states before the merge (null for a new key) and ``now`` those after
    it, and ``in_batch`` tells whether the batch has the key.  They are taken while the rows are written and published
    with them, so a run that stops has either stored both or neither.

    ``buckets`` must stay the same for the life of the table.  Choose it so that a bucket fills a file of 100 to 250 MB.
    ``touched`` lists the buckets of the batch, if the caller knows them already.
    """
    states = list(combine)
    bucket = bucket_of(key, buckets)
    batch = batch.select(key, *states)
    if touched is None:
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    folders = store.slice_folders(table)
    replaced = [folders[str(b)] for b in touched if str(b) in folders]
    rows = batch.withColumn("_stored", F.lit(False))
    if replaced:
        rows = rows.unionByName(store.spark.read.schema(batch.schema).parquet(*replaced).withColumn("_stored", F.lit(True)))
    before = F.max(F.when(F.col("_stored"), F.struct(*states)))
    # One shuffle serves both the merge by key and the writing of one file for each bucket.
    merged = rows.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", key).agg(
        F.struct(*[f(c).alias(c) for c, f in combine.items()]).alias("now"),
        before.alias("was"),
        F.bool_or(~F.col("_stored")).alias("in_batch"),
    )
    # Measured after the last shuffle, where a repeated task is counted once.
    counted = Observation()
    merged = merged.observe(counted, *[m.alias(n) for n, m in measures.items()]).select(key, "now.*", "bucket")
    result: dict = {"label": label}

    def note() -> str:
        result.update(counted.get)
        return json.dumps(result)

    store.write(table, merged, "replace_slices", ["bucket"], "bucket", touched, note=note)
    for folder in replaced:
        if made_here(folder):
            remove_made(store.spark, folder)
    return result


def merge_reports(store: TableStore, table: str) -> list[dict]:
    """Label and measures of every merge into ``table``, oldest first."""
    return [json.loads(note) for note in store.notes(table)]


def read_states(store: TableStore, table: str) -> DataFrame:
    """The merged table: one row per key, read in one scan however many merges wrote it."""
    return store.spark.read.parquet(*store.slice_folders(table).values())
