"""Load policies and physical layouts.

The conflict policies of row-wise loaders are re-expressed as pure functions
``(target, batch) -> new table`` over an explicit arrival order, so that a
whole batch merges in one aggregation instead of one round trip per row:

* :func:`insert_ignore` -- ``ON CONFLICT DO NOTHING``: the first row per key
  wins, stored rows ahead of the batch.
* :func:`upsert_columns` -- ``ON CONFLICT DO UPDATE`` of listed columns: those
  take the last value (even NULL); the others keep the first.
* :func:`last_write_wins` -- a keyed store where an insert replaces the row.

All three use ``min_by``/``max_by`` over a struct, which Spark aggregates
partially before the shuffle, so a key with millions of rows costs one
partial row per task rather than one giant group.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from glob import glob

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.folders import join_files, local_folder
from starloom.session import new_run_dir, remove_made


def _order_struct(order: list) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def _with_arrival(target: DataFrame | None, batch: DataFrame, order: list) -> DataFrame:
    """Union stored rows (rank 0) ahead of batch rows (rank 1)."""
    b = batch.withColumn("__rank", F.lit(1)).withColumn("__ord", _order_struct(order))
    if target is None:
        return b
    t = target.select(*batch.columns).withColumn("__rank", F.lit(0)).withColumn("__ord", _order_struct(order))
    return t.unionByName(b)


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Rows of ``target`` plus, per new key, the first batch row in ``order``."""
    rows = _with_arrival(target, batch, order)
    values = [c for c in batch.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in values]), F.struct("__rank", "__ord")).alias("__v")
    out = rows.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("__v")[c].alias(c) for c in values]).select(*batch.columns)


def upsert_columns(
    target: DataFrame | None, batch: DataFrame, keys: list[str], update: list[str], order: list
) -> DataFrame:
    """Per key: ``update`` columns from the last row, the rest from the first."""
    rows = _with_arrival(target, batch, order)
    keep = [c for c in batch.columns if c not in keys and c not in update]
    arrival = F.struct("__rank", "__ord")
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in keep]), arrival).alias("__first"))
    if update:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in update]), arrival).alias("__last"))
    out = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("__first")[c].alias(c) for c in keep], *[F.col("__last")[c].alias(c) for c in update]]
    return out.select(*cols).select(*batch.columns)


def last_write_wins(target: DataFrame | None, batch: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Per key, the whole row written last."""
    return upsert_columns(target, batch, keys, [c for c in batch.columns if c not in keys], order)


def layout_dist_sort(
    df: DataFrame, dist_key: str, sort_key: str, spread: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Co-locate rows by ``dist_key`` and sort them by ``sort_key`` within it.

    Rows are range-partitioned on ``(dist_key, sort_key, spread)``: each
    distribution value occupies a contiguous run of partitions, in sort-key
    order.  A key with few values (a month has twelve) would otherwise put a
    twelfth of the data in one task; ``spread`` (a unique column such as a
    record id) lets the range split a heavy value over several partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [dist_key, sort_key] + ([spread] if spread else [])
    return df.repartitionByRange(n, *[F.col(c) for c in keys]).sortWithinPartitions(*keys)


def layout_keyed(df: DataFrame, partition_key: list[str], clustering_key: list[str]) -> DataFrame:
    """Group rows by a (possibly composite) key, sorted by the clustering key.

    Range partitioning on the full key keeps every partition key's rows
    together and in order, and splits only at key boundaries of the sort, so
    a partition key with many rows is spread over neighbouring files.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = [*partition_key, *clustering_key]
    return df.repartitionByRange(n, *[F.col(c) for c in full]).sortWithinPartitions(*full)


def lookup_key(column: str) -> str:
    """Name of the hash column by which :func:`layout_interleaved` finds values of ``column``."""
    return f"{column}_key"


def layout_interleaved(df: DataFrame, columns: list[str], files: int, within: Sequence[str] = (), bits: int = 8) -> DataFrame:
    """Order rows so that an exact lookup by any one of ``columns`` reads a small share of the files.

    Each column gets a hash of its text, and rows are ordered by the interleaved leading bits of these hashes.  Every
    file then holds a narrow range of each hash, which Parquet's statistics tell without reading the data.  A value
    with very many rows is spread over files by the other columns, and rows alike in all of them by their position.

    Columns ``within`` get a hash too but no part in the order: their values occur with one value of another column
    (a session with its user), so they lie in few files anyway, which Bloom filters find.
    """
    hashed = df.withColumns({lookup_key(c): F.xxhash64(F.col(c).cast("string")) for c in [*columns, *within]})
    order = F.lit(0).cast("long")
    for level in range(bits):
        for c in columns:
            bit = F.shiftrightunsigned(F.col(lookup_key(c)), 63 - level).bitwiseAND(F.lit(1))
            order = F.shiftleft(order, 1).bitwiseOR(bit)
    placed = hashed.withColumns({"_order": order, "_row": F.monotonically_increasing_id()})
    return placed.repartitionByRange(files, "_order", "_row").sortWithinPartitions("_order").drop("_order", "_row")


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> None:
    """UTF-8 CSV with a header and every field quoted, text kept exactly.

    ``single_file`` makes one file in the folder ``path``, which is what a downstream single-file consumer needs.
    In a mounted folder many tasks write it together.  Other file systems take a file from one writer only, so
    there one task writes all rows.
    """
    spark = df.sparkSession
    parts = new_run_dir(spark, "csv-parts") if single_file else None
    folder = local_folder(spark, path) if single_file else None
    if not folder or not (local_parts := local_folder(spark, parts)):
        _write_csv(df.repartition(1) if single_file else df, path, header=True)
        return
    _write_csv(df, parts, header=False)
    os.makedirs(folder)
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns) + "\n"
    join_files(spark, sorted(glob(f"{local_parts}/part-*")), f"{folder}/part-00000.csv", header.encode())
    remove_made(spark, parts)


def _write_csv(df: DataFrame, path: str, header: bool) -> None:
    (
        df.write.mode("errorifexists")
        .option("header", header)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_quoted(spark, path: str, columns: list[str], line_breaks: bool = True) -> DataFrame:
    """Read back a file written by :func:`write_csv_quoted`, all columns as text.

    Every field is quoted, so an empty field is empty text; the NULL marker is
    set to a character that never occurs so that it is not read as NULL.
    Without ``line_breaks`` (LF) inside fields, many tasks share a large file; with them, one task reads it.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.option("multiLine", True) if line_breaks else spark.read.option("lineSep", "\n")
    return (
        reader.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "\u0000")
        .csv(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Load a frame into an external SQL table, truncating rather than dropping it.

    Connection properties are passed through and never logged.
    """
    (
        df.write.mode(mode)
        .option("truncate", True)
        .jdbc(url, table, properties=properties or {})
    )


def write_bucketed(
    df: DataFrame, table: str, bucket_by: list[str], sort_by: list[str], buckets: int, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Save a keyed table bucketed and sorted on its key, registered in the catalog.

    Reading it back as a table lets Spark join or aggregate on the bucket key
    without a shuffle, and a filter on the key reads one bucket.
    """
    (
        df.write.mode(mode)
        .option("path", path)
        .bucketBy(buckets, *bucket_by)
        .sortBy(*sort_by)
        .format("parquet")
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
