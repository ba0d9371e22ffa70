"""Files that tasks write themselves in mounted folders: very many small ones, or one large file.

An example of the first is a table with a folder for each artist.

On a disk that is mounted as a local folder, Spark's writers start a process for every file and folder, to set
its permissions, unless Hadoop's native library is installed.  That takes far longer than writing a few rows.
Here the tasks create such files themselves.  Other file systems have no such cost and keep Spark's writers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder value of a missing or empty text, as in all of Spark's partitioned tables.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: The most that one task copies of a large file.
PIECE_BYTES = 64 * 1024**2
_SPECIAL = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain path, if it lies in a mounted folder; None for any other file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    scheme = target.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
    return target.toUri().getPath() if scheme == "file" else None


def folder_name(column: str, value: str | None) -> str:
    """``column=value`` with special characters as ``%XX``, which Spark turns back when it reads the table."""
    return f"{column}=" + (_SPECIAL.sub(lambda m: f"%{ord(m[0]):02X}", value) if value else NO_VALUE)


def put_file(path: str, write: Callable[[str], None]) -> None:
    """Create a file under a hidden name, then move it into place, so that a repeated task replaces it whole."""
    folder, name = os.path.split(path)
    hidden = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
    write(hidden)
    os.replace(hidden, path)


def _runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The parts of all batches with equal values in the first ``n_keys`` columns, without these columns."""
    for batch in batches:
        keys = list(zip(*[batch.column(i).to_pylist() for i in range(n_keys)], strict=True))
        rows, at = batch.select(batch.schema.names[n_keys:]), 0
        for key, same in groupby(keys):
            n = len(list(same))
            yield key, rows.slice(at, n)
            at += n


def write_folders(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Write ``df`` as Parquet under the mounted folder ``root``, one file in each folder and task.

    The layout is that of ``df.write.partitionBy(*partition_by)``.  All rows of a folder should be in one partition.
    """
    keys = [f"_folder_{c}" for c in partition_by]
    rest = [c for c in df.columns if c not in partition_by]
    laid_out = df.select(*[F.col(c).cast("string").alias(k) for c, k in zip(partition_by, keys, strict=True)], *rest)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, files = f"part-{TaskContext.get().partitionId():05d}.parquet", 0
        for key, parts in groupby(_runs(batches, len(keys)), key=lambda run: run[0]):
            folder = os.path.join(root, *map(folder_name, partition_by, key))
            os.makedirs(folder, exist_ok=True)

            def write_parts(path: str, parts=parts) -> None:
                _, first = next(parts)
                with pq.ParquetWriter(path, first.schema, store_schema=False) as writer:
                    writer.write_batch(first)
                    for _, part in parts:
                        writer.write_batch(part)

            put_file(f"{folder}/{name}", write_parts)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    os.makedirs(root)
    laid_out.sortWithinPartitions(*keys).mapInArrow(write, "files bigint").agg(F.sum("files")).collect()


def join_files(spark: SparkSession, parts: list[str], target: str, head: bytes = b"") -> None:
    """Join files of a mounted folder into the new file ``target``, after the bytes ``head``.

    Every task copies one piece of bounded size to its own place in the file, so no task handles all of it.
    """
    folder, name = os.path.split(target)
    hidden, pieces, end = f"{folder}/.{name}", [], len(head)
    for part in parts:
        size = os.path.getsize(part)
        pieces += [(part, start, end + start, min(PIECE_BYTES, size - start)) for start in range(0, size, PIECE_BYTES)]
        end += size

    def copy(piece: tuple[str, int, int, int]) -> None:
        part, start, place, size = piece
        with open(part, "rb") as source, open(hidden, "r+b") as out:
            source.seek(start)
            out.seek(place)
            while size:
                if not (data := source.read(min(size, 1024**2))):
                    raise EOFError(f"{part} became shorter while it was copied")
                out.write(data)
                size -= len(data)

    with open(hidden, "xb") as out:
        out.write(head)
        out.truncate(end)
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)
    os.replace(hidden, target)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Within this block, a task reads hundreds of small files; by default Spark gives it a few dozen at most."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(64 * 1024))
    try:
        yield
    finally:
        spark.conf.set(name, before)
