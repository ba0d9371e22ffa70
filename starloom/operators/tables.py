"""Parquet tables with atomic replace, append and slice replacement.

Plain Parquet folders cannot be overwritten while they are read, and an
overwrite that fails half way loses the old data.  A :class:`TableStore`
therefore never rewrites files in place.  Each write lands in a new segment
folder; only after Spark has committed it is the segment published by adding
one small entry to the table's log (itself a Spark-written JSON file in its
own new folder).  A table's contents are the segments published since its
last ``replace``.  A crash before publication leaves the previous contents in
force, and a rerun simply writes and publishes a new segment.

Slice replacement (``replace_slices``) records which slice values a segment
supersedes, so a daily or monthly rerun replaces exactly its own slices.  A slice
may be named by several columns, joined with a comma (``year,month``).

Superseded files stay until :meth:`TableStore.remove_superseded` deletes them.  It
only deletes what the same process wrote, and lists the rest for their owner.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.folders import local_folder, write_folders
from starloom.session import made_here, new_run_dir, note_made, remove_made

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("slice_column", T.StringType()),
        T.StructField("slices", T.StringType()),
        T.StructField("partition_by", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LOAD_MODES = ("append", "replace", "replace_slices")


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _in_slices(df: DataFrame, column: str, values: set[str]) -> Column:
    """Whether a row belongs to one of the listed slices of ``column``, which may name several columns."""
    if "," in column:
        return F.concat_ws(",", *[F.col(c).cast("string") for c in column.split(",")]).isin(sorted(values))
    # Slice values are logged as text ("4"); the column may print them otherwise ("4.0").
    return F.col(column).isin([F.lit(v).try_cast(df.schema[column].dataType) for v in sorted(values)])


def writer_tasks(spark: SparkSession) -> int:
    """Tasks for a write of very many small files: enough to keep every core busy."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def commit_in_tasks(writer: DataFrameWriter) -> DataFrameWriter:
    """Let each task move its own files into place, instead of the driver moving all of them one by one.

    A failed write may then leave some files behind.  Nobody reads them, as a segment is published only after its write.
    """
    return writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")


@dataclass
class Segment:
    seq: str
    path: str
    mode: str
    slice_column: str | None
    slices: list | None
    partition_by: list | None = None
    note: str | None = None


class TableStore:
    """A folder of tables, each a log of immutable Parquet segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Log entries seen or written through this instance (one writer per store).
        self._known: dict[str, list[Segment]] = {}

    # -- reading ---------------------------------------------------------
    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _log(self, name: str) -> list[Segment]:
        if name not in self._known:
            found = self._read_log(name)
            if not found:
                return []  # not cached: another job may create the table later
            self._known[name] = found
        return list(self._known[name])

    def _read_log(self, name: str) -> list[Segment]:
        try:
            rows = (
                self.spark.read.schema(_LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(self._log_path(name))
                .collect()
            )
        except Exception as err:  # a table that was never written has no log folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        out = []
        for r in sorted(rows, key=lambda r: r["seq"]):
            slices = json.loads(r["slices"]) if r["slices"] else None
            parts = json.loads(r["partition_by"]) if r["partition_by"] else None
            out.append(Segment(r["seq"], r["segment"], r["mode"], r["slice_column"], slices, parts, r["note"]))
        return out

    def exists(self, name: str) -> bool:
        return bool(self._log(name))

    def live_segments(self, name: str) -> list[tuple[Segment, dict[str, set]]]:
        """Published segments in force, each with the slice values it has lost.

        Contents start at the last ``replace``; a later ``replace_slices``
        takes its slice values away from every older segment.
        """
        log = self._log(name)
        start = 0
        for i, seg in enumerate(log):
            if seg.mode == "replace":
                start = i
        live: list[tuple[Segment, dict[str, set]]] = []
        for seg in log[start:]:
            if seg.mode == "replace_slices":
                replaced = {str(v) for v in seg.slices or []}
                for _, dropped in live:
                    dropped.setdefault(seg.slice_column, set()).update(replaced)
            live.append((seg, {}))
        return live

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's current contents (empty with ``schema`` if never written)."""
        live = self.live_segments(name)
        if not live:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no published data")
            return self.spark.createDataFrame([], schema)
        frames = []
        plain = [seg.path for seg, dropped in live if not dropped and seg.mode == "append" and not self._partitioned(seg)]
        if len(plain) > 1:
            # many appended segments read as one scan, so the plan does not grow with each append
            frames.append(self.spark.read.parquet(*plain))
            plain_set = set(plain)
        else:
            plain_set = set()
        for seg, dropped in live:
            if seg.path in plain_set:
                continue
            try:
                df = self.spark.read.option("basePath", seg.path).parquet(seg.path)
            except AnalysisException as err:
                if (dropped or seg.mode == "replace_slices") and err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    continue  # all its slices were replaced and removed, or replaced by nothing
                raise
            for column, values in dropped.items():
                df = df.where(~F.coalesce(_in_slices(df, column, values), F.lit(False)))
            frames.append(df)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out

    def _partitioned(self, seg: Segment) -> bool:
        return bool(seg.partition_by)

    def path_of(self, name: str) -> str:
        """Folder of the newest segment (for reading one partition of it)."""
        live = self.live_segments(name)
        if not live:
            raise FileNotFoundError(name)
        return live[-1][0].path

    # -- writing ---------------------------------------------------------
    def _publish(self, name: str, seg: Segment, partition_by: list[str] | None) -> None:
        entry = {
            "seq": seg.seq,
            "segment": seg.path,
            "mode": seg.mode,
            "slice_column": seg.slice_column,
            "slices": json.dumps([str(v) for v in seg.slices]) if seg.slices is not None else None,
            "partition_by": json.dumps(partition_by or []),
            "note": seg.note,
        }
        known = self._log(name)
        (
            self.spark.createDataFrame([entry], _LOG_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self._log_path(name)}/{seg.seq}")
        )
        self._known[name] = known + [seg]

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        partition_by: list[str] | None = None,
        slice_column: str | None = None,
        slices: list | None = None,
        prepare=None,
        note: Callable[[], str] | None = None,
        small_folders: bool = False,
    ) -> str:
        """Write ``df`` as a new segment and publish it under ``mode``.

        ``prepare`` may lay rows out before writing (``DataFrameWriter`` in,
        ``DataFrameWriter`` out), e.g. to sort within files.  ``note`` gives a text that is published
        together with the rows; it is called once they are written.  ``small_folders`` announces very many
        partitions of a few rows, each dealt to one task.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
        seq = _stamp()
        path = note_made(f"{self.root}/{name}/seg-{seq}")
        if small_folders and (folder := local_folder(self.spark, path)):
            write_folders(df, folder, partition_by)
        else:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            if small_folders:
                writer = commit_in_tasks(writer)
            if prepare is not None:
                writer = prepare(writer)
            writer.parquet(path)
        if mode == "replace_slices" and slices is None:
            slices = [r[0] for r in df.select(slice_column).distinct().collect()]
        text = note() if note else None
        self._publish(name, Segment(seq, path, mode, slice_column, slices, partition_by, text), partition_by)
        return path

    def replace(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, prepare=None, small_folders: bool = False
    ) -> str:
        """Empty the table and load ``df``, atomically for readers."""
        return self.write(name, df, "replace", partition_by, prepare=prepare, small_folders=small_folders)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Add ``df`` to the table; a rerun adds it again."""
        return self.write(name, df, "append", partition_by)

    def replace_slices(
        self, name: str, df: DataFrame, slice_column: str, slices: list, partition_by: list[str] | None = None
    ) -> str:
        """Replace the rows of the listed slice values with ``df``; others stay."""
        return self.write(name, df, "replace_slices", partition_by or slice_column.split(","), slice_column, list(slices))

    def notes(self, name: str) -> list[str]:
        """Notes published with the table's writes, oldest first."""
        return [seg.note for seg in self._log(name) if seg.note is not None]

    def slice_folders(self, name: str) -> dict[str, str]:
        """Folder in force of each slice, for a table that only ``replace_slices`` writes."""
        return {str(v): f"{seg.path}/{seg.slice_column}={v}" for seg in self._log(name) for v in seg.slices or []}

    def recreate(self, name: str, ddl: str) -> None:
        """Drop the table's contents and start it again, empty, with the declared columns."""
        self.replace(name, self.spark.createDataFrame([], ddl))

    def superseded(self, name: str) -> list[str]:
        """Folders of the table whose rows are no longer part of it: whole segments and partitions of them."""
        live = {seg.path: dropped for seg, dropped in self.live_segments(name)}
        gone = [seg.path for seg in self._log(name) if seg.path not in live]
        for path, dropped in live.items():
            for column, values in dropped.items():
                names = column.split(",")
                gone += ["/".join([path, *map("=".join, zip(names, v.split(","), strict=True))]) for v in sorted(values)]
        return gone

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the superseded folders that this process wrote; returns those that it did not write."""
        for path in (gone := self.superseded(name)):
            if made_here(path):
                remove_made(self.spark, path)
        return [path for path in gone if not made_here(path)]

    def compact(self, name: str, partition_by: list[str] | None = None) -> str:
        """Rewrite the table's live contents as one segment.

        Appends and slice replacements accumulate segments; compacting keeps
        reads to one scan.  Readers see the old or the new segments, never a
        mix, since the rewrite is published like any replace.
        """
        return self.replace(name, self.read(name), partition_by)

    def tables(self) -> list[str]:
        """Names of the tables with published data, from their log entries."""
        try:
            entries = (
                self.spark.read.schema(_LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/*/_log")
                .select("segment")
                .collect()
            )
        except Exception as err:  # an empty store has no log folders
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        names = {r["segment"].rsplit("/seg-", 1)[0].rsplit("/", 1)[-1] for r in entries}
        return sorted(n for n in names if self.exists(n))


def table_store(spark: SparkSession, root: str | None = None, name: str = "tables") -> TableStore:
    """A store at ``root``, or a new one under the session's work folder."""
    if root is None:
        root = new_run_dir(spark, name)
    return TableStore(spark, root)
