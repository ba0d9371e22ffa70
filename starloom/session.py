"""Session settings and the shared work folder.

Jobs never invent machine-local folders: anything they persist between stages
(cut lineage, versioned tables, stream checkpoints) lives under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test) does :func:`work_root` pick a fresh folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock for epoch conversions, AQE for
#: runtime coalescing and skew splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starloom", extra_conf: dict | None = None
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Pin the session settings the jobs' semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh folder; any other session fails,
    since its executors would not see the driver's folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="starloom-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


#: Folders that this process wrote; only these may be removed.
_made: set[str] = set()
#: Folder of each staged frame.
_staged: dict = {}


def note_made(path: str) -> str:
    """Record that this process writes the new folder ``path``."""
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``path`` is, or lies in, a folder that this process wrote."""
    return any(path == m or path.startswith(f"{m}/") for m in _made)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote, on whatever file system it lies."""
    if not made_here(path):
        raise ValueError(f"{path} was not written by this process")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return note_made(os.path.join(work_root(spark), "starloom-runs", f"{name}-{uuid.uuid4().hex[:12]}"))


def input_path(source_dir: str, table: str) -> str:
    """Location of one input table inside a source folder."""
    return os.path.join(source_dir, f"{table}.parquet")


def read_input(spark: SparkSession, source_dir: str, table: str):
    """Read one input table of a source folder."""
    return spark.read.parquet(input_path(source_dir, table))


def cut_lineage(df):
    """Materialise ``df`` once in the shared checkpoint folder and read it from there.

    Jobs that act on the same staged input several times (validate, merge,
    look up) use this so the input is parsed once, and a lost executor
    re-reads the checkpoint instead of recomputing the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df, name: str):
    """Write ``df`` once as Parquet in the session's shared work folder and read it from there.

    Later steps then start from committed files: a lost executor recomputes nothing before them,
    and hashes or ids assigned while writing cannot change between two reads.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[staged] = path
    return staged


def release(*frames) -> None:
    """Delete the files of staged frames that no later step reads, so that a long job needs little disk."""
    for df in frames:
        if path := _staged.pop(df, None):
            remove_made(df.sparkSession, path)


def staged_frames() -> set:
    """The frames staged by this process and not yet released."""
    return set(_staged)


def recommended_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions are chosen so a partition holds about
    ``target_partition_bytes`` of input (at least two waves of tasks); AQE then
    coalesces small partitions and splits skewed ones at run time.  Scan
    splits stay at 256 MB so a task's input fits comfortably in executor
    memory.  For 100 TB on 1,000 executors of 8 cores this gives 409,600
    shuffle partitions (about 410,000) of 256 MB each.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024**2),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
