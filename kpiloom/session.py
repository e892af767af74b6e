"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.kpiloom.output.dir"
SIZE_CONF = "spark.sql.sources.fileCompressionFactor"

#: Memory that rows of page and entry keys take, as a multiple of their Parquet files.
KEYS_IN_MEMORY = 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kpiloom") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins can turn into broadcasts at run
    time when a side proves small, skewed partitions are split and small
    shuffle partitions are merged.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from ``spark.checkpoint.dir`` or Hadoop's default store.

    Without a setting, a cluster gets a folder under the user's home in the
    default file system and a local session one under the system's temporary
    folder. A cluster whose default file system is the local disk has no
    shared place, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if fs.getScheme() != "file":
            conf = join_path(fs.getHomeDirectory().toString(), ".kpiloom")
        elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
            conf = tempfile.mkdtemp(prefix="kpiloom-ckpt-")
        else:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that it survives lost executors and is computed once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def sized_for_memory(spark: SparkSession) -> Iterator[None]:
    """Within it, joins judge stored tables by the memory that their rows take rather than by their files.

    Keys compress so well that by its files a table of millions of them looks small
    enough to be collected by the driver and sent to every executor.
    """
    before = spark.conf.get(SIZE_CONF)
    spark.conf.set(SIZE_CONF, str(max(float(before), KEYS_IN_MEMORY)))
    try:
        yield
    finally:
        spark.conf.set(SIZE_CONF, before)


def spread(df: DataFrame) -> DataFrame:
    """``df`` in at least as many partitions as there are cores.

    Small written tables are read in a few parts only, which leaves most cores idle where each row is costly.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.kpiloom.output.dir`` if set, else under the checkpoint folder."""
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf
    root = checkpoint_root(spark)
    return join_path(root, "kpiloom-output")


def fresh_dir(parent: str, prefix: str) -> str:
    """A new, unique sub-path of ``parent`` (not created; writers create it)."""
    return join_path(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_dir(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new sub-path of ``parent`` for intermediate tables, which is deleted at the end."""
    folder = fresh_dir(parent, "scratch")
    try:
        yield folder
    finally:
        p, fs = _store(spark, folder)
        fs.delete(p, True)


def join_path(parent: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = parent.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When ``path`` was last written, in milliseconds, or None when it does not exist."""
    p, fs = _store(spark, path)
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder."""
    p, fs = _store(spark, path)
    return bool(fs.exists(p)) and not fs.getFileStatus(p).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``, sorted; empty when it does not exist."""
    p, fs = _store(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store and all folders, as file listings name it."""
    p, fs = _store(spark, path)
    return fs.makeQualified(p).toString()


def _store(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())
