"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "tabspark", master: str | None = None, cores: int | None = None) -> SparkSession:
    """Return a session configured for this library's jobs.

    On a cluster the master comes from ``spark-submit``; ``master`` is only for local runs.
    Adaptive execution re-plans shuffles at run time (coalescing small partitions, splitting
    skewed join partitions), which the jobs rely on instead of hand-tuned partition counts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    shuffle_partitions = str(cores * 2) if cores else None
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    return builder.getOrCreate()


# What a task should group at most; its memory follows from it.
TASK_ROWS = 500_000
TASK_BYTES = "8m"


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside it over ``rows`` rows read, group and sort a bounded share of them in each task.

    With the session's own settings, a task's share grows with the table, and so does the memory it takes for
    rows that are nearly all different. These settings come back afterwards.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))
    wanted = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system visible to every executor. When the
    setting is absent and Spark runs in local mode, a fresh local folder is created and
    registered; on a cluster an absent setting is an error, never a silent local path. The
    setting itself is returned, not Spark's sub-folder of one application, so that later
    applications find saved models.
    """
    sc = spark.sparkContext
    configured, current = sc.getConf().get("spark.checkpoint.dir", None), sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tabspark-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint root for a job's written tables.

    With ``unique`` each call gets a fresh sub-folder, so concurrent or repeated runs never
    overwrite tables that another lazily evaluated DataFrame still reads.
    """
    path = "/".join([checkpoint_root(spark), "tabspark", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def new_version(path: str) -> str:
    """A fresh version folder under ``path``; later versions sort after earlier ones.

    Saving a new version instead of overwriting leaves earlier states in place: readers
    take the latest complete version, so a save supersedes without deleting anything.
    """
    import time

    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, out_dir: str | None, *parts: str) -> str:
    """Where a job writes a table: a new version below ``out_dir``, so that it can run again, or the work folder."""
    return new_version(out_dir) if out_dir else work_dir(spark, *parts)


def latest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The latest version folder under ``path`` that contains ``marker`` (None if none)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("v")),
        reverse=True,
    )
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/{marker}")):
            return candidate
    return None
