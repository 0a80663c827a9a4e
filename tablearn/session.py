"""Spark session and shared-folder helpers.

Jobs read everything they need from the session they are given.  Fitted
tables, reports and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tablearn") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  A local session without one gets a fresh folder; a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="tablearn-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables written by jobs."""
    root = checkpoint_root(spark)
    return "/".join([root, "tablearn"] + [p.strip("/") for p in parts])


def source_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the shared folder that is specific to one input folder, so
    results of different inputs in one session never mix."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return work_path(spark, "by_source", tag, *parts)


_NOTED: list[list[str]] = []


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    path = work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    for noted in _NOTED:
        noted.append(path)
    return path


@contextmanager
def noted_paths() -> Iterator[list[str]]:
    """All paths that ``fresh_path`` makes in this block, for ``remove_tables``."""
    noted: list[str] = []
    _NOTED.append(noted)
    try:
        yield noted
    finally:
        _NOTED[:] = [other for other in _NOTED if other is not noted]


def remove_tables(spark: SparkSession, noted: list[str]) -> None:
    """Delete what was written to noted paths, once nothing reads it any more."""
    for path in noted:
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    noted.clear()


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITES = {"lock": threading.Lock(), "open": 0, "before": None}


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of a query in this block when the query ends.

    Otherwise they stay until the driver collects garbage, which long jobs of many
    writes can't count on.  Threads may enter side by side; the last one out puts the
    setting back."""
    with _WRITES["lock"]:
        if not _WRITES["open"]:
            _WRITES["before"] = spark.conf.get(SHUFFLE_CLEANUP, None)
            spark.conf.set(SHUFFLE_CLEANUP, "true")
        _WRITES["open"] += 1
    try:
        yield
    finally:
        with _WRITES["lock"]:
            _WRITES["open"] -= 1
            if not _WRITES["open"]:
                before = _WRITES["before"]
                spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The result has no lineage, so a lost executor re-reads files instead of
    recomputing earlier iterations.  Reading the written files (rather than
    keeping a checkpointed plan) also resets the optimizer's size estimate to
    the real file size; estimates carried across many iterative joins would
    otherwise multiply without bound and make planning itself slow."""
    spark = df.sparkSession
    path = fresh_path(spark, "cut")
    with shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
