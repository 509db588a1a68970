"""Spark session settings and the shared work folder.

Jobs that must store a table (receipts, deduplicated events, merged state)
write it under the cluster's shared checkpoint folder, which Spark names in
``spark.checkpoint.dir``. The folder is read from the running session; a
session built here only sets one when none is configured, which is the case
for local runs and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "clickforge",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time (epoch-second columns and ``*_at`` timestamps are UTC),
    adaptive execution with skew-join splitting, Arrow for pandas exchange
    and the UI off. On a cluster pass ``master=None`` and let spark-submit
    decide; ``shuffle_partitions`` should then be sized so a post-shuffle
    partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # a body with a repeated field name is still a JSON object
        "spark.sql.variant.allowDuplicateKeys": "true",
        # generated tables are wide; cap rows per output file so one task's
        # output becomes several files of a readable size
        "spark.sql.files.maxRecordsPerFile": "2000000",
        # streaming deduplication state can hold every key seen; RocksDB keeps
        # it on local disk instead of the executor heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    When none is configured, a local-mode session (one machine) gets a fresh
    folder of its own; any other session must be given a shared folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="clickforge-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one stored table of one job run.

    It lies under the shared checkpoint folder so every executor can reach
    it, and is unique per call so a rerun never reads a half-written folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder for stored tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "clickforge", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df, name: str, compression: str | None = None):
    """Write ``df`` to a new folder of the shared work folder and return the stored copy.

    Later steps read the copy instead of computing it again, and it survives
    the loss of any executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the stored copy.

    Used by iterative jobs so each round's plan stays short; the stored copy
    survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        base = checkpoint_dir(spark)
        if not base:
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set")
        spark.sparkContext.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def lasting_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a stored table that later runs of a job over ``data_dir`` find again."""
    base = os.path.dirname(work_path(spark, name))
    return os.path.join(base, "lasting", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16], name)


def ship_package(spark: SparkSession) -> str:
    """Zip this package on the driver and add it to every executor's path.

    The delivery sender runs in Python workers on the executors, which must
    import ``clickforge``; call this once per session unless the package is
    installed on the workers. Returns the path of the zip that was added.
    """
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="clickforge-pkg-"), "clickforge.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("clickforge", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(out)
    return out
