"""Readers for the stored clickstream tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers
return the plain scan so Catalyst can prune columns and push filters into
it; callers select what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["user_id", "session_no", "nav_id"]
RUN_KEYS = ["run_id", "user_id", "session_no", "nav_id"]


def path_of(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a plain scan."""
    return spark.read.parquet(path_of(data_dir, name))


def distinct_events(nav: DataFrame, columns: list[str] | None = None, where=None) -> DataFrame:
    """One row per stored event key.

    Rows of nav_events that share ``(run_id, user_id, session_no, nav_id)``
    are re-sent copies, so one row per key is one row per distinct row.
    Only ``columns`` are carried through the shuffle. A ``where`` condition
    on row values is applied before the deduplication (copies agree on
    every value), so it reaches the Parquet scan and shrinks the shuffle.
    """
    cols = RUN_KEYS + [c for c in (columns or []) if c not in RUN_KEYS]
    if where is not None:
        nav = nav.where(where)
    return nav.select(*cols).dropDuplicates(RUN_KEYS)


def distinct_by(df: DataFrame, key: str, columns: list[str] | None = None,
                spread: bool = False, where=None) -> DataFrame:
    """One row per ``key`` (outbox_id, receipt_id): stored copies count once.

    With ``spread`` the rows are hash-partitioned by ``key`` into the
    configured number of shuffle partitions first; the deduplication reuses
    that layout, and adaptive execution keeps every partition, so heavy
    per-row work that follows (parsing bodies) runs on all cores even when
    the table is small in bytes. A ``where`` condition is applied before
    the deduplication, as in ``distinct_events``.
    """
    cols = [key] + [c for c in (columns or df.columns) if c != key]
    if where is not None:
        df = df.where(where)
    out = df.select(*cols)
    if spread:
        out = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    return out.dropDuplicates([key])


def runs_with_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """delivery_runs with its preset's settings, one row per run."""
    runs = read(spark, data_dir, "delivery_runs")
    presets = read(spark, data_dir, "run_presets").select(
        "preset", "n_users", "min_sessions", "max_sessions", "min_steps", "max_steps",
        "n_pages", F.col("id_width").alias("preset_id_width"), "pause_ms",
        F.col("lanes").alias("preset_lanes"),
    )
    return runs.join(presets, "preset", "left")
