"""Stored tables that jobs merge into, one hash bucket at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import path_exists


def bucket_count(spark: SparkSession, target: str, rows: DataFrame, per_bucket: int,
                 wanted: int | None = None) -> int:
    """The number of buckets of the table under ``target``, stored beside it.

    A new table gets one bucket per ``per_bucket`` of the given rows, or the
    ``wanted`` number. An existing table keeps its own: rows placed by
    another number would be stored twice, so a different ``wanted`` is refused.
    """
    path = os.path.join(target, "_layout")
    if path_exists(spark, path):
        buckets = spark.read.parquet(path).first()["buckets"]
        if wanted not in (None, buckets):
            raise ValueError(f"{target} has {buckets} buckets, not {wanted}")
        return buckets
    buckets = wanted or -(-rows.count() // per_bucket) or 1
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(path)
    return buckets


def overwrite_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` holds; the number of files follows the data's size."""
    rows.hint("rebalance", F.col("bucket")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
