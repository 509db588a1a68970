"""Storing each event of a stream once, without keeping every key in memory.

A Bloom filter per day of events says which keys are surely new; they are stored at
once. Only the others, true copies and a few false alarms, are looked up in the stored
events of their days. So late events are kept however late they are, and what is
held per key is about two bytes of filter.

A filter is cut into bitmaps of 32,768 bits, so a batch reads and writes only rows of a few kB.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import folder_names, path_exists
from clickforge.sources.tables import RUN_KEYS

BITMAP_BITS = 32_768  # what Spark's bitmap functions use
BITS_PER_KEY = 16
BITS_SET = 4
#: Every so many batches, the filters are merged into one table.
MERGE_EVERY = 20
FILTERS = "_filters"


def with_filter_place(keys: DataFrame, keys_per_day: int) -> DataFrame:
    """Add the key's ``bitmap`` and the ``bits`` that stand for it."""
    bitmaps = max(keys_per_day * BITS_PER_KEY // BITMAP_BITS, 1)

    def draw(salt: int, below: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), *RUN_KEYS), F.lit(below))

    return keys.withColumns({"bitmap": draw(0, bitmaps),
                             "bits": F.array(*[draw(k, BITMAP_BITS) for k in range(1, BITS_SET + 1)])})


def filters_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """``day, bitmap, filter`` of all batches before this one."""
    folder = os.path.join(out, FILTERS)
    done = sorted(int(n) for n in folder_names(spark, folder) if int(n) < batch_id)
    merged = max((n for n in done if n % MERGE_EVERY == 0), default=0)
    parts = [os.path.join(folder, str(n)) for n in done if n >= merged]
    if not parts:
        return None
    return spark.read.schema("day long, bitmap long, filter binary").parquet(*parts).groupBy("day", "bitmap").agg(
        F.bitmap_or_agg("filter").alias("filter"))


def _is_set(bits: Column, bitmap: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bits / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (bits % 8).cast("int")) == 1


def store_new_events(out: str, keys_per_day: int) -> Callable:
    """For ``foreachBatch``: append the events of a batch that are not stored yet.

    Each batch has a folder of its own, written whole or not at all. If a batch is replayed, its
    keys may already be in the filters; they are then looked up and not found.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder, filters = os.path.join(out, f"batch={batch_id}"), os.path.join(out, FILTERS, str(batch_id))
        rows = batch.dropDuplicates(RUN_KEYS).withColumn("day", F.floor(F.col("start_time") / F.lit(86_400))).persist()
        keys = with_filter_place(rows.select(*RUN_KEYS, "day"), keys_per_day)
        before = filters_before(spark, out, batch_id)
        new = rows
        if before is not None:
            known = F.forall("bits", lambda bit: _is_set(bit, F.col("filter")))
            maybe = keys.join(before, ["day", "bitmap"]).where(known).select("day", *RUN_KEYS)
            days = [r.day for r in maybe.select("day").distinct().collect()]
            if days:
                stored = spark.read.parquet(out).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                seen = maybe.join(stored.select(*RUN_KEYS), RUN_KEYS, "left_semi").select(*RUN_KEYS)
                new = rows.join(seen, RUN_KEYS, "left_anti")
        if not path_exists(spark, os.path.join(filters, "_SUCCESS")):
            own = keys.select("day", "bitmap", F.explode("bits").alias("bit")).groupBy("day", "bitmap").agg(
                F.bitmap_construct_agg("bit").alias("filter"))
            if batch_id % MERGE_EVERY == 0 and before is not None:
                own = own.unionByName(before).groupBy("day", "bitmap").agg(F.bitmap_or_agg("filter").alias("filter"))
            own.write.mode("overwrite").parquet(filters)
        new.write.mode("overwrite").partitionBy("day").parquet(folder)
        rows.unpersist()

    return store
