"""Order-dependent work on groups of any size: numbering, running sums and as-of joins.

A window over a whole group puts the group into one task. Here each group is cut
into pieces of bounded size, every piece is worked on by itself, and what the
earlier pieces add is one small row per piece.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.session import stored


def in_order(rows: DataFrame, group: Sequence[str], order: Sequence[str],
             sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``position``, each row's number from 1 in its group, and running sums.

    Each name of ``sums`` becomes the sum of its expression over the group's rows
    up to this one. Rows are placed by ranges of ``group`` and ``order``, so a large group
    spreads over many tasks; ``order`` should leave no ties between different rows. The placed rows are
    stored once under the checkpoint folder, which fixes the ranges.
    """
    sums = dict(sums or {})
    keys = [*group, *order]
    placed = stored(
        rows.withColumns(sums).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id()), "in-order"
    ).withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(earlier), F.lit(0))

    parts = placed.groupBy("_part", *group).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"), *[F.sum(name).alias(name) for name in sums])
    parts = parts.select(
        F.col("_part").alias("_of"), *[F.col(g).alias(f"_of_{g}") for g in group],
        (before("_n") - F.col("_first") + 1).alias("_shift"), *[before(name).alias(f"_before_{name}") for name in sums])
    if sums:
        here = Window.partitionBy("_part", *group).orderBy("_row")
        placed = placed.withColumns({name: F.sum(name).over(here) for name in sums})
    same = F.col("_part") == F.col("_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return placed.join(parts, same).select(
        *[c for c in rows.columns if c not in sums], (F.col("_row") + F.col("_shift")).alias("position"),
        *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in sums])


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, value: str,
               block: int = 86_400) -> DataFrame:
    """Add to each row the version of its ``key`` that was in force at its time.

    ``at`` (of ``rows``) and ``since`` (of ``versions``) are whole numbers of one unit. The
    version in force is the latest with ``since`` at or before ``at``; its ``value`` is added, null
    if there is none. Of versions with equal ``since`` the greatest value counts. All rows are kept.

    Only the distinct (key, time) pairs are looked up, in blocks of time. A block holds at most
    ``block`` times however many rows share them, and begins with the version that the
    last block left in force. A key with many rows is spread by the join that brings them their values.
    """
    starts = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(
        key, F.col(since).alias("_t")).agg(F.max(value).alias("_v"))
    times = rows.select(key, F.col(at).alias("_t")).where(F.col(key).isNotNull() & F.col("_t").isNotNull()).distinct()
    marks = starts.withColumn("_asked", F.lit(False)).unionByName(
        times.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    ).withColumn("_block", F.floor(F.col("_t") / F.lit(block)))
    so_far = Window.partitionBy(key, "_block").orderBy("_t")  # includes versions of the same time
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_v").isNotNull(), F.struct("_t", "_v")))
    carried = marks.groupBy(key, "_block").agg(last.alias("_last")).select(
        key, "_block", F.last("_last", ignorenulls=True).over(earlier)["_v"].alias("_carried"))
    found = marks.withColumn("_v", F.last("_v", ignorenulls=True).over(so_far)).where("_asked").join(
        carried, [key, "_block"]).select(
        F.col(key).alias("_key"), "_t", F.coalesce("_v", "_carried").alias(value))
    return rows.join(found, (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_t")), "left").drop("_key", "_t")
