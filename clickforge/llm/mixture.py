"""Mixing sources to target weights by highest-quotient apportionment.

The budget is cut into blocks of equally many words. Sainte-Laguë's rule (the
next block goes to the highest quotient ``weight / (2 * blocks + 1)``) deals
the blocks to the sources, then each source's blocks to its shards. A shard is
a hash bucket of a source's documents, so a source that holds most of the
corpus is read by many tasks. Inside a shard the documents are laid end to end
in a seeded order; the quota takes the whole shard as often as it fits and
then a run of blocks from a seeded start. The same seed always gives the same
mix, however the rows are partitioned.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickforge.llm.corpus import documents, stored, word_list


@dataclass(frozen=True)
class Mix:
    """Settings of a mix.

    ``weights`` repeat over the sources in code-point order, nulls last. No
    source is read more than ``max_repeats`` times. Sources are listed on the
    driver, so their number is checked against ``max_sources``. A shard holds
    about ``shard_words`` words, more once a source fills ``max_shards``.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    max_repeats: int = 3
    block_words: int = 16
    shard_words: int = 100_000
    max_shards: int = 4096
    max_sources: int = 100_000
    seed: int = 17


def targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Share ``sum(sizes)`` by weight; what exceeds a source's limit is shared again."""
    limits = [size * max_repeats for size in sizes]
    out = [0.0] * len(sizes)
    free, left = [i for i, size in enumerate(sizes) if size], float(sum(sizes))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        over = [i for i in free if weights[i] * per_weight > limits[i]]
        for i in over or free:
            out[i] = float(limits[i]) if over else weights[i] * per_weight
            left -= out[i]
        free = [i for i in free if i not in set(over)] if over else []
    return out


def highest_quotients(weights: list[float], blocks: int, limits: list[int]) -> list[int]:
    """Deal ``blocks`` to the highest quotients ``weight / (2 * dealt + 1)``.

    Ties go to the earlier entry; no entry gets more than its limit. The
    blocks whose quotients are certain to win are dealt at once, so the work
    depends on the number of entries and not of blocks.
    """
    total, sure = sum(weights), blocks - len(weights) / 2
    dealt = [0] * len(weights)
    if total > 0 and sure > 0:
        dealt = [min(limit, int(w * sure / total + 0.5)) for w, limit in zip(weights, limits)]
    heap = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, dealt)) if w > 0]
    heapq.heapify(heap)
    left = blocks - sum(dealt)
    while left > 0 and heap:
        _, i = heapq.heappop(heap)
        if dealt[i] < limits[i]:
            dealt[i] += 1
            left -= 1
            heapq.heappush(heap, (-weights[i] / (2 * dealt[i] + 1), i))
    return dealt


def _source_plan(totals: DataFrame, mix: Mix) -> DataFrame:
    """``mix_source, source_size, target, blocks, shards``, one row per source."""
    rows = totals.limit(mix.max_sources + 1).collect()
    if len(rows) > mix.max_sources:
        raise ValueError(f"more than {mix.max_sources} sources; group them before mixing")
    rows.sort(key=lambda r: (r["mix_source"] is None, r["mix_source"] or ""))
    sizes = [r["size"] for r in rows]
    goals = targets(sizes, [mix.weights[i % len(mix.weights)] for i in range(len(rows))], mix.max_repeats)
    blocks = highest_quotients(goals, round(sum(sizes) / mix.block_words),
                               [size * mix.max_repeats // mix.block_words for size in sizes])
    plan = [
        (r["mix_source"], size, goal, n, min(mix.max_shards, max(1, math.ceil(size / mix.shard_words))))
        for r, size, goal, n in zip(rows, sizes, goals, blocks)
    ]
    return totals.sparkSession.createDataFrame(
        plan, "mix_source string, source_size long, target double, blocks long, shards int")


def apportion(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source: str = "source", mix: Mix = Mix()
) -> DataFrame:
    """How many words the mix takes from each row of ``docs``.

    Returns ``row`` (a struct of the columns of ``docs``), ``size``,
    ``source_size``, ``target`` and ``taken``. A row without a source belongs
    to the source null; an empty document gives nothing; repeated rows are
    separate documents. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("mix_source"),
                       size.cast("long").alias("size"))
    plan = F.broadcast(_source_plan(rows.groupBy("mix_source").agg(F.sum("size").alias("size")), mix))
    key = F.col("row")[id_col]
    dealt = rows.alias("r").join(
        plan.alias("p"), F.col("r.mix_source").eqNullSafe(F.col("p.mix_source"))
    ).select("r.*", "source_size", "target", "blocks", "shards").withColumn(
        "shard", F.pmod(F.xxhash64(key, F.lit(mix.seed)), F.col("shards")).cast("int"))

    def quotas(source_shards: pd.DataFrame) -> pd.DataFrame:
        s = source_shards.sort_values("shard")
        words = [int(x) for x in s["shard_size"]]
        n = highest_quotients([float(x) for x in words], int(s["blocks"].iloc[0]),
                              [x * mix.max_repeats // mix.block_words for x in words])
        return s.drop(columns="blocks").assign(quota=[x * mix.block_words for x in n])

    shards = dealt.groupBy("mix_source", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    quota = shards.groupBy("mix_source").applyInPandas(
        quotas, "mix_source string, shard int, shard_size long, quota long")
    order = Window.partitionBy("mix_source", "shard").orderBy(
        F.xxhash64(F.lit(mix.seed + 1), key), key, "size")
    laid = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = laid.alias("l").join(
        quota.alias("q"),
        F.col("l.mix_source").eqNullSafe(F.col("q.mix_source")) & (F.col("l.shard") == F.col("q.shard")),
    ).select("l.*", "shard_size", "quota")

    length, end = F.greatest(F.col("shard_size"), F.lit(1)), F.col("end")
    rest = F.col("quota") % length
    first = F.pmod(F.xxhash64("mix_source", "shard", F.lit(mix.seed + 2)),
                   F.ceil(length / mix.block_words)) * mix.block_words
    begin = end - F.col("size")
    run = F.greatest(F.lit(0), F.least(end, first + rest) - F.greatest(begin, first))
    wrapped = F.greatest(F.lit(0), F.least(end, first + rest - length) - begin)
    whole = F.floor(F.col("quota") / length) * F.col("size")
    return placed.select("row", "size", "source_size", "target", (whole + run + wrapped).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    source: str = "source", mix: Mix = Mix()) -> DataFrame:
    """The mix as whole documents: each is repeated ``taken / size`` times, rounded."""
    taken = apportion(docs, F.size(word_list(F.col(text))), id_col, source, mix)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document."""
    sizes = stored(documents(spark, data_dir).select(
        "doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("words")), "sizes")
    return apportion(sizes, F.col("words")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
