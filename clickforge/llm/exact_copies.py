"""Exact deduplication by salted content groups, in DataFrame operations only.

Rows are grouped by their full text three times over, each time on fewer rows:

1. inside each task, before anything is shuffled;
2. across the tasks that share a salt, so the copies of one hot text meet in
   many places rather than one;
3. across the salts, where at most ``SALTS`` rows per text are left.

The digest leads the grouping key so that rows spread and compare quickly, but
the text itself is part of the key in every stage: two texts that shared a
digest would stay apart. Rows find their group again by digest alone, which
is checked to name one text; a digest that names two stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents

SALTS = 32


def content_groups(
    docs: DataFrame, text: str, best: Column, digest=lambda c: F.unhex(F.sha2(c, 256))
) -> DataFrame:
    """One row per distinct text: ``digest, content, best, members``.

    ``best`` is the largest value of the given expression among the copies
    (nulls lose); a null text counts as an empty one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    salted = (
        docs.select(content.alias("content"), best.alias("best"))
        .groupBy(
            digest(F.col("content")).alias("digest"),
            F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"),
            "content",
        )
        .agg(F.max("best").alias("best"), F.count("*").alias("members"))
    )
    return salted.groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("members").alias("members")
    )


def copy_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text",
    digest=lambda c: F.unhex(F.sha2(c, 256)),
) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns ``id_col, keep_id, group_size, kept, digest``. The largest id of a
    group stays; rows without an id lose to any other. Rows that repeat both
    id and text are the same document read twice and carry the same verdict;
    ``without_copies`` returns such a document once. An empty table gives an
    empty result.
    """
    groups = (
        content_groups(docs, text, F.col(id_col), digest)
        .groupBy("digest")
        .agg(F.max("best").alias("keep_id"), F.sum("members").alias("group_size"),
             F.count("*").alias("texts"), F.max(F.octet_length("content")).alias("n_bytes"))
        .select("digest", "n_bytes", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("one digest names two different texts"))).alias("group_size"))
    )
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col), digest(content).alias("digest"), F.octet_length(content).alias("n_bytes"))
    # the second key makes both sides shuffle for the join, so a hot text's rows can be split
    return rows.join(groups, ["digest", "n_bytes"]).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text with the columns of ``docs``.

    The row with the largest id stays; rows that tie on the id are ordered by
    their remaining columns. A null text and an empty one are equal.
    """
    rest = [F.col(c) for c in docs.columns if c not in (id_col, text)]
    row = F.struct(F.col(id_col), F.col(text).isNotNull().alias("has text"), *rest)
    best = content_groups(docs, text, row)
    columns = [
        F.when(F.col("best")["has text"], F.col("content")).alias(c) if c == text
        else F.col("best")[c].alias(c)
        for c in docs.columns
    ]
    return best.select(*columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its SHA-256."""
    return copy_verdicts(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
