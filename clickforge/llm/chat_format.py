"""Chat transcripts without their earlier snapshots, rendered as training text.

Chat logs often store a conversation again after every turn, so most records
are a prefix of a longer one. Each turn gets a rolling hash of everything up to
it. A conversation whose last hash is also the hash of an earlier turn of
another one is a snapshot of that one and is left out by an anti-join. What
remains is rendered turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import stored
from clickforge.sources.tables import path_of

ROWS_AT_ONCE = 512


def _prefix_hashes(turns: list[dict]) -> list[bytes]:
    out, so_far = [], b""
    for turn in turns:
        role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
        so_far = hashlib.sha256(so_far + len(role).to_bytes(8, "big") + role + text).digest()[:16]
        out.append(so_far)
    return out


def _hashed(conversations: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                hashes = [_prefix_hashes(turns) for turns in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([h[-1] for h in hashes], pa.binary()),
                     pa.array([h[:-1] for h in hashes], pa.list_(pa.binary()))],
                    names=["conv_id", "turns", "last", "earlier"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in conversations.schema)
    return conversations.mapInArrow(add, f"{kinds}, last binary, earlier array<binary>")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, copies`` of the conversations that no other one continues.

    ``turns`` has ``conv_id, turn, role, text``. Repeated rows count once; turns
    with equal numbers are ordered by role and text, turns without a number come
    last. Rows without a conversation id belong to no conversation and are left
    out. Of equal conversations the smallest id stays and ``copies`` counts them.
    A null role or text compares like an empty one. An empty table gives an
    empty result.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_set(turn)).alias("turns"))
    hashed = stored(_hashed(whole), "conversations")
    once = hashed.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = hashed.select(F.explode("earlier").alias("last")).distinct()
    return once.join(longer, "last", "left_anti").join(
        hashed.select("conv_id", "turns"), "conv_id").select("conv_id", "turns", "copies")


def rendered(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``conv_id, n_turns, copies, chat``: one text per conversation.

    A marker inside a message is broken by a space after its first character,
    so a message can never open or close a turn. A missing role is ``unknown``.
    """
    def clean(value):
        for marker in (start, end):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return value

    each = F.transform("turns", lambda t: F.concat(
        F.lit(start), clean(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"),
        clean(F.coalesce(t["text"], F.lit(""))), F.lit(end + "\n")))
    return conversations.select("conv_id", F.size("turns").alias("n_turns"), "copies",
                                F.array_join(each, "").alias("chat"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one rendered text."""
    return rendered(maximal_conversations(spark.read.parquet(path_of(data_dir, "conversations"))))
