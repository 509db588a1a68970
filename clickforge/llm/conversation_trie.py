"""The prefix trie of all conversations: which openings they share, and what storing each once would save.

A node is a sequence of turns that at least one conversation starts with. The trie
is built from vertical bitmaps, one shard of conversations at a time:

1. Conversations are ordered by id and cut into shards. Within a shard, every
   (position, turn) has the bitset of the conversations with that turn there. Going down
   from the root, a node's bitset and the postings of the next position give its children;
   the number of bits gives its members.
2. Nodes of different shards are the same if their hashed turns are. The node belongs to its
   smallest member.
3. So each conversation owns one stretch of its own path. A shard adds what hangs off a
   stretch to the node where it does, and one pass up each stretch sums up whole subtrees.

Only hashes and sizes of turns are shuffled after the first step. A shard has
at most ``CONVERSATIONS`` conversations and, unless a single one is longer, ``TURNS`` turns.
An opening that most conversations share is one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.corpus import stored

CONVERSATIONS = 4096
TURNS = 65536
PARTIAL = ("shard long, node int, parent int, prefix binary, depth int, least long, members long, "
           "ended long, n_bytes long, ends string")
STRETCH = ("conv_id long, depth int, shard long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved long, ends string")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def _record(kinds: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in kinds.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, types[kind]) for values, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of one shard, parents before children; ``conversations`` are sorted by id."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, (_, turns) in enumerate(conversations):
        ending[len(turns)] = ending.get(len(turns), 0) | 1 << i
        for at, (turn, _) in enumerate(turns):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    shard = conversations[0][0]
    todo = [((1 << len(conversations)) - 1, 0, -1, b"", 0)]
    node = -1
    while todo:
        members, depth, parent, prefix, n_bytes = todo.pop()
        node += 1
        ended = members & ending.get(depth, 0)
        ids, left = [], ended
        while left:
            ids.append(str(conversations[(left & -left).bit_length() - 1][0]))
            left &= left - 1
        yield (shard, node, parent, prefix, depth, conversations[(members & -members).bit_length() - 1][0],
               members.bit_count(), len(ids), n_bytes, ",".join(ids) or None)
        left = members & ~ended
        while left:
            turn, size = conversations[(left & -left).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            todo.append((child, depth + 1, node, hashlib.sha256(prefix + turn).digest(), size))
            left &= ~child


def _sharded(per_shard: int, turns_per_shard: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n_turns, last = [], 0, None
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                if conv_id == last:
                    continue
                last = conv_id
                turns = turns.values
                if shard and (len(shard) == per_shard or n_turns + len(turns) > turns_per_shard):
                    yield _record(PARTIAL, list(shard_nodes(shard)))
                    shard, n_turns = [], 0
                shard.append((conv_id, list(zip(turns.field("turn").to_pylist(), turns.field("n_bytes").to_pylist()))))
                n_turns += len(turns)
        if shard:
            yield _record(PARTIAL, list(shard_nodes(shard)))

    return cut


def _stretches(shard: pa.Table) -> pa.Table:
    """One row per node of a shard: its owner, and what the shard's conversations add to it."""
    nodes = shard.sort_by("node").to_pydict()
    owner, parent, least = nodes["conv_id"], nodes["parent"], nodes["least"]
    n = len(owner)
    children, leaves, saved = [0] * n, [0] * n, [0] * n  # of the node and of what hangs off its owner's stretch
    leaves_below, saved_below = [0] * n, [0] * n
    for v in reversed(range(n)):
        up, owned = parent[v], owner[v] == least[v]
        if owned:
            leaf, save = int(nodes["n_convs"][v] == nodes["n_ended"][v]), (nodes["n_convs"][v] - 1) * nodes["n_bytes"][v]
            leaves[v] += leaf
            saved[v] += save
            leaves_below[v] += leaf
            saved_below[v] += save
        if up >= 0:
            children[up] += owned
            leaves_below[up] += leaves_below[v]
            saved_below[up] += saved_below[v]
            if owner[up] != owner[v]:
                leaves[up] += leaves_below[v]
                saved[up] += saved_below[v]
    rows = []
    for v in range(n):
        owned = owner[v] == least[v]
        if owned or children[v] or leaves[v] or saved[v] or nodes["ends"][v]:
            above = owner[parent[v]] if owned and parent[v] >= 0 else None
            rows.append((owner[v], nodes["depth"][v], nodes["shard"][v], above,
                         nodes["n_convs"][v] if owned else None, children[v], leaves[v], saved[v], nodes["ends"][v]))
    return pa.Table.from_batches([_record(STRETCH, rows)])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from rows sorted by owner, depth (deepest first) and shard; sums run up each stretch."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    out, owner, leaves, saved = [], None, 0, 0
    for (conv_id, depth), parts in groupby(rows(), key=lambda row: row[:2]):
        if conv_id != owner:
            owner, leaves, saved = conv_id, 0, 0
        above = n_convs = None
        children, ends, first = 0, hashlib.sha256(), True
        for _, _, _, parent, members, more, under, save, ids in parts:
            if members is not None:
                above, n_convs = parent, members
            children, leaves, saved = children + more, leaves + under, saved + save
            if ids:
                ends.update(ids.encode() if first else b"," + ids.encode())
                first = False
        out.append((conv_id, depth, above, n_convs, children, leaves, saved, ends.hexdigest()))
        if len(out) == 10_000:
            yield _record(NODES, out)
            out = []
    yield _record(NODES, out)


def turn_digest(turn: Column) -> Column:
    """What makes two turns equal: role and text, a null one like an empty one."""
    role, text = (F.coalesce(turn[part], F.lit("")) for part in ("role", "text"))
    return F.struct(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)).alias("turn"),
                    F.octet_length(text).cast("long").alias("n_bytes"))


def prefix_trie(conversations: DataFrame, per_shard: int = CONVERSATIONS, turns_per_shard: int = TURNS) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id, turns``; a turn has ``role`` and ``text``).

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number of turns.
    ``parent_conv_id`` is the parent's name (null for the root), ``n_convs`` counts members,
    ``n_children`` the nodes right below, ``n_leaves`` the childless nodes of its subtree, itself
    included. ``saved_tokens`` is the sum over the subtree of a node's last text in bytes times its members but
    one. ``ends_sha256`` is the SHA-256 of the ids, ascending and joined by commas, of the
    members that end here.

    A conversation without turns, or with null for them, ends at the root. Rows without an id are
    left out; of rows that repeat an id, the one with the smallest turns counts. Other
    columns are ignored. An empty table has no nodes.
    """
    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn_digest)
    hashed = stored(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), turns.alias("turns")), "trie-turns")
    partial = stored(hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turns")
                     .mapInArrow(_sharded(per_shard, turns_per_shard), PARTIAL), "trie-shards")
    whole = partial.groupBy("prefix").agg(
        F.min("least").alias("conv_id"), F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ended"))
    stretches = partial.join(whole, "prefix").drop("prefix", "members", "ended").groupBy("shard").applyInArrow(
        _stretches, STRETCH)
    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"), "shard").mapInArrow(
        _summed, NODES)
