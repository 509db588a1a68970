"""A Merkle manifest of a dataset: one root that stands for every row, and a proof per row.

Rows are the leaves of one tree per group. Each run of ``FAN_OUT`` neighbours
is hashed to a node of the next level until one node, the group's root, is left.
The groups' roots are the leaves of one more tree. Changing, dropping or adding
a row changes the root, and the siblings on a row's way up prove that it belongs.

Each tree is written as an append log in postorder, so a node is written
when the last node below it is complete and nothing is ever rewritten. A builder takes
an aligned block of ``FAN_OUT ** LEVELS`` leaves and writes the part of the log
below the block's top node; the top nodes are the leaves of the next tier. Where a
node stands in its part follows from the sizes of the subtrees before it, so
siblings are read from the log by position.

No block holds more than 4,096 leaves, however large its group is. Leaves are
numbered by range partitions and the counts of the partitions before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.llm.corpus import stored

FAN_OUT = 16
BITS = 4  # FAN_OUT is 2 ** BITS
LEVELS = 3
STEPS = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text; a null is a dash.

    Lengths keep neighbouring values apart, so ``ab, c`` and ``a, bc`` differ.
    """
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


# ------------------------------------------------------------- one log part

def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def position(leaves: int, levels: int, level: int, index: int) -> int:
    """Where node ``index`` of ``level`` stands in the postorder log of a tree.

    Up to its own level, every node over the leaves so far is complete; above it,
    only those that end before its first leaf are.
    """
    first, end = index << BITS * level, min((index + 1) << BITS * level, leaves)
    inside = sum(-(-end >> BITS * k) for k in range(level + 1))
    return inside + sum(first >> BITS * k for k in range(level + 1, levels + 1)) - 1


def completed(leaves: list[str], levels: int) -> list[str]:
    """The tree's nodes in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, digest in enumerate(leaves, 1):
        log.append(digest)
        waiting[0].append(digest)
        for level in range(levels):
            if len(waiting[level]) < FAN_OUT and number < len(leaves):
                break
            digest = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            log.append(digest)
            waiting[level + 1].append(digest)
    return log


def siblings(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each node of each level below the top: its siblings to the left and to the right, joined."""
    out = []
    for level in range(levels):
        width = -(-leaves // FAN_OUT**level)
        row = [log[position(leaves, levels, level, i)] for i in range(width)]
        out.append([("".join(row[i - i % FAN_OUT:i]), "".join(row[i + 1:i - i % FAN_OUT + FAN_OUT]))
                    for i in range(width)])
    return out


# ------------------------------------------------------------------- tiers

def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's number in its tree (``index``, by ``rank``) and the tree's number of ``leaves``."""
    placed = stored(
        leaves.repartitionByRange("tree", "rank", "digest").sortWithinPartitions("tree", "rank", "digest")
        .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves"
    ).withColumn("part", F.shiftright("row", 33))
    so_far = Window.partitionBy("tree").orderBy("part")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(so_far) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return placed.join(parts, ["tree", "part"]).select(
        "tree", "leaves", (F.col("row") + F.col("shift")).alias("index"), "digest", "item")


def _written(leaves: DataFrame, tier: int, levels: int) -> DataFrame:
    """The log parts of one tier: ``tree, leaves, block, rows, log``."""
    size = FAN_OUT**levels
    blocks = leaves.groupBy("tree", "leaves", F.floor(F.col("index") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("index", "digest", "item"))).alias("rows"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for of_tree, rows in zip(batch.column("leaves").to_pylist(), batch.column("rows")):
                digests = rows.values.field("digest").to_pylist()
                logs.append(completed(digests, min(levels, max(height(of_tree) - levels * tier, 0))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.list_(pa.string()))],
                                             names=[*batch.schema.names, "log"])

    schema = T.StructType([*blocks.schema.fields, T.StructField("log", T.ArrayType(T.StringType()))])
    return stored(blocks.mapInArrow(build, schema), "manifest-log")


def append_log(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Write one tree per value of ``tree`` and return its tiers, lowest first.

    ``leaves`` has ``tree`` (never null), ``rank`` (the order in the tree; ties go by
    digest), ``digest`` and ``item``, a struct that is kept beside the leaf.
    The last tier has one part per tree, which ends with the tree's root.
    """
    rows = _numbered(leaves)
    tiers = [_written(rows, 0, levels)]
    most = tiers[0].agg(F.max("leaves")).first()[0] or 0
    while levels * len(tiers) < height(most):
        rows = tiers[-1].select("tree", "leaves", F.col("block").alias("index"),
                                F.element_at("log", -1).alias("digest"), F.struct("tree", "block").alias("item"))
        tiers.append(_written(rows, len(tiers), levels))
    return tiers


def _ways_up(parts: DataFrame, tier: int, levels: int, top: bool) -> DataFrame:
    """``item, path, roots`` of each leaf of the parts; ``path`` and ``roots`` of the parts are continued."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            for k in range(batch.num_rows):
                rows, log = column["rows"][k].values, column["log"][k].as_py()
                above = [(s["left"], s["right"]) for s in column["path"][k].as_py()]
                roots = column["roots"][k].as_py()
                n = len(rows)
                own = min(levels, max(height(column["leaves"][k].as_py()) - levels * tier, 0))
                around = siblings(log, n, own)
                steps = [s for i in range(n)
                         for s in (*(around[level][i >> BITS * level] for level in range(own)), *above)]
                ends = pa.array(range(0, len(steps) + 1, own + len(above)) if steps else [0] * (n + 1), pa.int32())
                pairs = pa.StructArray.from_arrays(
                    [pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.string())],
                    names=["left", "right"])
                yield pa.RecordBatch.from_arrays(
                    [rows.field("item"), pa.ListArray.from_arrays(ends, pairs),
                     pa.array([[log[-1], *roots] if top else roots] * n, pa.list_(pa.string()))],
                    names=["item", "path", "roots"])

    item = parts.schema["rows"].dataType.elementType["item"]
    return parts.mapInArrow(extract, T.StructType([
        item, T.StructField("path", STEPS), T.StructField("roots", T.ArrayType(T.StringType()))]))


def with_proofs(rows: DataFrame, group: str, order: str, digest: str, levels: int = LEVELS) -> DataFrame:
    """Add the proof of each row: ``path``, ``subroot`` and ``root``.

    ``rows`` has a digest per row (see ``row_digest``). Rows of equal ``group`` form a tree, by
    ``order`` and, where that ties, by digest; null is a group of its own and comes first. ``path``
    holds, from the row up to the root, the digests to the left and to the right in each run.
    Repeated rows are leaves of their own. An input column named like a result is replaced.
    An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("path", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"),
                                F.struct(*kept).alias("item")), "manifest-rows")
    of_group = append_log(leaves, levels)
    of_all = append_log(of_group[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("rank"), F.element_at("log", -1).alias("digest"),
        F.struct("tree", "block").alias("item")), levels)
    above = None
    for tiers in (of_all, of_group):
        for tier in reversed(range(len(tiers))):
            parts = tiers[tier]
            if above is None:
                parts = parts.withColumn("path", F.array().cast(STEPS)).withColumn(
                    "roots", F.array().cast("array<string>"))
            else:
                parts = parts.join(above.select("item.*", "path", "roots"), ["tree", "block"])
            above = _ways_up(parts, tier, levels, tier == len(tiers) - 1)
    return above.select("item.*", "path", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof give; equal to the dataset's root only for the row that was hashed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_text(path: Column) -> Column:
    """All digests of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
