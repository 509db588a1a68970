"""Near-duplicate detection with MinHash, banding, verification and connected components.

Documents are compared as sets of five-word shingles; two are linked when the
Jaccard similarity of the full sets is at least ``Similarity.percent``.

1. Each text gets ``bands * rows`` minima of universal hashes and a 128-bit
   digest of its shingle set. Texts with equal sets form one class and go on
   as one document, however many copies there are.
2. Classes that agree on a whole band meet in a bucket. Each is paired with
   the bucket's smallest member rather than with every other.
3. Signatures, then the full shingle sets, confirm the pairs, and the
   confirmed links are joined into components.
4. Only where members of one bucket are still in different components are all
   of its members compared: small buckets pair by pair, large ones in blocks
   whose links come from one matrix product. So every candidate link is either confirmed, refuted or already implied.

With 50 bands of 5 rows, a pair at a similarity of 0.75 misses every bucket
with a probability of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.components import components
from clickforge.llm.corpus import documents, stored
from clickforge.llm.fingerprints import mixed, run_hashes, word_hashes

ROWS_AT_ONCE = 512
COLUMNS_AT_ONCE = 512


@dataclass(frozen=True)
class Similarity:
    """What counts as similar and how candidates are found.

    ``signature_slack`` is how far below the limit the similarity estimated
    from one byte of each minimum may be before a pair is given up; at 250
    minima it is over seven standard deviations.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    rows: int = 5
    signature_slack: float = 0.2
    pairwise: int = 32
    block: int = 1024


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle fingerprints of each text.

    A text with fewer words than a shingle is one shingle of all its words; a
    text without words has an empty set. A-Z are lower-cased.
    """
    words, offsets = word_hashes(texts, lower=True)
    runs = run_hashes(words, length)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= length:
            yield np.unique(runs[start : end - length + 1])
        else:
            yield run_hashes(words[start:end], end - start, salt=end - start + 1) if end > start else words[:0]


def signatures(docs: DataFrame, id_col: str, text: str, how: Similarity) -> DataFrame:
    """``id, n_shingles, set_a, set_b, bands, signature``, one row per row of ``docs``."""
    n = how.bands * how.rows
    draw = np.random.default_rng(20)
    factor = (draw.integers(0, 1 << 32, n, np.uint32) | np.uint32(1))[:, None]
    shift = draw.integers(0, 1 << 32, n, np.uint32)[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                minima = np.full((n, batch.num_rows), 0xFFFFFFFF, np.uint32)
                sizes, a, b = np.zeros((3, batch.num_rows), np.int64)
                for i, shingles in enumerate(shingle_sets(batch.column(1), how.shingle_words)):
                    sizes[i] = len(shingles)
                    a[i] = shingles.sum(dtype=np.uint64).astype(np.int64)
                    b[i] = mixed(shingles, 3).sum(dtype=np.uint64).astype(np.int64)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k in range(0, len(short), COLUMNS_AT_ONCE):
                        part = (factor * short[k : k + COLUMNS_AT_ONCE] + shift).min(axis=1)
                        np.minimum(minima[:, i], part, out=minima[:, i])
                keys = np.zeros((batch.num_rows, how.bands), np.uint64)
                for r in range(how.rows):
                    keys = mixed(keys ^ minima[r :: how.rows].T.astype(np.uint64), r)
                byte = np.ascontiguousarray((minima.T >> np.uint32(7)).astype(np.uint8))
                bands = pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), how.bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), pa.array(a), pa.array(b),
                     bands.cast(pa.list_(pa.int64())),
                     pa.array([row.tobytes() for row in byte], pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _likely(pairs: DataFrame, signed: DataFrame, how: Similarity) -> DataFrame:
    """The pairs ``u, v`` whose signatures do not rule the similarity out."""
    least = how.percent / 100 - how.signature_slack

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.stack([np.frombuffer(x, np.uint8) for x in batch.column(k).to_pylist()]) for k in (2, 3))
            yield batch.select(["u", "v"]).filter(pa.array((a == b).mean(axis=1) >= least))

    left = signed.select(F.col("id").alias("u"), F.col("signature").alias("s"))
    right = signed.select(F.col("id").alias("v"), F.col("signature").alias("t"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "s", "t").mapInArrow(
        agree, "u long, v long")


def _confirmed(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs ``u, v`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                keep = []
                for a, b in zip(*(shingle_sets(batch.column(k), how.shingle_words) for k in (2, 3))):
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * shared >= how.percent * (len(a) + len(b) - shared))
                yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("u"), F.col("text").alias("s"))
    right = texts.select(F.col("id").alias("v"), F.col("text").alias("t"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "s", "t").mapInArrow(
        compare, "u long, v long")


def _linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over links within the list."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], (np.cumsum(uses > 1) - 1)[column[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int((uses > 1).sum()), 4096):
        part = (column >= k) & (column < k + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - k] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _links_in_blocks(members: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Links inside large buckets (``band, key, n, id``), compared block by block.

    A bucket is dealt into blocks of about ``how.block`` members; each pair of
    blocks is compared at once, as a product of its shingle table, and returns
    a link per member at most.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.withColumn("blocks", F.ceil(F.col("n") / how.block)).select(
        "id", "band", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select("id", "band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        ids, words = ids[order], table.column("text").combine_chunks().take(pa.array(order))
        first = _linked_sets(list(shingle_sets(words, how.shingle_words)), how.percent)
        other = first != np.arange(len(ids))
        return pa.table({"u": ids[other], "v": ids[first[other]]})

    return dealt.join(texts, "id").groupBy("band", "key", "i", "j").applyInArrow(compare, "u long, v long")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     how: Similarity = Similarity()) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links; the document
    that has it is kept. Texts that are null or without words are linked with
    nothing. Rows without an id are linked with nothing and kept; their
    component is null. Repeated rows share a component and a verdict. An empty
    table gives an empty result.
    """
    signed = stored(signatures(docs, id_col, text, how), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*sets).agg(
        F.min("id").alias("first")), "classes")
    firsts = stored(signed.join(classes.select(F.col("first").alias("id"), *sets), ["id", *sets]).dropDuplicates(["id"])
                    .select("id", "signature", "bands"), "firsts")
    banded = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("id").alias("v"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared.drop("n"), ["band", "key"]), "buckets")

    pairs = members.where("id <> v").select(F.col("id").alias("u"), "v").distinct()
    likely = stored(_likely(pairs, firsts, how), "likely")
    wanted = members.select("id").distinct()
    texts = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
                   .join(wanted, "id").dropDuplicates(["id"]), "texts")
    links = stored(_confirmed(likely, texts, how), "links")
    groups = components(links)

    labelled = members.select("id", "band", "key").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "band", "key", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("band", "key").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n")).where("a <> b")
    apart = stored(labelled.join(split.drop("a", "b"), ["band", "key"]), "apart")
    small, large = apart.where(F.col("n") <= how.pairwise), apart.where(F.col("n") > how.pairwise)
    across = small.alias("x").join(small.alias("y"), ["band", "key"]).where(
        "x.component < y.component").select(F.col("x.id").alias("u"), F.col("y.id").alias("v")).distinct()
    more = stored(_confirmed(_likely(across, firsts, how), texts, how).union(
        _links_in_blocks(large, texts, how)), "links")
    groups = components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more))

    named = classes.join(groups, classes["first"] == groups["node"], "left").select(
        *sets, F.coalesce("component", "first").alias("component_id"))
    return signed.select("id", *sets).join(named, sets, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                        how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near copies."""
    groups = near_copy_groups(docs, id_col, text, how)
    dropped = groups.where(~F.col("kept")).select(F.col(id_col).alias("dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped"], "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copy_groups(documents(spark, data_dir))
