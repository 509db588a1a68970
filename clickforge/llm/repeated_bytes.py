"""Removing long repeated byte strings by sorting suffixes.

A byte is removed when a string of ``Spans.window`` bytes that covers it also
starts somewhere else. Sorting every suffix of the corpus would move each text
hundreds of times, so only suffixes that start at anchors are sorted: equal
windows hold the same anchor at the same place.

1. Windows that lie inside a repeat on every side are settled by the graph of
   anchors. What is left are the windows at the ends of repeats.
2. Around each anchor of such windows, the bytes before and after it go to the
   group of its node (the bytes at the anchor, by a 128-bit digest).
3. Within a group, the suffixes are put in order by deep-shallow sorting:
   multikey quicksort up to ``SHALLOW`` bytes, blind tries for groups that agree
   for longer. Neighbours that agree for a window's length, counting the bytes
   before the anchor too, are repeats.

A node in more than ``Spans.crowd`` places is not sent to one task. Its windows are
counted by a 128-bit digest of their bytes instead, in blocks of up to ``BLOCK``
neighbours where whole blocks repeat. This gives the same verdict and spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents, stored
from clickforge.llm.fingerprints import mixed, range_hashes, text_bytes
from clickforge.llm.repeated_spans import (
    SURE, Spans, cut_spans, lists, node_marks, open_windows, path_spans, repeated_texts, repeated_windows,
    small_batches, source_digests, struct_lists, verdicts, verified,
)

SHALLOW = 12
BLOCK = 16


class Bytes:
    """The UTF-8 bytes of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.units = mixed(np.arange(256, dtype=np.uint64), 7)[self.data]

    def digest(self, k: int, keep: np.ndarray | slice = slice(None)) -> str:
        """SHA-256 of the kept units of text ``k``."""
        return hashlib.sha256(self.data[self.offsets[k] : self.offsets[k + 1]][keep].tobytes()).hexdigest()

    def contents(self, k: int, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """The bytes ``start:end`` of text ``k`` for each of the ranges."""
        raw = self.data[self.offsets[k] : self.offsets[k + 1]].tobytes()
        return (raw[s:e] for s, e in zip(start.tolist(), end.tolist()))


BYTES = Spans(400, 32, Bytes)
_PLACE = pa.struct([("node", pa.binary()), ("at", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _blind_trie(strings: list[bytes], part: list[int], shared: int) -> list[tuple[int, int]]:
    """Order strings that agree for long; each is compared in full with one other only.

    An inner node is ``(depth, {byte at depth: child})``, a leaf lists equal strings.
    """
    root = [part[0]]
    for number in part[1:]:
        new = strings[number]
        leaf = root
        while isinstance(leaf, tuple):
            depth, children = leaf
            leaf = children.get(new[depth : depth + 1]) or next(iter(children.values()))
        old = strings[leaf[0]]
        split = common_prefix(new, old)
        if split == len(new) == len(old):
            leaf.append(number)
            continue
        parent, below = None, root
        while isinstance(below, tuple) and below[0] < split:
            parent, step = below[1], new[below[0] : below[0] + 1]
            below = parent[step]
        if isinstance(below, tuple) and below[0] == split:
            below[1][new[split : split + 1]] = [number]
            continue
        fork = (split, {old[split : split + 1]: below, new[split : split + 1]: [number]})
        if parent is None:
            root = fork
        else:
            parent[step] = fork
    out, todo = [], [(root, shared)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, tuple):
            depth, children = node
            first, *others = sorted(children)
            todo += [(children[byte], depth) for byte in reversed(others)]
            todo.append((children[first], shared))
        else:
            out.append((node[0], shared))
            out += [(number, len(strings[number])) for number in node[1:]]
    return out


def deep_shallow(strings: list[bytes], shallow: int = SHALLOW) -> list[tuple[int, int]]:
    """The strings' numbers in sorted order, each with the length it shares with the one before."""
    out, todo = [], [(list(range(len(strings))), 0, 0)]
    while todo:
        part, depth, shared = todo.pop()
        if len(part) < 2:
            out += [(number, shared) for number in part]
        elif depth == shallow:
            out += _blind_trie(strings, part, shared)
        else:
            pivot = strings[part[len(part) // 2]][depth : depth + 1]
            less, equal, more = [], [], []
            for number in part:
                byte = strings[number][depth : depth + 1]
                (equal if byte == pivot else less if byte < pivot else more).append(number)
            if more:
                todo.append((more, depth, depth))
            todo.append((equal, depth + 1, depth if less else shared))
            if less:
                todo.append((less, depth, shared))
    return out


def repeats_around(before: list[bytes], after: list[bytes], window: int) -> list[tuple[int, int]]:
    """How far repeats of ``window`` bytes reach to both sides of each place; ``(0, 0)`` without one.

    ``before`` is read backwards from the place and neither side holds the node itself. Places are joined in the order of
    how far they agree after it. Of the places joined so far, those next to
    each other when sorted by the bytes before agree the furthest on that side, so only
    they are compared.
    """
    reach = [(0, 0)] * len(after)
    order = deep_shallow(after)
    backwards = [number for number, _ in deep_shallow(before)]
    rank = [0] * len(before)
    for k, number in enumerate(backwards):
        rank[number] = k
    joined = [[k] for k in range(len(before))]
    longest = max(map(len, before))
    for k in sorted(range(1, len(order)), key=lambda k: -order[k][1]):
        right = order[k][1]
        if right + longest < window:
            break
        small, large = sorted((joined[rank[order[k - 1][0]]], joined[rank[order[k][0]]]), key=len)
        for one in small:
            at = bisect(large, one)
            for other in large[max(at - 1, 0) : at + 1]:
                pair = backwards[one], backwards[other]
                left = common_prefix(before[pair[0]], before[pair[1]])
                if left + right >= window:
                    for number in pair:
                        reach[number] = max(reach[number][0], left), max(reach[number][1], right)
            large.insert(at, one)
            joined[one] = large
    return reach


def _ends(texts: DataFrame, spans: Spans) -> DataFrame:
    """Per text its certain spans, the places to sort, and the windows of crowded nodes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = spans.unit(batch.column(1))
            sure_spans, starts, sizes, digests, places, ends = [], [], [], [], [], [0]
            for k in range(batch.num_rows):
                own = slice(read.offsets[k], read.offsets[k + 1])
                units, raw = read.units[own], read.data[own].tobytes()
                at = np.array(batch.column(2)[k].values, np.int64)
                node = range_hashes(units, at, at + spans.node)
                state = node_marks(node, batch.column(3)[k].values)
                sure, open_, least = open_windows(units, at, node, state, spans)
                start = np.flatnonzero(open_)
                # the first anchor of each open window that holds its smallest node
                anchor = np.searchsorted(at, start)
                wrong = np.arange(len(start))
                while len(wrong := wrong[node[anchor[wrong]] | np.uint64(1) != least[start[wrong]]]):
                    anchor[wrong] += 1
                crowded = state[3]
                sure_spans.append(path_spans(read, k, sure, spans))
                # equal windows stand at equal distances from their anchor, so equal texts form equal blocks
                single, near = start[crowded[anchor]], at[anchor[crowded[anchor]]]
                new = np.diff(single, prepend=-2) != 1
                new |= (np.diff(near, prepend=-1) != 0) | (np.diff((single - near) // BLOCK, prepend=1) != 0)
                starts.append(single[new].astype(np.int32))
                sizes.append(np.diff(np.flatnonzero(np.r_[new, True])))
                digests += source_digests(read.contents(k, single, single + spans.window))
                used, first = np.unique(anchor, return_index=True)
                last = np.r_[first[1:], len(anchor)] - 1
                few = ~crowded[used]
                near = at[used[few]]
                nodes = source_digests(read.contents(k, near, near + spans.node))
                for key, p, s, e in zip(nodes, near.tolist(), start[first][few].tolist(), start[last][few].tolist()):
                    places.append({"node": key, "at": p, "before": raw[s:p][::-1],
                                   "after": raw[p + spans.node : e + spans.window]})
                ends.append(len(places))
            blocks = np.cumsum([0, *map(len, starts)])
            windows = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.r_[0, np.concatenate(sizes)]), pa.int32()), pa.array(digests, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 struct_lists(sure_spans),
                 lists(np.concatenate(starts), blocks),
                 pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), windows),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, _PLACE))],
                names=["digest", "content", "sure", "start", "windows", "places"])

    return texts.select("digest", "content", "at", "marks").mapInArrow(
        split, f"digest binary, content string, sure {SURE}, start array<int>, windows array<array<binary>>,"
               " places array<struct<node: binary, at: int, before: binary, after: binary>>")


def _counted_repeats(blocks: DataFrame, spans: Spans) -> DataFrame:
    """``digest, ranges`` of repeated windows (start, end, start, end, ...), from blocks ``digest, start, windows`` of neighbours.

    The first and last window of a block cover its whole text. Blocks that repeat
    are settled as one; their windows are counted once for all. A block that repeats within
    one text is one row of that text, so a text that repeats itself adds little.
    """
    blocks = blocks.withColumn("block", F.unhex(F.md5(F.concat(
        F.element_at("windows", 1), F.element_at("windows", -1), F.encode(F.size("windows").cast("string"), "UTF-8")))
    )).groupBy("digest", "block").agg(
        F.collect_list("start").alias("starts"), F.first("windows").alias("windows"))
    groups = blocks.groupBy("block").agg(
        F.sum(F.size("starts")).alias("n"),
        F.first(F.struct("digest", F.col("starts")[0].alias("start"), "windows")).alias("one"))
    width = F.size("windows") - 1 + spans.window
    whole = blocks.join(groups.where("n > 1").select("block"), "block").select(
        "digest", F.flatten(F.transform("starts", lambda start: F.array(start, start + width))).alias("ranges"))
    each = groups.select("n", "one.digest", "one.start", F.posexplode("one.windows").alias("k", "window"))
    again = each.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    start = F.col("start") + F.col("k")
    single = each.where("n = 1").join(again, "window").select(
        "digest", F.array(start, start + spans.window).alias("ranges"))
    return whole.unionByName(single)


def _sorted_repeats(places: DataFrame, spans: Spans) -> DataFrame:
    """``digest, start, end`` of the repeats around each place, sorting the suffixes of one node at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in small_batches(batches):
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for _, group in groupby(read(batches), key=lambda row: row[0]):
            _, digest, at, before, after = zip(*group)
            reach = repeats_around(before, after, spans.window - spans.node)
            found = [(d, p - left, p + spans.node + right) for d, p, (left, right)
                     in zip(digest, at, reach) if left or right]
            if found:
                yield found

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for found in judge(batches):
            rows += found
            if len(rows) >= 10_000:
                yield _spans(rows)
                rows = []
        if rows:
            yield _spans(rows)

    grouped = places.select("node", "digest", "at", "before", "after").repartition("node").sortWithinPartitions("node")
    return grouped.mapInArrow(batched, "digest binary, start int, end int")


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    digest, start, end = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(digest, pa.binary()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
        names=["digest", "start", "end"])


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                           spans: Spans = BYTES) -> DataFrame:
    """``id_col, n_units, n_removed, n_spans, kept_sha256`` for every row of ``docs``; units are bytes.

    ``n_spans`` counts the removed runs. Null and empty texts have no bytes; texts
    shorter than a window lose nothing. Repeated rows are copies of each other, so
    from a window's length on they are removed as a whole. An empty table gives
    an empty result.
    """
    rows, once, texts = repeated_texts(docs, id_col, text, spans)
    ends = stored(_ends(texts, spans), "byte-ends")
    sorted_ = _sorted_repeats(ends.select("digest", F.explode("places")).select("digest", "col.*"), spans)
    blocks = ends.select("digest", F.explode(F.arrays_zip("start", "windows"))).select("digest", "col.*")
    counted = _counted_repeats(blocks, spans)
    certain, doubted = verified(ends, spans)
    inside = repeated_windows(doubted).select("digest", F.flatten(F.transform(
        "found", lambda at: F.array(at, at + spans.window))).alias("ranges"))
    more = sorted_.select("digest", F.array("start", "end").alias("ranges")).unionByName(
        counted).unionByName(inside).groupBy("digest").agg(
        F.flatten(F.collect_list("ranges")).alias("more"))
    cut = cut_spans(certain.select("digest", "content", "sure").join(more, "digest", "left").select(
        "digest", "content", F.concat("sure", F.coalesce("more", F.array().cast("array<int>"))).alias("sure"),
        F.array().cast("array<int>").alias("found")).where("size(sure) > 0"), spans)
    return verdicts(rows, once, cut, id_col, spans)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that repeat across the corpus."""
    return without_repeated_bytes(documents(spark, data_dir)).withColumnRenamed("n_units", "n_bytes")
