"""Removing long repeated word spans with a compacted de Bruijn graph.

A span is repeated when its words, ``Spans.window`` in a row, also start
somewhere else in the corpus. Hashing every window of the corpus would move
more data than the texts hold, so the graph is built on anchors: k-mers chosen
by content, of which every window holds at least one.

1. Equal texts are collapsed; a text with copies is repeated as a whole.
2. Anchors are nodes, the words from one to the next are edges. A
   window can only be repeated if its smallest node is.
3. Where all occurrences of a node continue with one edge, and all of the next
   node arrive by it, the path does not branch. Such paths are joined into one
   span: it occurs as a whole wherever its first node does.
4. Windows that are not inside one path, but whose smallest node is repeated, lie
   at the ends of repeats. Each is counted by a 128-bit digest of its words, read at
   its source coordinates.
5. The 64-bit fingerprints of the graph only propose spans. All occurrences of a
   path are verified by a digest of their words at their source coordinates; where
   they differ, the windows inside are counted like those at the ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents, stored
from clickforge.llm.fingerprints import (
    anchors, mixed, range_hashes, slide, text_bytes, word_hashes, word_spans,
)

ROWS_AT_ONCE = 512


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            yield whole.slice(at, ROWS_AT_ONCE)


class Words:
    """The words of a batch of texts; what is kept is joined by one space."""

    def __init__(self, texts: pa.Array):
        self.units, self.offsets = word_hashes(texts)
        data, where = text_bytes(texts)
        self.begin, self.end, _ = word_spans(data, where)
        self.raw = data.tobytes()

    def digest(self, k: int, keep: np.ndarray | slice = slice(None)) -> str:
        """SHA-256 of the kept units of text ``k``."""
        own = slice(self.offsets[k], self.offsets[k + 1])
        return hashlib.sha256(b" ".join([self.raw[s:e] for s, e in zip(
            self.begin[own][keep].tolist(), self.end[own][keep].tolist())])).hexdigest()

    def contents(self, k: int, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """The words ``start:end`` of text ``k``, joined by one space, for each of the ranges."""
        own = slice(self.offsets[k], self.offsets[k + 1])
        begin, stop = self.begin[own], self.end[own]
        joined = b" ".join([self.raw[s:e] for s, e in zip(begin.tolist(), stop.tolist())])
        at = np.append(0, np.cumsum(stop - begin + 1))
        return (joined[s : e - 1] for s, e in zip(at[start].tolist(), at[end].tolist()))


@dataclass(frozen=True)
class Spans:
    """``window``: units in a row that must be repeated; ``node``: units of a k-mer.

    A node with more than ``crowd`` occurrences is too common to be one group.
    """

    window: int = 35
    node: int = 8
    unit: type = Words
    crowd: int = 2000


def _graph(texts: DataFrame, spans: Spans) -> DataFrame:
    """Per row of ``texts`` (``digest, content``) its words, anchors, nodes and edges.

    ``before`` and ``after`` are the edges on both sides of each node; the
    first and last of a text get a value of their own, as nothing repeats there.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = spans.unit(batch.column(1))
            units, offsets = read.units, read.offsets
            whole = [read.digest(k) for k in range(batch.num_rows)]
            at = anchors(units, offsets, spans.node, spans.window)
            text = np.searchsorted(offsets, at, "right") - 1
            ends = np.searchsorted(at, offsets)
            node = range_hashes(units, at, at + spans.node)
            own = mixed(range_hashes(units, offsets[:-1], offsets[1:]), 5)[text]
            before, after = own.copy(), own
            if len(at) > 1:
                edge = range_hashes(units, at[:-1], at[1:] + spans.node)
                inside = np.flatnonzero(text[1:] == text[:-1])
                after[inside] = edge[inside]
                before[inside + 1] = edge[inside]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(whole),
                 lists((at - offsets[text]).astype(np.int32), ends),
                 *(lists(x.view(np.int64), ends) for x in (node, before, after))],
                names=["digest", "n_units", "whole_sha256", "at", "node", "before", "after"])

    return texts.mapInArrow(build, "digest binary, n_units long, whole_sha256 string, at array<int>,"
                                   " node array<long>, before array<long>, after array<long>")


def node_marks(node: np.ndarray, marks: pa.StructArray) -> np.ndarray:
    """For each anchor of a text: is its node repeated, enters by one edge, leaves by one edge, crowded.

    ``marks`` has one ``(node, enters, leaves, crowded)`` per repeated node of the text.
    """
    known = np.array(marks.field(0), np.int64).view(np.uint64)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, node, sorter=order), len(known) - 1)]
    flags = np.array([marks.field(k).to_pylist() for k in (1, 2, 3)], bool)[:, at]
    repeated = known[at] == node
    return np.concatenate([repeated[None], flags & repeated])


def open_windows(units: np.ndarray, at: np.ndarray, node: np.ndarray, state: np.ndarray,
                 spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Certain spans of one text, which windows are still open, and each window's smallest node.

    ``node`` and ``state`` hold the node of each anchor and its ``node_marks``.
    """
    # only a window whose smallest node is repeated can be repeated
    value = np.full((2, len(units) - spans.node + 1), -1, np.int64).view(np.uint64)
    value[0, at] = node | np.uint64(1)
    value[1, at[state[0]]] = value[0, at[state[0]]]
    least, repeated = (slide(v, spans.window - spans.node + 1, np.minimum) for v in value)
    open_ = least == repeated
    joined = state[0, :-1] & state[0, 1:] & state[2, :-1] & state[1, 1:]
    first = np.flatnonzero(state[0] & ~np.r_[False, joined])
    last = np.flatnonzero(state[0] & ~np.r_[joined, False])
    long = at[last] + spans.node - at[first] >= spans.window
    sure = np.stack([at[first][long], at[last][long] + spans.node], 1)
    for a, b in sure.tolist():
        open_[a : b - spans.window + 1] = False
    return sure, open_, least


def source_digests(contents: Iterator[bytes]) -> list[bytes]:
    """A 128-bit digest of each string."""
    return [hashlib.blake2b(content, digest_size=16).digest() for content in contents]


def halves(digests: list[bytes]) -> np.ndarray:
    """Two rows of numbers, the first and the last 64 bits of each digest."""
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def struct_lists(parts: list[pa.StructArray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.concat_arrays(parts))


def path_spans(read: Words, k: int, sure: np.ndarray, spans: Spans) -> pa.StructArray:
    """The certain spans of text ``k``, with their path's first node and the digest of what they hold."""
    units = read.units[read.offsets[k] : read.offsets[k + 1]]
    start, end = sure[:, 0], sure[:, 1]
    path = range_hashes(units, start, start + spans.node).view(np.int64)
    a, b = halves(source_digests(read.contents(k, start, end)))
    return pa.StructArray.from_arrays(
        [pa.array(start, pa.int32()), pa.array(end, pa.int32()), *map(pa.array, (path, a, b))],
        names=["start", "end", "path", "a", "b"])


SURE = "array<struct<start: int, end: int, path: long, a: long, b: long>>"
WINDOWS = "place array<int>, a array<long>, b array<long>"


def _window_lists(read: Words, places: list[np.ndarray], spans: Spans) -> list[pa.ListArray]:
    """The columns ``WINDOWS``: where the windows of each text start and the digests of their words."""
    ends = np.cumsum([0, *map(len, places)])
    digests = halves([digest for k, place in enumerate(places)
                      for digest in source_digests(read.contents(k, place, place + spans.window))])
    return [lists(x, ends) for x in (np.concatenate(places).astype(np.int32), *digests)]


def _ends(texts: DataFrame, spans: Spans) -> DataFrame:
    """Split each text's repeats into spans of one path and windows that must be counted.

    Reads ``digest, content, at, marks``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = spans.unit(batch.column(1))
            sure_spans, places = [], []
            for k in range(batch.num_rows):
                units = read.units[read.offsets[k] : read.offsets[k + 1]]
                at = np.array(batch.column(2)[k].values, np.int64)
                node = range_hashes(units, at, at + spans.node)
                sure, open_, _ = open_windows(units, at, node, node_marks(node, batch.column(3)[k].values), spans)
                sure_spans.append(path_spans(read, k, sure, spans))
                places.append(np.flatnonzero(open_))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 struct_lists(sure_spans),
                 *_window_lists(read, places, spans)],
                names=["digest", "content", "sure", "place", "a", "b"])

    return texts.select("digest", "content", "at", "marks").mapInArrow(
        split, f"digest binary, content string, sure {SURE}, {WINDOWS}")


def verified(ends: DataFrame, spans: Spans) -> tuple[DataFrame, DataFrame]:
    """``ends`` with only those ``sure`` spans that hold the same at every occurrence of their
    path, as flat ``start, end`` numbers, and ``digest, WINDOWS`` of the windows inside all others.

    Others only exist where fingerprints of different strings are equal.
    """
    each = ends.select("digest", F.explode("sure")).select("digest", "col.*")
    unlike = each.groupBy("path").agg(
        ((F.min("a") < F.max("a")) | (F.min("b") < F.max("b")) | (F.count("*") < 2)).alias("unlike")).where("unlike")
    doubts = stored(each.join(unlike, "path").groupBy("digest").agg(
        F.collect_set("path").alias("paths")), "doubts")

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places = [np.concatenate([np.arange(s["start"], s["end"] - spans.window + 1) for s in found])
                      for found in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *_window_lists(spans.unit(batch.column(1)), places, spans)],
                names=["digest", "place", "a", "b"])

    doubted = ends.join(doubts, "digest").select("digest", "content", F.filter(
        "sure", lambda s: F.array_contains("paths", s["path"])).alias("sure"))
    kept = F.filter("sure", lambda s: ~F.coalesce(F.array_contains("paths", s["path"]), F.lit(False)))
    certain = ends.join(doubts, "digest", "left").withColumn(
        "sure", F.flatten(F.transform(kept, lambda s: F.array(s["start"], s["end"])))).drop("paths")
    return certain, doubted.mapInArrow(inside, f"digest binary, {WINDOWS}")


def repeated_windows(windows: DataFrame) -> DataFrame:
    """``digest, found``: where windows start that occur again, from ``digest, WINDOWS``."""
    each = windows.select("digest", F.explode(F.arrays_zip("place", "a", "b"))).select("digest", "col.*")
    again = each.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return each.join(again, ["a", "b"]).groupBy("digest").agg(F.collect_list("place").alias("found"))


def cut_spans(texts: DataFrame, spans: Spans) -> DataFrame:
    """``digest, n_removed, n_spans, kept_sha256`` from certain spans and repeated windows of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = spans.unit(batch.column(1))
            removed, runs, kept = [], [], []
            for k in range(batch.num_rows):
                step = np.zeros(int(read.offsets[k + 1] - read.offsets[k]) + 1, np.int64)
                sure = np.array(batch.column(2)[k].values, np.int64)
                found = batch.column(3)[k].values
                place = np.array(found if found is not None else [], np.int64)
                np.add.at(step, sure[::2], 1)
                np.add.at(step, sure[1::2], -1)
                np.add.at(step, place, 1)
                np.add.at(step, place + spans.window, -1)
                keep = np.cumsum(step[:-1]) == 0
                removed.append(int((~keep).sum()))
                runs.append(int((~keep & np.r_[True, keep[:-1]]).sum()))
                kept.append(read.digest(k, keep))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.string())],
                names=["digest", "n_removed", "n_spans", "kept_sha256"])

    return texts.select("digest", "content", "sure", "found").mapInArrow(
        cut, "digest binary, n_removed long, n_spans long, kept_sha256 string")


def repeated_texts(docs: DataFrame, id_col: str, text: str,
                   spans: Spans) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows with their digest, the graph per distinct text, and the texts that hold repeated nodes."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col), content.alias("content"), F.unhex(F.md5(content)).alias("digest"))
    graph = _graph(rows.select("digest", "content"), spans)
    once = stored(graph.groupBy("digest").agg(
        F.count("*").alias("copies"), F.first(F.struct(*graph.columns[1:])).alias("g")
    ).select("digest", "copies", "g.*"), "graph")
    occurrences = once.select("digest", F.explode(F.arrays_zip("node", "before", "after"))).select("col.*")
    nodes = occurrences.groupBy("node").agg(
        F.count("*").alias("n"),
        (F.min("before") == F.max("before")).alias("enters"),
        (F.min("after") == F.max("after")).alias("leaves"),
        (F.count("*") > spans.crowd).alias("crowded")).where("n > 1")
    # one row per text and node, so that a text that repeats itself adds little to a common node
    marks = once.select("digest", F.explode(F.array_distinct("node")).alias("node")).join(nodes, "node").groupBy(
        "digest").agg(F.collect_list(F.struct("node", "enters", "leaves", "crowded")).alias("marks"))
    shared = once.select("digest", "at").join(marks, "digest")
    return rows, once, rows.groupBy("digest").agg(F.first("content").alias("content")).join(shared, "digest")


def verdicts(rows: DataFrame, once: DataFrame, cut: DataFrame, id_col: str, spans: Spans) -> DataFrame:
    """What every row loses, from what each distinct text loses."""
    verdict = once.select("digest", "copies", "n_units", "whole_sha256").join(cut, "digest", "left")
    all_gone = (F.col("copies") > 1) & (F.col("n_units") >= spans.window)
    return rows.select(id_col, "digest").join(verdict, "digest").select(
        id_col, "n_units",
        F.when(all_gone, F.col("n_units")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(all_gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(all_gone, F.sha2(F.lit(""), 256)).otherwise(
            F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    spans: Spans = Spans()) -> DataFrame:
    """``id_col, n_units, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    ``n_spans`` counts the removed runs.
    Null and empty texts have no words; texts shorter than a window lose
    nothing. Repeated rows are copies of each other, so from a window's length
    on they are removed as a whole. An empty table gives an empty result.
    """
    rows, once, texts = repeated_texts(docs, id_col, text, spans)
    ends = stored(_ends(texts, spans), "ends")
    certain, doubted = verified(ends, spans)
    found = repeated_windows(ends.select(doubted.columns).unionByName(doubted))
    cut = cut_spans(certain.select("digest", "content", "sure").join(found, "digest", "left").where(
        "size(sure) > 0 or found is not null"), spans)
    return verdicts(rows, once, cut, id_col, spans)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the word spans that repeat across the corpus."""
    return without_repeats(documents(spark, data_dir)).withColumnRenamed("n_units", "n_words").drop("n_spans")
