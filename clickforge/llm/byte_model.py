"""Scoring texts with prediction by partial matching over a byte-context trie.

The model spells words byte by byte. Each byte is predicted from the up to
``Trie.order`` bytes before it in the word; where the longest context has not
seen the byte, the model escapes to a shorter one, leaving out the bytes that
the longer context would have predicted (symbol exclusion). The chance of an
escape is that of method C: distinct bytes seen over those plus all bytes seen.

There is one trie for each kind of training text (its language, say), and a text
is scored by their mixture: the kinds' shares times the probability that each
gives to the whole text. The kind of a text that is scored is never read.

A word's code lengths therefore depend on the word alone. They are worked out once
for each distinct word of the corpus and joined to the texts by the word's 64-bit
fingerprint, together with its training count. Frequent words, of which there can
only be so many, are looked up in a broadcast table and summed where the text is
read, so only rare words are shuffled and no task gathers all uses of one word.

Words are spelled likewise. The code length of a byte depends on its path, the byte
behind its longest context, and is worked out once for each distinct path, from the
counts of every context. Frequent paths are broadcast and rare ones joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents, stored
from clickforge.llm.fingerprints import lower_case, span_hashes, text_bytes, word_spans
from clickforge.llm.language import held_out

WORDS_AT_ONCE = 20_000
PATHS_AT_ONCE = 200_000
NEAR = 3  # bytes; valid UTF-8 has so few strings of this length that all fit in memory
TEXTS_AT_ONCE = 512
END = "\n"  # stands for the end of a text; no word can hold a line feed
STOP = 32  # ends a word; no word can hold a space


@dataclass(frozen=True)
class Trie:
    """``order``: bytes of context, 7 at most. ``nodes`` bounds the paths that are
    joined by broadcast: those with more than one ``nodes``-th of the bytes of all
    distinct words; all others are joined by shuffling. ``frequent`` bounds the words
    likewise. Neither changes a score. The ``kinds`` most frequent kinds get a trie
    each, all others share one."""

    order: int = 6
    kinds: int = 7
    nodes: int = 4_000_000
    frequent: int = 400_000


@dataclass
class Tokens:
    """The lower-cased words of a batch of texts and then the end of each text.

    ``key`` is a token's fingerprint, ``text`` the row of its text, ``begin`` and
    ``end`` its place in ``data``.
    """

    data: bytes
    begin: np.ndarray
    end: np.ndarray
    key: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, offsets = text_bytes(texts)
        data = np.append(lower_case(data), np.uint8(ord(END)))
        begin, end, words = word_spans(data[:-1], offsets)
        each = np.arange(len(texts))
        begin = np.append(begin, np.full(len(texts), len(data) - 1))
        end = np.append(end, np.full(len(texts), len(data)))
        return cls(data.tobytes(), begin, end, span_hashes(data, begin, end),
                   np.append(np.repeat(each, np.diff(words)), each))


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            yield whole.slice(at, rows)


def count_words(rows: DataFrame, kinds: int) -> DataFrame:
    """``key, word, c, uses, counts`` of each distinct word of ``rows`` (``kind, content``).

    ``counts`` are its training uses by kind, ``c`` their sum; a ``kind`` of ``kinds``
    marks texts that are not learned from.
    """
    names = [f"c{k}" for k in range(kinds + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, TEXTS_AT_ONCE):
            found = Tokens.of(batch.column(1))
            key, first, which = np.unique(found.key, return_index=True, return_inverse=True)
            kind = batch.column(0).to_numpy()[found.text]
            n = np.bincount(which * (kinds + 1) + kind, minlength=len(key) * (kinds + 1)).reshape(len(key), -1)
            words = [found.data[s:e] for s, e in zip(found.begin[first].tolist(), found.end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string()),
                 *(pa.array(np.ascontiguousarray(x), pa.int64()) for x in n.T)], names=["key", "word", *names])

    schema = ", ".join(["key long", "word string", *(f"{c} long" for c in names)])
    each = rows.select("kind", "content").mapInArrow(count, schema).groupBy("key", "word").agg(
        *[F.sum(c).alias(c) for c in names])
    c = sum((F.col(c) for c in names[:-1]), F.lit(0))
    return each.select("key", "word", c.alias("c"), (c + F.col(names[-1])).alias("uses"),
                       F.array(*names[:-1]).alias("counts"))


def _summed(rows: DataFrame, keys: np.ndarray, values: np.ndarray) -> DataFrame:
    """Per row of ``rows`` its token count, the sums of the ``values`` of its words that are in
    ``keys`` (sorted), and the fingerprints of all its other words."""
    shared = rows.sparkSession.sparkContext.broadcast((keys, values))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in _slices(batches, TEXTS_AT_ONCE):
            found, n = Tokens.of(batch.column(3)), batch.num_rows
            at, known = _found(keys, found.key)
            sums = np.stack([np.bincount(found.text[known], column[at[known]], n) for column in values], axis=1)
            text, rare = found.text[~known], found.key[~known]
            rare = rare[np.argsort(text, kind="stable")]
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=n)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.bincount(found.text, minlength=n), pa.int64()),
                 pa.FixedSizeListArray.from_arrays(sums.ravel(), len(values)).cast(pa.list_(pa.float64())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare.view(np.int64)))],
                names=["row", "id", "learned", "n_tokens", "sums", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("row", "id", "learned", "content").mapInArrow(
        add, f"row long, id {id_type}, learned boolean, n_tokens long, sums array<double>, rare array<long>")


def _paths(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word (its end included) behind its ``order`` bytes of context, as one
    number, and the row of its word. Places before the word are a space, then zeros."""
    data, offsets = text_bytes(words)
    size = np.diff(offsets) + 1
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    symbol = np.full(len(row), STOP, np.uint64)
    symbol[place < size[row] - 1] = data
    path = symbol.copy()
    for k in range(1, order + 1):
        back = np.zeros(len(row), np.uint64)
        back[k:] = symbol[:-k]
        back[place == k - 1] = STOP
        back[place < k - 1] = 0
        path |= back << np.uint64(8 * k)
    return path, row


def count_paths(words: DataFrame, kinds: int, order: int) -> DataFrame:
    """``path, words, c0, c1, ...`` of each distinct path of ``words`` (``word`` and ``counts`` by kind).

    ``words`` are its places in distinct words, and the others its training uses by kind.
    """
    names = ["words", *(f"c{k}" for k in range(kinds))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, WORDS_AT_ONCE):
            counts = batch.column(1).flatten().to_numpy().reshape(-1, kinds)
            path, row = _paths(batch.column(0), order)
            found, where = np.unique(path, return_inverse=True)
            n = [np.bincount(where, minlength=len(found)),
                 *(np.bincount(where, weights=x[row], minlength=len(found)) for x in counts.T)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in n)], names=["path", *names])

    schema = ", ".join(["path long", *(f"{c} long" for c in names)])
    return words.select("word", "counts").mapInArrow(count, schema).groupBy("path").agg(
        *[F.sum(c).alias(c) for c in names])


def _unsigned(keys: pd.Series) -> np.ndarray:
    return keys.to_numpy(np.int64).view(np.uint64)


@dataclass
class Level:
    """The paths of one depth: their log10 probability, and what an escape from a context costs."""

    path: np.ndarray
    logp: np.ndarray
    context: np.ndarray
    escape: np.ndarray


def build_trie(path: np.ndarray, n: np.ndarray, order: int, shorter_levels: Sequence[Level] = ()) -> list[Level]:
    """Turn path counts into probabilities, from the empty context to the longest.

    Given the levels of the shorter contexts, ``path`` need only hold all paths of
    each longer context that occurs in it.
    """
    levels = list(shorter_levels)
    used = n > 0
    path, n = path[used], n[used]
    for depth in range(len(levels), order + 1):
        own, where = np.unique(path & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        count = np.bincount(where, weights=n, minlength=len(own))
        context, of = np.unique(own >> np.uint64(8), return_inverse=True)
        total = np.bincount(of, weights=count, minlength=len(context))
        kinds = np.bincount(of, minlength=len(context))
        if levels:
            below = levels[-1]
            shorter = own & np.uint64((1 << 8 * depth) - 1)
            lower = 10 ** below.logp[np.searchsorted(below.path, shorter)]
        else:
            lower = np.full(len(own), 1 / 256)
        left = np.maximum(1 - np.bincount(of, weights=lower, minlength=len(context)), 1e-9)
        levels.append(Level(own, np.log10(count / (total + kinds)[of]), context,
                            np.log10(kinds / (total + kinds) / left)))
    return levels


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


def path_scores(path: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The log10 probability of each path's last byte after the bytes before it."""
    score, left = np.zeros(len(path)), np.arange(len(path))
    for depth in range(len(levels) - 1, -1, -1):
        level, wanted = levels[depth], path[left] & np.uint64((1 << 8 * (depth + 1)) - 1)
        at, known = _found(level.path, wanted)
        score[left[known]] += level.logp[at[known]]
        left, wanted = left[~known], wanted[~known]
        at, seen = _found(level.context, wanted >> np.uint64(8))
        score[left[seen]] += level.escape[at[seen]]
    score[left] += np.log10(1 / 256)
    return score


def _whole_contexts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that do not part rows with an equal first column; these follow each other."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        kept.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(kept)
            near = table.column(0).to_numpy()
            end = int(np.count_nonzero(near < near[-1]))
            if end:
                yield table.slice(0, end)
            kept = table.slice(end).to_batches()
            size -= end
    if size:
        yield pa.Table.from_batches(kept)


def score_paths(paths: DataFrame, kinds: int, order: int) -> DataFrame:
    """``path, words, p0, p1, ...``: the log10 probability of each path by kind.

    The levels of contexts under ``NEAR`` bytes are built from the counts of all
    paths and broadcast. All paths with the same ``NEAR`` bytes of context then
    meet in one task, which so sees every longer context whole.
    """
    names = [f"c{k}" for k in range(kinds)]
    short: pd.DataFrame = paths.groupBy(F.col("path").bitwiseAND(F.lit((1 << 8 * NEAR) - 1)).alias("path")).agg(
        *[F.sum(c).alias(c) for c in names]).toPandas()
    shared = paths.sparkSession.sparkContext.broadcast(
        [build_trie(_unsigned(short["path"]), short[c].to_numpy(float), min(order, NEAR - 1)) for c in names])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_contexts(batches, PATHS_AT_ONCE):
            path = table.column(1).to_numpy().view(np.uint64)
            found = [path_scores(path, build_trie(path, n.to_numpy().astype(float), order, levels))
                     for n, levels in zip(table.columns[3:], shared.value)]
            yield from pa.table([*table.columns[1:3], *map(pa.array, found)],
                                names=["path", "words", *(f"p{k}" for k in range(kinds))]).to_batches()

    near = F.shiftright("path", 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
    return paths.select(near.alias("near"), "path", "words", *names).repartition("near").sortWithinPartitions(
        "near").mapInArrow(score, ", ".join(["path long, words long", *(f"p{k} double" for k in range(kinds))]))


def _spelled(words: DataFrame, kinds: int, trie: Trie) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The log10 probability by kind of each word's rare paths, as ``key, p0, p1, ...``, and
    the frequent paths (sorted) with theirs. Words without rare paths are left out."""
    names = [f"p{k}" for k in range(kinds)]
    paths = stored(score_paths(stored(count_paths(words, kinds, trie.order), "paths"), kinds, trie.order), "path-scores")
    common = (paths.agg(F.sum("words")).first()[0] or 0) / trie.nodes
    frequent: pd.DataFrame = paths.where(F.col("words") > common).drop("words").toPandas().sort_values(
        "path", key=_unsigned)
    keys = _unsigned(frequent["path"])
    shared = words.sparkSession.sparkContext.broadcast(keys)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, WORDS_AT_ONCE):
            path, row = _paths(batch.column(1), trie.order)
            left = ~_found(shared.value, path)[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[left])), pa.array(path[left].view(np.int64))], names=["key", "path"])

    each = words.select("key", "word").mapInArrow(rare, "key long, path long").join(
        paths.where(F.col("words") <= common), "path").groupBy("key").agg(*[F.sum(c).alias(c) for c in names])
    return each, keys, frequent[names].to_numpy(float).T


def _scored(words: DataFrame, kinds: int, trie: Trie, n: np.ndarray, v: np.ndarray) -> DataFrame:
    """Each word's log10 probability by kind, as ``logp``, beside ``key, c, uses``.

    The words of a kind (``n`` uses of ``v`` words) are the trie's longest
    context: a known word has its share of their uses, and the chance of an
    escape, ``(v + 1) / (n + v + 1)``, goes to spelling the word in bytes.
    """
    rare, keys, values = _spelled(words, kinds, trie)
    shared = words.sparkSession.sparkContext.broadcast((keys, values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in _slices(batches, WORDS_AT_ONCE):
            path, row = _paths(batch.column(3), trie.order)
            at, known = _found(keys, path)
            at, row = at[known], row[known]
            spelled = np.stack([np.bincount(row, x[at], batch.num_rows) + more.to_numpy()
                                for x, more in zip(values, batch.columns[5:])], axis=1)
            counts = batch.column(4).flatten().to_numpy().reshape(spelled.shape)
            escaped = spelled + np.log10((v + 1) / (n + v + 1))
            whole = np.log10(np.maximum(counts, 1e-300) / (n + v + 1))
            found = np.logaddexp(whole * np.log(10), escaped * np.log(10)) / np.log(10)
            each = pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], each.cast(pa.list_(pa.float64()))],
                                             names=["key", "c", "uses", "logp"])

    return words.join(rare, "key", "left").select(
        "key", "c", "uses", "word", "counts",
        *[F.coalesce(f"p{k}", F.lit(0.0)).alias(f"p{k}") for k in range(kinds)]).mapInArrow(
        score, "key long, c long, uses long, logp array<double>")


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text",
                kind: str = "lang", trie: Trie = Trie()) -> DataFrame:
    """Score every row of ``docs`` with a model learned from the rows where ``learn`` holds.

    Returns ``id_col, learned, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is that of single words with 0.1 added to each
    count. A null text is an empty one, which is just its end; rows without a
    kind are one kind. Repeated rows get equal scores and each counts in
    training. With nothing to learn from, all bytes are equally likely. An
    empty table gives an empty result.
    """
    label = F.coalesce(F.col(kind).cast("string"), F.lit(""))
    learned = F.coalesce(learn, F.lit(False))
    shares = docs.where(learned).groupBy(label.alias("kind")).count().orderBy(
        F.desc("count"), "kind").limit(trie.kinds).collect()
    names = [r["kind"] for r in shares]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), label) - 1, F.lit(0))
    number = F.when(number < 0, len(names)).otherwise(number)
    kinds = len(names) + 1
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), learned.alias("learned"),
        F.when(learned, number).otherwise(kinds).cast("int").alias("kind"), F.col(text).alias("content"))
    words = stored(count_words(rows, kinds), "words")
    ends = words.where(F.col("word") == END).select("counts").first()
    share = [(x + 0.5) / (sum(ends["counts"]) + 0.5 * kinds) for x in ends["counts"]] if ends else [1.0] * kinds
    total = words.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v"), F.sum("uses").alias("uses"),
                      *[F.sum(F.col("counts")[k]).alias(f"n{k}") for k in range(kinds)],
                      *[F.count_if(F.col("counts")[k] > 0).alias(f"v{k}") for k in range(kinds)]).first()
    uses, known = (np.array([total[f"{x}{k}"] or 0 for k in range(kinds)], float) for x in "nv")
    n, v = total["n"] or 0, total["v"] or 0
    added = ["known", "base", *[f"p{k}" for k in range(kinds)]]
    scored = stored(_scored(words, kinds, trie, uses, known).select(
        "key", "uses", (F.col("c") > 0).cast("double").alias("known"),
        F.log10((F.col("c") + 0.1) / (n + 0.1 * (v + 1))).alias("base"),
        *[F.col("logp")[k].alias(f"p{k}") for k in range(kinds)]), "word-scores")

    common = (total["uses"] or 0) / trie.frequent
    frequent: pd.DataFrame = scored.where(F.col("uses") > common).toPandas().sort_values("key", key=_unsigned)
    summed = stored(_summed(rows, _unsigned(frequent["key"]), frequent[added].to_numpy(float).T), "sums")
    rare = summed.select("row", F.explode("rare").alias("key")).join(
        scored.where(F.col("uses") <= common), "key").groupBy("row").agg(*[F.sum(c).alias(c) for c in added])
    sums = {c: F.col("sums")[k] + F.coalesce(c, F.lit(0.0)) for k, c in enumerate(added)}
    each = [sums[f"p{k}"] + float(np.log10(share[k])) for k in range(kinds)]
    best = F.greatest(*each, *each[:1])
    mixture = best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in each), F.lit(0.0)))
    return summed.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "learned", "n_tokens", F.round(sums["known"]).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), sums["base"].alias("base_score"), mixture.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; nine tenths of them are learned from."""
    docs = documents(spark, data_dir)
    return text_scores(docs, ~held_out(F.col("doc_id"), 10)).withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out")
