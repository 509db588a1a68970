"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often their letter trigrams occur. Linear support
vector machines, one for each pair of families, vote for a family; those for
each pair of languages inside it vote for the language. The machines are
fitted on a bounded sample of labelled texts; every text is then read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents
from clickforge.llm.fingerprints import text_bytes

ROWS_AT_ONCE = 512
BUCKETS = 1 << 13
LETTER = re.compile(r"[^\W\d_]")
# languages by family; a language that is not listed is a family of its own
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as ½ or ² are none, though they count as word characters."""
    return any(found[0].isalpha() for found in LETTER.finditer(text or ""))


@dataclass(frozen=True)
class Training:
    """``per_language`` bounds the labelled texts used of each language, and
    ``max_languages`` the number of languages; ``cost`` is the price of an error."""

    per_language: int = 400
    max_languages: int = 500
    cost: float = 10.0
    passes: int = 20


def trigram_profiles(texts: pa.Array) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed trigram counts.

    ASCII letters are lower-cased and everything else below 128 is a space.
    """
    data, offsets = text_bytes(texts)
    folded = _FOLD[data].astype(np.uint32)
    gram = (folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)) if len(folded) > 2 else folded[:0]
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(19)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    blank = int((np.uint32(0x202020) * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)) >> np.uint64(19))
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 2:
            out[i] = np.sqrt(np.bincount(bucket[a : b - 2], minlength=BUCKETS))
    out[:, blank] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_pair(x: np.ndarray, y: np.ndarray, how: Training) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by dual coordinate descent."""
    w, a, ridge = np.zeros(x.shape[1]), np.zeros(len(x)), 1 / (2 * how.cost)
    norm = (x * x).sum(axis=1) + ridge
    order = np.random.default_rng(1)
    for _ in range(how.passes):
        for i in order.permutation(len(x)):
            new = max(a[i] - (y[i] * (w @ x[i]) - 1 + ridge * a[i]) / norm[i], 0.0)
            w += (new - a[i]) * y[i] * x[i]
            a[i] = new
    return w.astype(np.float32)


@dataclass
class Voters:
    """One machine per pair of labels; the label with most votes wins, ties by margin."""

    labels: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, how: Training) -> Voters:
        labels = sorted(set(y))
        fitted = [
            fit_pair(x[(y == a) | (y == b)], np.where(y[(y == a) | (y == b)] == a, 1.0, -1.0), how)
            for a, b in combinations(labels, 2)
        ]
        return cls(labels, np.array(fitted, np.float32).reshape(-1, x.shape[1]))

    def vote(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning label of each row and a confidence between 0 and 1."""
        tally, least = np.zeros((2, len(x), len(self.labels)))
        least += 9
        for margin, (a, b) in zip((x @ self.machines.T).T, combinations(range(len(self.labels)), 2)):
            tally[:, a] += (margin >= 0) + 1e-3 * np.tanh(margin)
            tally[:, b] += (margin < 0) - 1e-3 * np.tanh(margin)
            least[:, a], least[:, b] = np.minimum(least[:, a], margin), np.minimum(least[:, b], -margin)
        best = tally.argmax(axis=1)
        sure = 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))
        return np.array(self.labels, object)[best], sure


def _profiles(rows: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = trigram_profiles(batch.column(1)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())],
                    names=["label", "profile"])

    return rows.mapInArrow(build, "label string, profile binary")


def fit(docs: DataFrame, text: str, label: str, how: Training = Training()) -> tuple[Voters, dict[str, Voters]]:
    """Fit the family voters and each family's language voters on labelled rows.

    The sample of a language is drawn by a hash of the text, so it is the same
    on every run; rows without a label or a text are left out. Copies of a text
    count once, so they neither crowd out other texts nor other languages.
    """
    known = docs.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        "label is not null and text is not null")
    counts = known.select("label", F.xxhash64("text")).distinct().groupBy("label").count().limit(how.max_languages + 1).collect()
    if len(counts) > how.max_languages:
        raise ValueError(f"more than {how.max_languages} languages")
    if not counts:
        return Voters([], np.zeros((0, BUCKETS), np.float32)), {}
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["label"], how.per_language / r["count"])])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("label")] * 1_000_003
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text"), "text"))
    sample = known.where(drawn).distinct().withColumn("place", place).where(F.col("place") <= 2 * how.per_language)
    rows = _profiles(sample.drop("place")).collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["profile"])))
    family = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    if not rows:
        return Voters([], np.zeros((0, BUCKETS), np.float32)), {}
    x = np.stack([np.frombuffer(r["profile"], np.float16) for r in rows]).astype(np.float32)
    langs = np.array([r["label"] for r in rows], object)
    families = np.array([family.get(lang, lang) for lang in langs], object)
    return Voters.fit(x, families, how), {
        name: Voters.fit(x[families == name], langs[families == name], how) for name in sorted(set(families))}


def predicted(docs: DataFrame, model: tuple[Voters, dict[str, Voters]], text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned. Repeated rows get equal predictions. An input column
    named like a result is replaced.
    """
    by_family, by_language = model
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = batch.column(batch.num_columns - 1)
                lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
                readable = np.array([has_letter(t) for t in texts.to_pylist()], bool)
                if by_family.labels and readable.any():
                    x = trigram_profiles(texts)
                    families, sure = by_family.vote(x)
                    for name, voters in by_language.items():
                        rows = np.flatnonzero(readable & (families == name))
                        if len(rows):
                            lang[rows], within = voters.vote(x[rows])
                            score[rows] = sure[rows] * within
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score)],
                    names=[*others, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, text).mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def held_out(id_col: Column, folds: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text falls in the first fold."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; four fifths of them may be learned from."""
    docs = documents(spark, data_dir).withColumn("held_out", held_out(F.col("doc_id"), 5))
    model = fit(docs.where(~F.col("held_out")), "text", "lang")
    return predicted(docs.select("doc_id", "held_out", "text"), model)
