"""Quality rules judged per document and per host, in DataFrame operations only.

Each document is measured on its whole text and checked against four rules.
The failures are then summed per host. A host's failure rate is shrunk towards
the rate of the corpus with a beta prior fitted to all hosts, so a host with
three bad pages is not judged like one with three million. Hosts whose shrunk
rate is over the limit lose all of their documents; every other document
stands or falls by its own text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents, stored, word_list

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; a document fails a rule when it is beyond the limit.

    ``min_words`` and ``max_repeat_percent`` reject a document by themselves.
    ``max_symbol_percent`` (symbols per 100 words) and ``max_dup_lines_percent``
    (repeated lines per 100 words) only count against the host, as does
    failing the first two. ``max_host_rate`` is the share of failing documents
    above which a host is rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 50
    max_dup_lines_percent: int = 10
    max_host_rate: float = 0.8


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def repeat_words(windows: Column) -> Column:
    """Words covered by windows of three words that occur twice or more.

    ``windows`` holds the 64-bit fingerprint of the window at each position.
    Sorted with their positions, equal windows become neighbours; the marked
    positions, back in order, cover ``min(3, distance to the next)`` new words
    each. Most texts repeat no window and skip the sorting.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    marked = _let(F.sort_array(placed), lambda s: F.transform(
        F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"])
                 | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
        lambda x: x["i"]))
    covered = _let(F.sort_array(marked), lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, b: a + b))
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0)).otherwise(covered).cast("long")


def measures(docs: DataFrame, id_col: str, text: str, host: str) -> DataFrame:
    """``id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike("[^ \t\x0b\f\r]"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host).alias("host"), body.alias("body"),
                       word_list(F.col(text)).alias("words"), lines.alias("lines"))
    window = F.transform("words", lambda x, i: F.xxhash64(
        x, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select(
        "id", "host", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    return rows.select(
        "id", "host", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeat_words(F.col("windows")).alias("n_repeat_words"),
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta parameters whose mean and spread match the hosts' failure rates.

    ``hosts`` has ``n`` documents and ``bad`` failures per host. The spread
    that chance alone gives rates of ``n`` draws is taken off first. Hosts that
    do not differ beyond chance get a strong prior (1,000 documents).
    """
    total = hosts.agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
        F.avg(F.col("bad") / F.col("n")).alias("mean"),
        F.var_pop(F.col("bad") / F.col("n")).alias("spread"), F.avg(1 / F.col("n")).alias("chance"),
    ).first()
    if not total["hosts"]:
        return 1.0, 1.0
    mean = min(max(total["mean"], 1e-3), 1 - 1e-3)
    between = total["spread"] - mean * (1 - mean) * total["chance"]
    strength = 1000.0 if between <= 0 else min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0)
    return mean * strength, (1 - mean) * strength


def judge(
    docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Measures and verdicts, one row per row of ``docs``.

    Adds ``base_failed``, ``host_rate`` (the host's shrunk failure rate) and
    ``kept``. Documents without a host form one host. A null or empty text has
    no words and fails. Repeated rows are judged alike, each counting once
    towards its host. An empty table gives an empty result.
    """
    measured = measures(docs, id_col, text, host)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words)
    failed = base_failed | (100 * F.col("n_symbols") > rules.max_symbol_percent * n_words) | (
        100 * F.col("n_dup_lines") > rules.max_dup_lines_percent * n_words)
    rows = stored(measured.select("*", base_failed.alias("base_failed"), failed.alias("failed")),
                  "quality")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("host").alias("rated"),
                         ((F.col("bad") + a) / (F.col("n") + a + b)).alias("host_rate"))
    return rows.join(rates, F.col("host").eqNullSafe(F.col("rated"))).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= rules.max_host_rate)).alias("kept"),
        "host_rate",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    return judge(documents(spark, data_dir))


def good_documents(
    docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text: str = "text",
    host: str = "source",
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns.

    Verdicts are joined back by id. Rows that share an id, or have none, are
    told apart by their number of words and characters.
    """
    verdicts = judge(docs, rules, id_col, text, host)
    bad = verdicts.where(~F.col("kept")).select(
        F.col(id_col).alias("bad_id"), F.col("n_words").alias("bad_words"),
        F.col("word_chars").alias("bad_chars")).distinct()
    words = word_list(docs[text])
    return docs.join(bad, docs[id_col].eqNullSafe(bad["bad_id"]) & (F.size(words) == bad["bad_words"])
                     & (F.length(F.array_join(words, "")) == bad["bad_chars"]), "left_anti")
