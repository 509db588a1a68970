"""Licences named in texts: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton finds every notice phrase and every tag in a single
pass over a text's words, however many phrases there are. A tag such as
``SPDX-License-Identifier:`` is followed by an expression, for example
``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``. A shunting-yard parser
orders its operators and evaluates it to the licences it names and to the least
burden under which the text may be used: of alternatives the lighter one counts, of
joint terms the heavier one, and an exception lightens its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents

# Everything in ASCII but letters and digits parts words; A-Z is read as a-z.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Phrases that name a licence by themselves.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Longer names, and sentences by which licence texts and notices are known.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl",
    "sil open font license": "ofl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAGS = ("spdx license identifier", "license expression")

FREE, SHARE_CHANGES, SHARE_ALL, RESTRICTED = range(4)
BURDENS = {
    FREE: ("0bsd", "apache", "bsd", "bsl", "cc-by", "cc0", "isc", "mit", "ofl", "unlicense", "zlib"),
    SHARE_CHANGES: ("epl", "lgpl", "mpl"),
    SHARE_ALL: ("agpl", "cc-by-sa", "gfdl", "gpl"),
}
BURDEN = {label: burden for burden, labels in BURDENS.items() for label in labels}
BINDS = {"OR": 1, "AND": 2, "WITH": 3}
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
FAMILY = re.compile(r"-v?\d.*|-only$|-or-later$|\+$")

FOUND = ("n_words long, places array<struct<word:long,phrase:string,label:string>>, "
         "expressions array<struct<word:long,expression:string,labels:array<string>,burden:int>>")


# -------------------------------------------------------------- expressions

def postfix(text: str) -> list[str]:
    """The longest licence expression that ``text`` starts with, operators behind their operands.

    Operators are written in capitals. Text that starts with no expression, or
    leaves a bracket open, gives an empty list.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while found := TOKEN.match(text, at):
        token = found[1]
        operator = token in BINDS or token == ")"
        if operator == operand_next or token == ")" and "(" not in waiting:
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
        at = found.end()
    return [] if operand_next or "(" in waiting else out + waiting[::-1]


def evaluated(expression: list[str]) -> tuple[set[str], int]:
    """The licences a postfix expression names and the least burden that meets it."""
    values: list[tuple[set[str], int]] = []
    for token in expression:
        if token not in BINDS:
            label = FAMILY.sub("", token.lower())
            values.append(({label}, BURDEN.get(label, RESTRICTED)))
            continue
        (more, right), (labels, left) = values.pop(), values.pop()
        if token == "WITH":  # the right side names an exception, not a licence
            values.append((labels, min(left, SHARE_CHANGES)))
        else:
            values.append((labels | more, min(left, right) if token == "OR" else max(left, right)))
    return values[0]


# -------------------------------------------------------------------- texts

def automaton() -> ahocorasick.Automaton:
    """Finds the phrases and tags in words that are parted, and framed, by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES, *TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scanned(text: str, phrases: ahocorasick.Automaton) -> tuple[int, list[tuple], list[tuple]]:
    """The number of words, the places of notices, and the expressions behind tags."""
    words = text.encode().translate(WORDS).decode().split(" ")
    words = [word for word in words if word]
    line = f" {' '.join(words)} "
    places, tags = [], []
    word = before = 0
    for end, phrase in phrases.iter(line):
        word += line.count(" ", before, end)  # words that end before the match does
        before = end
        first = word - 1 - phrase.count(" ")
        if phrase in TAGS:
            tags.append((first, phrase))
        else:
            places.append((first, phrase, NAMES.get(phrase) or NOTICES[phrase]))
    expressions = []
    if tags:
        ends = [found.end() for found in WORD.finditer(text)]
        for first, tag in tags:
            after = ends[first + tag.count(" ")]
            line_end = text.find("\n", after)
            rest = text[after:None if line_end < 0 else line_end].lstrip(" \t")
            if rest.startswith(":") and (expression := postfix(rest[1:])):
                labels, burden = evaluated(expression)
                expressions.append((first, " ".join(expression), sorted(labels), burden))
    return len(words), places, expressions


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``places`` and ``expressions`` to each row and drop its text.

    ``places`` holds every notice: its first word (from 0), the phrase and the
    licence. ``expressions`` holds every expression behind a tag: the tag's first word, the
    expression in postfix order, its licences and its burden, from 0 (free) to 3 (restricted or unknown).
    A null text has no words. An input column named like a result is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "places", "expressions")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        place = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))
        named = pa.list_(pa.struct([("word", pa.int64()), ("expression", pa.string()),
                                    ("labels", pa.list_(pa.string())), ("burden", pa.int32())]))
        for batch in batches:
            n_words, places, expressions = zip(*(scanned(value.as_py() or "", phrases) for value in batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(n_words, pa.int64()),
                 pa.array([[dict(zip(("word", "phrase", "label"), p)) for p in row] for row in places], place),
                 pa.array([[dict(zip(("word", "expression", "labels", "burden"), e)) for e in row]
                           for row in expressions], named)],
                names=["kept", "n_words", "places", "expressions"])

    rows = docs.select(F.col(text), F.struct(*kept).alias("kept"))
    schema = rows.select("kept").schema
    for field in docs.sparkSession.createDataFrame([], FOUND).schema:
        schema = schema.add(field)
    return rows.mapInArrow(scan, schema).select("kept.*", "n_words", "places", "expressions")


def certainty(places: Column, expressions: Column) -> Column:
    """From 0 (no licence named) towards 1: each licence noticed halves the doubt, each expression quarters it."""
    labels = F.size(F.array_distinct(F.transform(places, lambda p: p["label"])))
    return 1 - F.pow(F.lit(0.5), labels + 2 * F.size(expressions))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences: by name alone (``n_base`` to ``base_labels``) and by all means (``labels``).

    ``burden`` is the heaviest one of all expressions, null without any.
    """
    found = with_licenses(documents(spark, data_dir).select("doc_id", "text"))
    base = F.filter("places", lambda p: p["phrase"].isin(*NAMES))
    starts = F.transform(base, lambda p: p["word"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    noticed = F.transform("places", lambda p: p["label"])
    tagged = F.flatten(F.transform("expressions", lambda e: e["labels"]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.transform(base, lambda p: p["label"])).alias("base_labels"),
        joined(F.concat(noticed, tagged)).alias("labels"),
        certainty(F.col("places"), F.col("expressions")).alias("score"),
        F.array_max(F.transform("expressions", lambda e: e["burden"])).alias("burden"))
