"""Licence scans against plain Python. All texts are made up for the tests."""

import re

import pytest

from clickforge.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TEXTS = [
    "Released under the MIT License. mit-license mit license license",
    "CC BY-NC-SA 4.0, cc by cc\nby nc", "É mit license é", "gnu general public general public license",
    "GNU GENERAL PUBLIC LICENSE " * 3000, "", None, "...", "mit", "apache  license apache\tlicense",
]


def test_places_equal_a_word_by_word_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    got = licenses.with_licenses(docs).collect()
    assert len(got) == len(rows)
    phrases = licenses.NAMES | licenses.NOTICES
    for r in got:
        words = WORD.findall((TEXTS[1 if r.doc_id is None else r.doc_id] or "").translate(LOWER))
        want = [(i, phrase, label) for phrase, label in phrases.items() for i in range(len(words))
                if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        assert r.n_words == len(words) and sorted(tuple(p) for p in r.places) == sorted(want)
    assert licenses.with_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, order, labels, burden", [
    ("MIT", "MIT", {"mit"}, licenses.FREE),
    ("MIT OR GPL-2.0-only AND Apache-2.0", "MIT GPL-2.0-only Apache-2.0 AND OR", {"mit", "gpl", "apache"}, licenses.FREE),
    ("(MIT OR GPL-3.0+) AND LGPL-2.1-or-later", "MIT GPL-3.0+ OR LGPL-2.1-or-later AND", {"mit", "gpl", "lgpl"},
     licenses.SHARE_CHANGES),
    ("GPL-2.0 WITH Classpath-exception-2.0", "GPL-2.0 Classpath-exception-2.0 WITH", {"gpl"}, licenses.SHARE_CHANGES),
    ("CC-BY-NC-4.0 -->", "CC-BY-NC-4.0", {"cc-by-nc"}, licenses.RESTRICTED),
    ("MIT and more", "MIT", {"mit"}, licenses.FREE),
])
def test_expressions(text, order, labels, burden):
    expression = licenses.postfix(text)
    assert " ".join(expression) == order
    assert licenses.evaluated(expression) == (labels, burden)


def test_broken_expressions_name_nothing():
    for text in ("", "(MIT", "MIT AND", "()", "AND MIT", ") MIT"):
        assert licenses.postfix(text) == []


def test_tags_need_a_colon_and_end_with_their_line():
    phrases = licenses.automaton()
    text = "é spdx-license-identifier MIT\n# SPDX-License-Identifier : (MIT OR\n# SPDX-License-Identifier: BSD-3-Clause\nAND X"
    n_words, places, expressions = licenses.scanned(text, phrases)
    assert places == [] and expressions == [(10, "BSD-3-Clause", ["bsd"], licenses.FREE)]
