"""Corpus operators against plain Python on small made-up rows.

All texts, ids and conversations here are invented for the tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from clickforge.llm import (
    byte_model, chat_format, exact_copies, host_quality, language, mixture, near_copies, pieces, repeated_bytes,
    repeated_spans,
)
from clickforge.llm.components import components
from clickforge.llm.fingerprints import mixed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def invented(n_words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n_words))


BASE = invented(120, 1)
NEAR = BASE.split(" ")
NEAR[60] = "changed"
TEXTS = [
    BASE, BASE, " ".join(NEAR), invented(90, 2), invented(60, 3) + " " + " ".join(BASE.split(" ")[:50]),
    "same line\nsame line\n " + "x y z " * 30, "few words", "", None, "é ü ß\x0bnot a space here",
    "long " * 5000, invented(3000, 4),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, an empty and long texts, repeated rows, a column named like a result."""
    rows = [(i, t, ["en", "de", None][i % 3], ["a", None][i % 2], 1, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, BASE, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    got = [r for r in exact_copies.copy_verdicts(docs).collect()]
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert (by_id[0].keep_id, by_id[0].group_size, by_id[0].kept, by_id[1].kept) == (1, 3, False, True)
    assert by_id[7].keep_id == 8 and by_id[8].kept
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({t or "" for t in TEXTS})
    assert exact_copies.copy_verdicts(empty).count() == exact_copies.without_copies(empty).count() == 0


def test_exact_copies_compare_texts_not_digests(docs):
    def weak(content):
        return F.lit(b"1")

    with pytest.raises(Exception, match="two different texts"):
        exact_copies.copy_verdicts(docs, digest=weak).collect()


def test_quality_measures(docs, empty):
    got = {r.doc_id: r for r in host_quality.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        at = collections.defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        covered = {p + j for ps in at.values() if len(ps) > 1 for p in ps for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert host_quality.good_documents(docs).columns == docs.columns
    assert host_quality.judge(empty).count() == host_quality.good_documents(empty).count() == 0


def test_a_bad_host_loses_its_good_documents(spark):
    rows = [(i, "too short", "bad") for i in range(200)] + [(999, BASE, "bad")]
    rows += [(1000 + i, BASE + f" {i}", f"good{i % 5}") for i in range(100)]
    got = host_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert kept == set(range(1000, 1100))


def _near_links(texts):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("pairwise", [32, 1])
def test_near_copies(spark, pairwise):
    draw, texts = random.Random(5), {}
    for i in range(120):  # chains of copies that drift apart, so that some links only hold between neighbours
        words = texts[i - 1].split(" ") if i % 12 else invented(80, 100 + i).split(" ")
        words[draw.randrange(len(words))] = f"edit{i}"
        texts[i] = " ".join(words)
    texts |= {200: "", 201: None, 202: "One two", 203: "one TWO"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_copies.near_copy_groups(frame, how=near_copies.Similarity(pairwise=pairwise, block=16))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _near_links(texts)


def test_near_copies_of_odd_rows(docs, empty):
    got = near_copies.near_copy_groups(docs)
    assert got.count() == docs.count()
    assert got.where("doc_id = 2").first().component_id == 0
    assert near_copies.without_near_copies(docs).columns == docs.columns
    assert near_copies.near_copy_groups(empty).count() == 0


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 8), (7, 9), (None, 1)], "u long, v long")
    assert {tuple(r) for r in components(edges).collect()} == {(5, 2), (4, 2), (3, 2), (9, 7), (8, 7)}


def test_highest_quotients():
    for weights, blocks in (([5.0, 3.0, 1.0], 17), ([1.0] * 7, 3), ([100.0, 1.0], 40)):
        plain = [0] * len(weights)
        for _ in range(blocks):
            plain[max(range(len(weights)), key=lambda i: (weights[i] / (2 * plain[i] + 1), -i))] += 1
        assert mixture.highest_quotients(weights, blocks, [10**9] * len(weights)) == plain
    assert mixture.highest_quotients([9.0, 1.0], 10, [4, 100]) == [4, 6]


def test_mixture_meets_its_targets(spark, empty):
    rows = [(i, invented(20 + i % 50, i), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = F.size(F.split("text", " "))
    how = mixture.Mix(shard_words=500)
    got = mixture.apportion(frame, size, mix=how)
    for r in got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= how.block_words * 20
    assert got.where("taken > 3 * size").count() == 0
    again = mixture.apportion(frame.repartition(7), size, mix=how)
    assert got.exceptAll(again).count() == 0
    assert mixture.apportion(empty, F.length("text")).count() == 0


def _brute_repeats(units, window, join):
    seen = collections.Counter(
        tuple(u[k : k + window]) for u in units.values() for k in range(len(u) - window + 1))
    out = {}
    for i, u in units.items():
        gone = {k + j for k in range(len(u) - window + 1) if seen[tuple(u[k : k + window])] > 1 for j in range(window)}
        kept = [x for k, x in enumerate(u) if k not in gone]
        out[i] = (len(u), len(gone), hashlib.sha256(join(kept)).hexdigest())
    return out


def test_repeated_spans(spark, empty):
    texts = {i: t for i, t in enumerate(TEXTS) if i != 10}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    got = repeated_spans.without_repeats(frame)
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got.collect()} == _brute_repeats(
        words, 35, lambda kept: " ".join(kept).encode())
    assert repeated_spans.without_repeats(empty).count() == 0


class WordLengths(repeated_spans.Words):
    """A deliberately weak fingerprint: all words of one length look alike."""

    def __init__(self, texts):
        super().__init__(texts)
        self.units = mixed((self.end - self.begin).astype("uint64"))


def test_equal_fingerprints_do_not_remove_unique_words(spark):
    turned = str.maketrans("abcdefghij", "bcdefghija")
    words = invented(400, 8).split(" ")
    texts = {
        0: " ".join(words), 1: " ".join(words).translate(turned),
        2: invented(50, 9) + "  " + "  ".join(words[100:250]) + " " + invented(50, 10),
        3: " ".join(words[:60]).translate(turned) + " " + " ".join(words[60:200]),
        4: invented(100, 11).translate(turned), 5: invented(100, 11),
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated_spans.without_repeats(frame, spans=repeated_spans.Spans(unit=WordLengths))
    expected = _brute_repeats({i: WORD.findall(t) for i, t in texts.items()}, 35, lambda w: " ".join(w).encode())
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got.collect()} == expected
    assert expected[4][1] == expected[5][1] == 0 < expected[1][1] < 400


@pytest.mark.parametrize("crowd", [1, 5, 2000])
def test_repeated_bytes(spark, empty, crowd):
    draw = random.Random(5)
    passages = [invented(40, k) for k in range(6)]
    mixed = ["".join(draw.choice(passages)[draw.randrange(50) : draw.randrange(90, 240)] for _ in range(6))
             for _ in range(60)]
    texts = dict(enumerate([t for t in TEXTS if t is None or len(t) < 5000] + mixed + ["ab" * 300, "é" * 90]))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    how = repeated_bytes.Spans(100, 16, repeated_bytes.Bytes, crowd)
    got = repeated_bytes.without_repeated_bytes(frame, spans=how)
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got.collect()} == _brute_repeats(
        {i: (t or "").encode() for i, t in texts.items()}, 100, bytes)
    assert repeated_bytes.without_repeated_bytes(empty).count() == 0


class LetterKinds(repeated_bytes.Bytes):
    """A deliberately weak fingerprint: all letters look alike."""

    def __init__(self, texts):
        super().__init__(texts)
        self.units = mixed((self.data == 32).astype("uint64"))


@pytest.mark.parametrize("crowd", [2000, 1])
def test_equal_fingerprints_do_not_remove_unique_bytes(spark, crowd):
    turned = str.maketrans("abcdefghij", "bcdefghija")
    text = invented(150, 8)
    texts = {0: text, 1: text.translate(turned), 2: invented(20, 9) + text[200:450] + invented(20, 10),
             3: invented(90, 11), 4: invented(90, 11).translate(turned)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated_bytes.without_repeated_bytes(frame, spans=repeated_bytes.Spans(100, 16, LetterKinds, crowd))
    expected = _brute_repeats({i: t.encode() for i, t in texts.items()}, 100, bytes)
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got.collect()} == expected
    assert expected[1][1] == expected[3][1] == 0 < expected[0][1]


def test_deep_shallow_sorts_and_measures_shared_prefixes():
    draw = random.Random(6)
    for _ in range(300):
        strings = [bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(draw.randrange(1, 40))]
        got = repeated_bytes.deep_shallow(strings, shallow=draw.randrange(4))
        assert sorted(k for k, _ in got) == list(range(len(strings)))
        assert [strings[k] for k, _ in got] == sorted(strings)
        for (a, _), (b, shared) in itertools.pairwise(got):
            assert shared == len(os.path.commonprefix([strings[a], strings[b]]))


def test_chat_keeps_only_maximal_conversations(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    rows = [(conv, k, *turns[k]) for conv, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for k in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (5, None, None, "last"), (None, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.rendered(chat_format.maximal_conversations(frame)).collect()}
    assert set(got) == {3, 5} and got[3].copies == 2 and got[5].n_turns == 2
    assert got[3].chat.count("<|im_end|>") == 3
    assert got[5].chat == "<|im_start|>user\nother<|im_end|>\n<|im_start|>unknown\nlast<|im_end|>\n"


def test_language_of_held_out_texts(spark, docs, empty):
    sounds = {"en": "th wh ing ed", "de": "sch ung ein pf", "fr": "eau oi que tre", "es": "cion ll ado que"}
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices(sounds[lang].split(), k=3)) for _ in range(40)), lang)
            for i in range(200) for lang in [list(sounds)[i % 4]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.where("doc_id < 150"), "text", "lang")
    assert language.predicted(frame.where("doc_id >= 150"), model).where("lang = lang_pred").count() == 50
    odd = language.predicted(docs.select("doc_id", "text"), model)
    assert odd.where("doc_id in (7, 8)").select("lang_pred", "score").distinct().collect() == [("und", 0.0)]
    assert language.predicted(docs.select("doc_id", "text"), language.fit(empty, "text", "lang")).where(
        "lang_pred <> 'und'").count() == 0


def test_only_letters_make_a_text_readable(spark):
    assert [language.has_letter(t) for t in ("½ ² ①", "3 é", None, "", "_1")] == [False, True, False, False, False]
    frame = spark.createDataFrame([(invented(20, i), ["en", "de"][i % 2], 1.0) for i in range(20)],
                                  "text string, lang string, score double")
    got = language.predicted(frame, language.fit(frame, "text", "lang"))
    assert got.columns == ["lang", "lang_pred", "score"] and got.where("score <= 1").count() == 20


def test_quality_stage_takes_any_column_names(docs):
    """Rows that carry columns named like the stage's own."""
    named = docs.selectExpr("*", "doc_id AS bad_id", "1 AS bad_words", "'x' AS bad_chars")
    kept = host_quality.good_documents(named)
    assert kept.columns == named.columns
    assert kept.select(*docs.columns).exceptAll(host_quality.good_documents(docs)).count() == 0


def test_language_with_many_copies_is_learned(spark):
    rows = [(invented(20, i), ["en", "de"][i % 2]) for i in range(20)] + [("viele gleiche Texte", "de")] * 20_000
    frame = spark.createDataFrame(rows, "text string, lang string")
    _, voters = language.fit(frame, "text", "lang", language.Training(per_language=50))
    assert voters["germanic"].labels == ["de", "en"]


def test_text_scores(spark, docs, empty):
    got = {r.doc_id: r for r in byte_model.text_scores(docs, F.col("doc_id") < 6).collect()}
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t in enumerate(TEXTS)}
    known = collections.Counter(w for i in range(6) for w in tokens[i])
    known.update(tokens[3])  # that row is there twice
    n, v = sum(known.values()), len(known)
    for i, words in tokens.items():
        base = sum(math.log10((known[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(known[w] > 0 for w in words))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert byte_model.text_scores(empty, F.lit(True)).count() == 0


def test_rare_bytes_keep_their_counts(spark, docs):
    def scores(**how):
        found = byte_model.text_scores(docs, F.col("doc_id") < 6, trie=byte_model.Trie(**how))
        return {r.doc_id: r.score for r in found.where("doc_id is not null").collect()}

    # however few paths are broadcast, all of them count
    assert scores(nodes=10) == pytest.approx(scores())


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_n_best_paths_match_all_paths(vocabulary):
    def every(text):
        if not text:
            return [0.0]
        out = []
        for k in range(1, len(text) + 1):
            edge = vocabulary.edges.get(text[:k])
            if edge or k == 1:
                out += [(edge[1] if edge else vocabulary.unknown) + rest for rest in every(text[k:])]
        return out

    for text in ("the cat, then", "a  b\nc", "naïve 漢▁x"):
        want = sorted(every(" " + text), reverse=True)[:4]
        assert [score for score, _ in pieces.encode(text, vocabulary, 4)] == pytest.approx(want)


def test_long_unbroken_texts(vocabulary):
    """Made-up texts without a space: one letter, base64-like, and characters that mostly have no piece."""
    for text in ("x" * 50_000, "aGVsbG8gd29ybGQ" * 4000, "".join(chr(0x4E00 + i % 3000) for i in range(50_000))):
        found = pieces.encode(text, vocabulary, 3)
        assert {pieces.decode(ids, vocabulary) for _, ids in found} == {text}
        assert len({ids.tobytes() for _, ids in found}) == len(found)
        assert found == sorted(found, key=lambda path: -path[0])


def test_chunks_side_by_side_equal_single_ones(vocabulary):
    chunks = [" then", " thes", " xqzw", "aaaaa", " Café"]
    assert pieces.best_paths_side_by_side(chunks, vocabulary) == [pieces.best_path(c, vocabulary) for c in chunks]


def test_pieces_round_trip(docs, empty, vocabulary):
    got = pieces.segmented(docs, vocabulary)
    assert got.where("not round_trip").count() == 0 and got.count() == docs.count()
    assert pieces.segmented(empty, vocabulary).count() == 0
