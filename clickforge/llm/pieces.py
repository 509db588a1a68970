"""SentencePiece segmentation with the n best paths, and decoding.

A text is a lattice whose edges are vocabulary pieces. A forward Viterbi pass
gives every position the exact best score of the text before it; an A* search
from the end then uses these scores as its heuristic, so it takes complete
paths off its queue in order of their score and expands nothing in vain.

Pieces never run from a word into the space after it, so the lattice of a
text is a chain of small lattices. Those of a batch of texts are searched side by side and
remembered; the n best paths of a text follow from the chunks whose second
path costs least.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.corpus import documents
from clickforge.llm.fingerprints import text_bytes

MODEL_FILE = "piece_bpe_32k.model"
ROWS_AT_ONCE = 256
REMEMBERED = 400_000
#: Longer chunks are searched one by one.
SIDE_BY_SIDE = 32
NONE = float("-inf")


@dataclass
class Vocabulary:
    """Pieces with their scores; ``bytes_of`` holds what each id decodes to.

    Spaces stand for themselves here, not for U+2581. A character without a
    piece is spelled in UTF-8 bytes at a cost of ``unknown``.
    """

    edges: dict[str, tuple[int, float]]
    byte_ids: dict[int, int]
    bytes_of: list[bytes]
    unknown: float

    def __post_init__(self) -> None:
        # what a string costs as a piece; the start of a longer piece is not one yet
        self.steps = {piece[:k]: NONE for piece in self.edges for k in range(1, len(piece) + 1)}
        self.steps |= {piece: score for piece, (_, score) in self.edges.items()}
        self.longest = max(map(len, self.edges), default=1)
        self.decoded = pa.array(self.bytes_of, pa.binary())
        self.chunks = _chunk_pattern(self.edges)
        self.trie = _Trie(self)
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.others: dict[tuple[str, int], list[tuple[float, bytes]]] = {}


class _Trie:
    """The pieces as a table of steps from node to node, for many chunks at once.

    A step is the number of a node and a character in one integer. Node 0 is the root;
    the last node stands for strings that start no piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        number = {"": 0} | {start: k for k, start in enumerate(vocabulary.steps, 1)}
        steps = sorted((number[start[:-1]] << 21 | ord(start[-1]), k) for start, k in number.items() if start)
        self.step = np.array([step for step, _ in steps] + [-1], np.int64)
        self.to = np.array([k for _, k in steps], np.int64)
        self.score = np.array([NONE, *vocabulary.steps.values()])
        self.piece = np.array([-1, *(vocabulary.edges.get(start, (-1,))[0] for start in vocabulary.steps)], np.int32)

    def follow(self, node: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the steps exist, and where those lead."""
        wanted = node << 21 | character
        at = np.searchsorted(self.step[:-1], wanted)
        exists = np.flatnonzero(self.step[at] == wanted)
        return exists, self.to[at[exists]]


def _chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Splits a text only where no piece can reach across.

    Candidates are the place before a space or a punctuation mark that follows
    a word character, and both sides of a line feed.
    """
    inner = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
    if any(pair[1] == " " and pair[0] != " " for pair in inner):
        return re.compile(r"(?s).+")
    line = "" if any("\n" in pair for pair in inner) else "\n"
    marks = "".join(re.escape(m) for m in ".,;:!?" if not any(
        pair[1] == m and re.match(r"\w", pair[0]) for pair in inner))
    if not marks:
        return re.compile(rf"{line or ' +'}| *[^ {line}]+| +")
    return re.compile(
        rf"{line or ' +'}|(?: *[^ {line}]| +)(?:[^ {line}{marks}]|(?<!\w)[{marks}])*")


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    edges, byte_ids, bytes_of, lowest = {}, {}, [], 0.0
    for i in range(model.vocab_size()):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            bytes_of.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            bytes_of.append(b"")
        else:
            spaced = piece.replace("▁", " ")
            edges[spaced] = (i, score)
            bytes_of.append(spaced.encode())
            lowest = min(lowest, score if score > -1e8 else 0.0)
    if len(byte_ids) < 256:
        raise ValueError("the model has no byte pieces, so some texts could not be decoded")
    return Vocabulary(edges, byte_ids, bytes_of, lowest - 10)


def _into(chunk: str, at: int, vocabulary: Vocabulary) -> Iterator[tuple[int, float, tuple[int, ...]]]:
    """The lattice edges that end at position ``at``: start, score and ids."""
    for start in range(at - 1, max(at - vocabulary.longest, 0) - 1, -1):
        edge = vocabulary.edges.get(chunk[start:at])
        if edge is not None:
            yield start, edge[1], (edge[0],)
        elif start == at - 1:
            yield start, vocabulary.unknown, tuple(vocabulary.byte_ids[b] for b in chunk[start].encode())


def best_scores(chunk: str, vocabulary: Vocabulary) -> tuple[list[float], list[float], list[int]]:
    """Forward Viterbi: per position its best score, its second-best and where the best came from."""
    edges, step, size = vocabulary.edges, vocabulary.steps.get, len(chunk)
    best = [0.0] + [NONE] * size
    second = [NONE] * (size + 1)
    came = [0] * (size + 1)
    for i in range(size):
        so_far = best[i]
        if chunk[i] not in edges:
            score = so_far + vocabulary.unknown
            if score > best[i + 1]:
                second[i + 1], best[i + 1], came[i + 1] = best[i + 1], score, i
            elif score > second[i + 1]:
                second[i + 1] = score
        for j in range(i + 1, size + 1):
            cost = step(chunk[i:j])
            if cost is None:
                break
            score = so_far + cost
            if score > best[j]:
                second[j], best[j], came[j] = best[j], score, i
            elif score > second[j]:
                second[j] = score
    return best, second, came


def _packed(path: Iterable[tuple[int, ...]]) -> bytes:
    """Ids as 32-bit integers, so that paths are joined as bytes."""
    return array("i", chain.from_iterable(path)).tobytes()


def best_path(chunk: str, vocabulary: Vocabulary) -> tuple[bytes, float, float]:
    """The packed ids of the best segmentation, its score and how much less the second-best has.

    The second-best path leaves the best one at a single position, so the
    smallest loss over the positions of the best path is its distance.
    """
    best, second, came = best_scores(chunk, vocabulary)
    at, gap, path = len(chunk), float("inf"), []
    while at:
        start = came[at]
        edge = vocabulary.edges.get(chunk[start:at])
        path.append((edge[0],) if edge else tuple(vocabulary.byte_ids[b] for b in chunk[start].encode()))
        gap = min(gap, best[at] - second[at])
        at = start
    return _packed(reversed(path)), best[-1], gap


def best_paths_side_by_side(chunks: list[str], vocabulary: Vocabulary) -> list[tuple[bytes, float, float]]:
    """What ``best_path`` finds, for chunks of equal length whose characters are all pieces."""
    trie, many, size = vocabulary.trie, len(chunks), len(chunks[0])
    text = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).reshape(many, size).T.astype(np.int64)
    best, second = np.full((size + 1, many), NONE), np.full((size + 1, many), NONE)
    best[0] = 0.0
    came, piece = np.zeros((size + 1, many), np.int32), np.zeros((size + 1, many), np.int32)
    for i in range(size):
        row, node = np.arange(many), np.zeros(many, np.int64)
        for j in range(i + 1, size + 1):
            exists, node = trie.follow(node, text[j - 1, row])
            row = row[exists]
            if not len(row):
                break
            score, old = best[i, row] + trie.score[node], best[j, row]
            better = score > old
            second[j, row] = np.where(better, old, np.maximum(second[j, row], score))
            won = row[better]
            best[j, won], came[j, won], piece[j, won] = score[better], i, trie.piece[node[better]]
    row, at = np.arange(many), np.full(many, size)
    gap, n_ids, ids = np.full(many, np.inf), np.zeros(many, np.int64), np.zeros((many, size), np.int32)
    while len(row):
        here = at[row]
        gap[row] = np.minimum(gap[row], best[here, row] - second[here, row])
        n_ids[row] += 1
        ids[row, size - n_ids[row]] = piece[here, row]
        at[row] = came[here, row]
        row = row[at[row] > 0]
    return [(path[size - n:].tobytes(), score, less)
            for path, n, score, less in zip(ids, n_ids.tolist(), best[size].tolist(), gap.tolist())]


def learn(chunks: Iterable[str], vocabulary: Vocabulary) -> None:
    """Search the lattices of new chunks and remember their best paths."""
    by_size: dict[int, list[str]] = {}
    for chunk in chunks:
        if len(chunk) <= SIDE_BY_SIDE and vocabulary.edges.keys() >= set(chunk):
            by_size.setdefault(len(chunk), []).append(chunk)
        else:
            vocabulary.known[chunk] = best_path(chunk, vocabulary)
    for same in by_size.values():
        vocabulary.known.update(zip(same, best_paths_side_by_side(same, vocabulary)))


def best_paths(chunk: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` highest-scoring segmentations of ``chunk``, best first (A* from the end).

    The n best paths pass a position at most n times, so it is left at most n times. Of equally good
    paths, the one begun last is followed first.
    """
    best = best_scores(chunk, vocabulary)[0]
    order, found, left = count(), [], [0] * (len(chunk) + 1)
    queue = [(-best[-1], 0, len(chunk), 0.0, None)]
    while queue and len(found) < n:
        _, _, at, score, path = heapq.heappop(queue)
        if at == 0:
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((score, tuple(ids)))
            continue
        left[at] += 1
        if left[at] > n:
            continue
        for start, cost, ids in _into(chunk, at, vocabulary):
            total = score + cost
            heapq.heappush(queue, (-(total + best[start]), -next(order), start, total, (ids, path)))
    return found


def other_paths(chunk: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, bytes]]:
    """The ``n - 1`` paths that follow the best one: how much less they score, and their packed ids."""
    found = vocabulary.others.get((chunk, n))
    if found is None:
        top, score, _ = vocabulary.known[chunk]
        paths = ((score - other, _packed([ids])) for other, ids in best_paths(chunk, vocabulary, n))
        found = vocabulary.others[chunk, n] = [path for path in paths if path[1] != top][: n - 1]
    return found


def encode(text: str | None, vocabulary: Vocabulary, n: int) -> list[tuple[float, np.ndarray]]:
    """The ``n`` best segmentations of a whole text; none for a null or empty text."""
    return next(encode_all([text], vocabulary, n))


def encode_all(texts: list[str | None], vocabulary: Vocabulary, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
    """The ``n`` best segmentations of each text."""
    known = vocabulary.known
    if len(known) > REMEMBERED:
        known.clear()
        vocabulary.others.clear()
    split = [vocabulary.chunks.findall(" " + text) if text else [] for text in texts]
    learn(set(chain.from_iterable(split)).difference(known), vocabulary)
    for chunks in split:
        yield _joined(chunks, vocabulary, n) if chunks else []


def _joined(chunks: list[str], vocabulary: Vocabulary, n: int) -> list[tuple[float, np.ndarray]]:
    parts = list(map(vocabulary.known.__getitem__, chunks))
    # the k-th best text changes at most the k - 1 chunks with the smallest gaps
    gaps = list(map(itemgetter(2), parts))
    nearest = [gaps.index(min(gaps))] if n == 2 else heapq.nsmallest(
        n - 1, range(len(parts)), key=gaps.__getitem__)
    changes: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
    for at in nearest:
        others = [(0.0, None), *other_paths(chunks[at], vocabulary, n)]
        changes = heapq.nsmallest(n, (
            (cost + less, made | {at: ids} if ids else made) for cost, made in changes for less, ids in others
        ), key=itemgetter(0))
    top, ids, out = sum(map(itemgetter(1), parts)), list(map(itemgetter(0), parts)), []
    for cost, made in changes:
        path = ids.copy() if made else ids
        for at, other in made.items():
            path[at] = other
        out.append((top - cost, np.frombuffer(b"".join(path), np.int32)))
    return out


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a list of ids, without the space that encoding puts first."""
    data, _ = text_bytes(vocabulary.decoded.take(pa.array(ids, pa.int32())))
    return data.tobytes().decode("utf-8", "replace")[1:]


def segmented(docs: DataFrame, vocabulary: Vocabulary, n: int = 2, text: str = "text") -> DataFrame:
    """Add the ``n`` best segmentations of every text to ``docs``.

    New columns: ``n_tokens`` of the best path, ``segmentations`` (an array of
    ``score, ids``, best first) and ``round_trip``, whether the best path
    decodes to the text. Null and empty texts have no segmentation and count
    as round trips. Texts are read whole; repeated rows stay repeated rows.
    """
    added = ("n_tokens int, segmentations array<struct<score: double, ids: array<int>>>,"
             " round_trip boolean")
    clash = {"n_tokens", "segmentations", "round_trip"} & set(docs.columns)
    if clash:
        raise ValueError(f"docs already has {sorted(clash)}")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
                ids, scores, ends, paths, tokens, same = [], [], [0], [0], [], []
                for body, found in zip(texts, encode_all(texts, vocabulary, n)):
                    for score, path in found:
                        scores.append(score)
                        ids.append(path)
                        ends.append(ends[-1] + len(path))
                    paths.append(len(scores))
                    tokens.append(len(found[0][1]) if found else 0)
                    same.append(not found or decode(found[0][1], vocabulary) == body)
                flat = pa.array(np.concatenate(ids) if ids else [], pa.int32())
                each = pa.StructArray.from_arrays(
                    [pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                    names=["score", "ids"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(tokens, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(paths, pa.int32()), each), pa.array(same)],
                    names=[*batch.schema.names, "n_tokens", "segmentations", "round_trip"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode_batches, f"{fields}, {added}")


def piece_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The two best segmentations of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, MODEL_FILE))
    return segmented(documents(spark, data_dir).select("doc_id", "text"), vocabulary).drop("text")
