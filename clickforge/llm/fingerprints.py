"""64-bit fingerprints of words and of runs of words, for whole batches of texts.

The bytes of a batch are hashed as one array: a running sum of ``byte * B**i``
modulo 2**64 gives every word's polynomial hash from its two ends, which is
then mixed. Equal words have equal fingerprints wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of ``x`` (a SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offset of each text (one more than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word and, per text, the number of the first word (one more than texts)."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    starts = ~gap[1:-1] & gap[:-2]
    ends = ~gap[1:-1] & gap[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = ~gap[1:-1][inner]
    ends[inner - 1] = ~gap[1:-1][inner - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A fingerprint of each string of bytes ``data[begin:end]``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=total[1:])
    return mixed((total[end] - total[begin]) * powers(_INVERSE, len(data))[begin])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint per word of all texts and the word offsets of each text."""
    data, offsets = text_bytes(texts)
    begin, end, words = word_spans(data, offsets)
    if not len(begin):
        return np.zeros(0, np.uint64), words
    return span_hashes(lower_case(data) if lower else data, begin, end), words


def run_hashes(words: np.ndarray, length: int, salt: int = 1) -> np.ndarray:
    """A fingerprint of the ``length`` words from each position on (shorter by ``length - 1``)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out ^ words[k : k + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mixed(out, salt)


def range_hashes(units: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int = 2) -> np.ndarray:
    """A fingerprint of each run ``units[start:end]``, whatever its length."""
    total = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(_BASE, len(units)), out=total[1:])
    value = (total[end] - total[start]) * powers(_INVERSE, len(units) + 1)[start]
    return mixed(value ^ mixed((end - start).astype(np.uint64)), salt)


def slide(x: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` over ``x[i : i + width]`` for each i that has so many items."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = choose(x[:-step], x[step:])
        done += step
    return x


def anchors(units: np.ndarray, offsets: np.ndarray, word: int, window: int) -> np.ndarray:
    """Positions chosen by content so that equal windows hold them at equal places.

    Every run of ``window`` units of one text holds at least one anchor: the
    start of its run of ``word`` units with the smallest fingerprint. About
    ``2 / (window - word + 2)`` of all positions are anchors.
    """
    width = window - word + 1
    if len(units) < window:
        return np.zeros(0, np.int64)
    place = np.arange(len(units) - word + 1)
    value = range_hashes(units, place, place + word) | np.uint64(1)
    least = slide(value, width, np.minimum)
    last = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - window
    least[np.arange(len(least)) > last] = 0  # windows that leave their text choose nothing
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(slide(np.concatenate([edge, least, edge]), width, np.maximum) == value)
