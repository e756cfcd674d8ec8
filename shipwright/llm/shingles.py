"""Sketches and similarity of texts as sequences of five-word shingles.

Shingles are labelled by occurrence, so the second time that a text says the same five
words counts as another shingle. The similarity of two texts is the number of labelled shingles that
they share in the same order, over the number in either: 1 for equal word sequences, and
Jaccard's coefficient where nothing has moved.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

import numpy as np

WORDS, SIMILAR = 5, 0.8
#: Independent sketches per text, and the shingles that each samples. Two texts at the least similarity agree in a
#: sketch with a chance of 0.8 ** 4, so all 20 miss such a pair three times in 100,000.
SKETCHES, SAMPLE = 20, 4
#: Different shingles that are counted at a time.
WIDTH = 1024

_RNG = np.random.default_rng(5)
_WORD = _RNG.integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = _RNG.integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 1 << 63, SAMPLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def labelled_shingles(text: str) -> np.ndarray:
    """64-bit hashes of the text's shingles in order, each labelled by how often it came before.

    A text of fewer than five words is one shingle.
    """
    words = text.encode().split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    if len(codes) < WORDS:
        codes = np.append(np.zeros(WORDS - len(codes), np.uint64), codes)
    n = len(codes) - WORDS + 1
    x = np.zeros(n, np.uint64)
    for k in range(WORDS):
        x = mixed(x + codes[k:k + n] * _WORD[k])
    order = np.argsort(x, kind="stable")
    ranked = x[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    if len(first) == n:
        return x
    label = np.empty(n, np.uint64)
    label[order] = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return np.where(label > 0, mixed(x + label), x)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """Each sketch: the shingles that come first in a random order, hashed in the order of the text."""
    out = np.empty(SKETCHES, np.uint64)
    for k in range(SKETCHES):
        x = shingles * _ORDER[k]
        at = np.sort(np.argpartition(x, SAMPLE)[:SAMPLE]) if len(x) > SAMPLE else np.arange(len(x))
        out[k] = (mixed(shingles[at] + _ORDER[k]) * _PLACE[:len(at)]).sum(dtype=np.uint64)
    return out


def shared(shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` shares with each of ``right``, in whatever order; both number the texts in ``shingles``."""
    text = np.repeat(np.arange(len(shingles)), [len(x) for x in shingles])
    _, column, held = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    several = held[column] > 1  # a shingle of one text is shared by none
    text, column = text[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    found = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((held > 1).sum()), WIDTH):
        now = slice(*np.searchsorted(column, [start, start + WIDTH]))
        has = np.zeros((len(shingles), WIDTH), np.float32)
        has[text[now], column[now] - start] = 1
        found += has[left] @ has[right].T
    return found


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Shingles shared in order over shingles in either, or 0.0 if under ``least``.

    Aligns within a band: in texts that are similar enough, no shared shingle can be further from its
    place than the number of shingles which may go unmatched.
    """
    n = len(a) + len(b)
    needed = int(np.ceil(least * n / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = abs(i - j) <= n - 2 * needed
    i, j = i[near], j[near]
    if len(i) < needed:
        return 0.0
    places = j[np.argsort(i)]
    common = len(places)
    if (np.diff(places) < 0).any():
        ends: list[int] = []  # of the rising runs of each length: the least last place
        for p in places.tolist():
            at = bisect_left(ends, p)
            ends[at:at + 1] = [p]
        common = len(ends)
    return common / (n - common) if common >= needed else 0.0
