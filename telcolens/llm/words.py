"""Hashes of the words and shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype="u8")
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z as a-z
PLACES = _random.integers(0, 2**64, 16, dtype="u8") | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
BYTES_AT_ONCE = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "u8")

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BYTES_AT_ONCE)
            steps = np.full(n, BASE, "u8"), np.full(n, pow(BASE, -1, 2**64), "u8")
            for s in steps:
                s[0] = 1
                np.multiply.accumulate(s, out=s)
            self.up, self.down = steps
        return self.up, self.down


_powers = _Powers()


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are no white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, A-Z taken as a-z."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def in_chunks(texts: list[bytes], limit: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `limit` bytes; a longer text is alone."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)


def text_words(texts: list[bytes], limit: int = BYTES_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: word hashes, starts and ends (in the chunk's bytes), and where each text's words begin."""
    for a, b in in_chunks(texts, limit):
        data = np.frombuffer(b"\n".join(texts[a:b]), "u1")
        starts, ends = word_spans(data)
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts[a:b])])
        yield hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of `words` words.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    for hashes, _, _, first in text_words(texts):
        n = max(0, len(hashes) - words + 1)
        joined = np.zeros(n, "u8")
        for k in range(words):
            joined += hashes[k : k + n] * PLACES[k]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, "u8")
