"""Words and word shingles of whole texts as 64-bit hashes, a batch of documents at a time.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for at least n positions."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        _POWERS[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _POWERS[0], _POWERS[1]


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents holding about CHUNK_BYTES of text each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or b"")
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each document's first word (one more at the end)."""
    data = np.frombuffer(b"\n" + b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    is_word = _WORD_BYTE[data]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    up, down = _powers(len(data))
    total = np.cumsum(_VALUES[data] * up[: len(data)])
    hashes = mix((total[end - 1] - total[begin - 1]) * down[begin])
    starts = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingles of `width` words, sorted; shorter texts are one shingle, blank ones none."""
    for a, b in chunks(texts):
        hashes, first = word_hashes(texts[a:b])
        rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            rolled = mix(rolled ^ hashes[k: k + len(rolled)]) + np.uint64(k)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= width:
                yield np.unique(rolled[lo: hi - width + 1])
            elif hi > lo:
                short = np.uint64(hi - lo)
                for h in hashes[lo:hi]:
                    short = mix(np.array([short ^ h]))[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
