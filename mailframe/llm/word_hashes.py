"""Hash all words of a batch of texts at once."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
LONGEST = 64
_POWERS = np.array([pow(_FACTOR, k + 1, 1 << 64) for k in range(LONGEST)], dtype=np.uint64)


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(joined bytes, positions of all word bytes, bytes per word, words per text); bytes up to the blank separate words."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    inside = data > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, np.flatnonzero(inside), ends - starts, np.diff(np.searchsorted(starts, edges + 1))


def hash_split(data: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of every word; bytes beyond the 64th of a word share their weight with earlier ones."""
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(at)) - np.repeat(first, lengths)
    hashes = np.add.reduceat(data[at].astype(np.uint64) * _POWERS[place % LONGEST], first)
    return hashes ^ (hashes >> np.uint64(29))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words of each text)."""
    data, at, lengths, counts = split_words(texts)
    return hash_split(data, at, lengths), counts
