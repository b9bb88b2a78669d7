"""Words, hashed shingles and MinHash signatures of whole texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_KEPT = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 16_384


def words(text: bytes | None) -> list[bytes]:
    """Runs of anything but space, tab and line breaks (0x09-0x0D), with A-Z lower-cased."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes by word; forgets all words once it holds too many, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words in text order; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    runs = np.zeros(last, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + last]) * _MIX
        runs ^= runs >> np.uint64(29)
    return runs


def multipliers(count: int, seed: int = 7) -> np.ndarray:
    """Odd 32-bit factors; each orders hashed shingles in another way."""
    return np.random.default_rng(seed).integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minimal_shingles(members: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor, the shingle that comes first in its order."""
    best = np.full(len(factors), 2**32 - 1, np.uint32)
    found = np.repeat(members[:1], len(factors))
    rows = np.arange(len(factors))
    for start in range(0, len(members), _CHUNK):
        part = members[start : start + _CHUNK]
        order = factors[:, None] * (part >> np.uint64(32)).astype(np.uint32)[None, :]
        at = order.argmin(axis=1)
        low = order[rows, at]
        better = low < best
        best[better] = low[better]
        found[better] = part[at[better]]
    return found
