"""Word shingles of texts as 64-bit hashes, and their MinHash samples."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)
#: Shingles that are hashed with all sample functions at once.
CHUNK = 8192


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters without white space (space, tab to carriage return), with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in text order; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k:k + count]) * MIX
        total ^= total >> np.uint64(29)
    total *= SCRAMBLE
    return total ^ total >> np.uint64(32)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes. A text of fewer words is one shingle as a whole; one without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def sample_factors(count: int) -> np.ndarray:
    """Odd factors of ``count`` hash functions, the same in every process."""
    return np.random.default_rng(2718).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), CHUNK):
        np.minimum(least, (factors[:, None] * shingles[None, k:k + CHUNK]).min(axis=1), out=least)
    return least
