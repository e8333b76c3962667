"""Sets of word shingles as 64-bit hashes, and their min-max signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in a text.

    A-Z count as lower case; words are cut at ASCII white space.  A text of
    fewer words gives one hash of all its words; one without words, none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = _scramble(mixed + hashes[i:len(words) - size + 1 + i] * _MIX[i % len(_MIX)])
    return np.unique(mixed)


def fingerprint(shingles: np.ndarray) -> bytes:
    """128-bit digest of a whole set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class MinMaxBands:
    """Band keys from the least and the greatest value of a set under each permutation.

    One evaluation of a permutation gives two signature values.  A band takes
    either minima or maxima, of ``rows`` different permutations, so its values
    are independent.
    """

    def __init__(self, permutations: int, rows: int, seed: int = 20):
        if permutations % rows:
            raise ValueError("permutations must fill whole bands")
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**63, permutations, np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = draw.integers(0, 2**64, permutations, np.uint64)
        self.rows = rows

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Minima of all permutations, then their maxima."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        most = np.zeros(len(self.factors), np.uint64)
        for start in range(0, len(shingles), 4_096):
            values = self.factors[:, None] * shingles[start:start + 4_096] + self.offsets[:, None]
            np.minimum(least, values.min(axis=1), out=least)
            np.maximum(most, values.max(axis=1), out=most)
        return np.concatenate([least, most])

    def marks(self, signature: np.ndarray) -> np.ndarray:
        """One byte per signature value, to estimate how alike two sets are."""
        return (_scramble(signature) >> np.uint64(56)).astype(np.uint8)

    def keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band of a signature."""
        bands = signature.reshape(-1, self.rows)
        key = np.arange(len(bands), dtype=np.uint64)
        for i in range(self.rows):
            key = _scramble(key * _MIX[0] + bands[:, i])
        return key
