"""Shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)
# Shingles per block, sized to stay in the CPU cache while every hash function is applied.
_BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and similarity checks for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two sets are near
    duplicates if their Jaccard similarity is at least ``threshold``. With the default bands, the
    false negative rate is about one in a million at exactly 0.8, and far lower for closer pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        if (1 - self.threshold**self.band_rows) ** self.bands > 0.01:
            raise ValueError(
                "these bands would overlook many links; take more or shorter ones"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def are_linked(self, left: set, right: set) -> bool:
        """Check the exact Jaccard similarity against the threshold, using integer arithmetic."""
        return self.suffices(len(left & right), len(left) + len(right))

    def suffices(self, overlap: int | np.ndarray, total_size: int | np.ndarray):
        numerator, denominator = self._ratio
        return (overlap > 0) & (
            denominator * overlap >= numerator * (total_size - overlap)
        )

    def may_be_linked(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prefilter by signature, allowing up to five standard deviations below the threshold."""
        stddev = math.sqrt(self.hashes * self.threshold * (1 - self.threshold))
        match_counts = np.count_nonzero(candidates == signature, axis=1)
        return match_counts >= math.floor(self.hashes * self.threshold - 5 * stddev)

    def sign(self, texts: list[bytes]) -> tuple[np.ndarray, list, list, list]:
        """Return each text's shingle count, shingle set digest, signature and LSH band keys.

        Signatures keep one byte per min-hash. The resulting collisions only add false positives.
        """
        shingle_sets = [self.hashed_shingles(text) for text in texts]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        text_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        min_hashes = self._minima(
            np.concatenate(shingle_sets), text_ids, len(shingle_sets)
        )
        band_keys = np.tile(
            np.arange(self.bands, dtype=np.uint64), (len(shingle_sets), 1)
        )
        for row in range(self.band_rows):
            band_keys = _combine_hashes(band_keys, min_hashes[:, row :: self.band_rows])
        digests = [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        signatures = [row.tobytes() for row in min_hashes.astype(np.uint8)]
        return sizes, digests, signatures, list(band_keys.view(np.int64))

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles]
        for i in range(1, width):
            hashes = _combine_hashes(hashes, word_hashes[i : i + n_shingles])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _minima(
        self, shingles: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return each text's minimum value under each multiply-add-shift hash function."""
        rng = np.random.default_rng(self.seed)
        coefficients = rng.integers(0, 1 << 64, (self.hashes, 2), np.uint64)
        min_hashes = np.full((n_texts, self.hashes), ~np.uint64(0))
        for start in range(0, len(shingles), _BLOCK_SIZE):
            block = shingles[start : start + _BLOCK_SIZE] >> _HASH_SHIFT
            ids, offsets = np.unique(
                text_ids[start : start + _BLOCK_SIZE], return_index=True
            )
            block_minima = [
                np.minimum.reduceat(block * a + b, offsets) for a, b in coefficients
            ]
            min_hashes[ids] = np.minimum(min_hashes[ids], np.transpose(block_minima))
        return min_hashes >> _HASH_SHIFT


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> _HASH_SHIFT)) * _HASH_MULTIPLIER + right
