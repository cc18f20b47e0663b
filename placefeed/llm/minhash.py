"""MinHash signatures of word shingles, encoded as LSH band keys and an odd sketch.

An odd sketch flips one bit per MinHash sample (Mitzenmacher, Pagh and Pham, 2014). Samples shared
by two texts cancel out when their sketches are XORed, leaving all bits available to count the few
that differ. This makes the estimate precise at high similarity.
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_128_digest

from placefeed.llm.batches import hash_ngrams, find_run_starts, mix64, hash_words

_SKETCH_BITS = 1024
_MIN_SAMPLES = 512
_SHINGLES_PER_CHUNK = 128
# Allowed sketch estimation error for a pair at the threshold, in standard deviations.
_SKETCH_TOLERANCE = 5
# Use the longest bands for which a pair at the threshold is expected to share this fraction.
_SHARED_BANDS = 0.25
_MAX_ROWS_PER_BAND = 32


class MinHasher:
    """Computes signatures for finding text pairs with Jaccard similarity of at least `threshold_percent`.

    A pair exactly at the threshold shares no band with probability at most `false_negative_rate`.
    """

    def __init__(
        self, shingle_words: int, threshold_percent: int, false_negative_rate: float
    ) -> None:
        self.shingle_words = shingle_words
        self.percent = threshold_percent
        similarity = min(threshold_percent, 99) / 100
        self.band_rows = int(
            np.clip(math.log(_SHARED_BANDS, similarity), 1, _MAX_ROWS_PER_BAND)
        )
        self.bands = math.ceil(
            math.log(false_negative_rate, 1 - similarity**self.band_rows)
        )
        self.samples = max(self.bands * self.band_rows, _MIN_SAMPLES)
        self.least_estimate = similarity - _SKETCH_TOLERANCE * self._deviation(
            similarity
        )
        rng = np.random.default_rng(0)
        self._orders = rng.integers(1 << 32, size=self.samples, dtype=np.uint32) | 1
        self._sample_names = np.arange(self.samples, dtype=np.uint64) << 32

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle counts as one."""
        words = hash_words(text and text.lower())
        sorted_hashes = np.sort(hash_ngrams(words, min(self.shingle_words, len(words))))
        return sorted_hashes[find_run_starts(sorted_hashes)]

    def sign(self, text: bytes | None) -> tuple:
        """Return (shingle count, digest, band keys, sketch).

        The last three are None if the text has no shingles.
        """
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        samples = mix64(mix64(self._sample_names | self._minima(shingles)))
        bands = samples[: self.bands * self.band_rows].reshape(self.bands, -1)
        flip_counts = np.bincount(
            (samples % _SKETCH_BITS).astype(np.intp), minlength=_SKETCH_BITS
        )
        sketch = np.packbits(flip_counts & 1).tobytes()
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            bands.sum(axis=1).view(np.int64),
            sketch,
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of `sketch` to each of `other_sketches`.

        All sketches must be packed as 64-bit words.
        """
        hamming_distances = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / _SKETCH_BITS, 1 / _SKETCH_BITS
        )
        return 1 + _SKETCH_BITS / (4 * self.samples) * np.log(parity_bias)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
            hashes = keys[start : start + _SHINGLES_PER_CHUNK] * self._orders
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def _deviation(self, similarity: float) -> float:
        """Return the estimate's standard deviation from sampling error and sketch collisions."""
        load = 8 * self.samples * (1 - similarity) / _SKETCH_BITS
        collision_variance = (
            _SKETCH_BITS * (math.exp(load) - 1 - load) / (4 * self.samples) ** 2
        )
        return math.sqrt(
            similarity * (1 - similarity) / self.samples + collision_variance
        )
