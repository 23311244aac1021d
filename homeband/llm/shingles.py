"""Word shingle sets and their MinHash signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from homeband.llm.batches import (
    Tokens,
    sizes_to_offsets,
    hash_strings,
    map_texts,
    splitmix64,
)

SKETCH_BITS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings for near-duplicate detection.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    A signature has ``coordinates`` MinHash values. ``miss_rate`` is the accepted false negative rate of the signature
    filter for a pair exactly at the threshold; the rate drops steeply for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.coordinates < 64
            or self.coordinates % 64
        ):
            raise ValueError(
                "Expected a width of 1 or more, a threshold in (0, 1] and a multiple of 64 coordinates."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def least_collisions(self) -> int:
        """The number of MinHash collisions required of a candidate pair, set as high as ``miss_rate`` allows."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def shingles(self, text: Column) -> Column:
        """Return the distinct 64-bit shingle hashes of ``text`` after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
        """
        return map_texts(text, self._shingle_sets, "shingles array<bigint>").shingles

    def signature(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``fingerprint``, MinHash ``minima`` and their ``sketch``.

        The sketch stores the low bits of each MinHash value as bit planes: element ``b`` of each group of
        ``SKETCH_BITS`` holds bit ``b`` of 64 values. All fields except ``n_shingles`` are null for an empty set.
        """
        schema = "n_shingles bigint, fingerprint binary, minima array<int>, sketch array<bigint>"
        return map_texts(text, self._signatures, schema)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Tokens.split(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.ids]
        counts = words.counts
        # Zero-pad after each text so that a short one fills a window without overlapping the next text.
        padded = np.zeros(len(word_hashes) + self.width * (len(counts) + 1), np.uint64)
        padded[np.arange(len(word_hashes)) + self.width * words.owners] = word_hashes
        hashes = np.zeros(len(padded) - self.width, np.uint64)
        for shift in range(self.width):
            hashes = splitmix64(hashes + padded[shift : shift + len(hashes)])
        starts = words.bounds[:-1] + self.width * np.arange(len(counts))
        ends = starts + np.maximum(counts - self.width + 1, counts > 0)
        return [
            _deduplicate_sorted(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _shingle_sets(self, texts: pa.Array) -> dict:
        return {"shingles": [shingles.view(np.int64) for shingles in self._sets(texts)]}

    def _signatures(self, texts: pa.Array) -> dict:
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles = np.concatenate(shingle_sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.coordinates, dtype=np.uint64
        )
        min_hashes = np.zeros((len(shingle_sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers | np.uint64(1)):
            min_hashes[sizes > 0, coordinate] = np.minimum.reduceat(
                all_shingles * multiplier, starts
            )
        minima = splitmix64(min_hashes).astype(np.uint32).view(np.int32)
        bits = (
            minima.reshape(len(shingle_sets), -1, 1, 64)
            >> np.arange(SKETCH_BITS).reshape(-1, 1)
            & 1
        )
        sketch = np.packbits(bits, axis=3).view(np.int64).reshape(len(shingle_sets), -1)
        fields = {
            "fingerprint": map(xxhash.xxh3_128_digest, shingle_sets),
            "minima": minima,
            "sketch": sketch,
        }
        masked = {
            name: [value if size else None for value, size in zip(fields[name], sizes)]
            for name in fields
        }
        return {"n_shingles": sizes, **masked}


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
