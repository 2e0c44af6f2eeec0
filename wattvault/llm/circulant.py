"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash uses only two: the first
permutes the set, and successive circular shifts of the second generate all the coordinates. An
element's values across all shifts therefore form one contiguous slice of a lookup table.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wattvault.llm.batches import (
    to_numpy_arrays,
    combine_hashes,
    hash_words,
    sorted_distinct,
)

SIGNATURE_LENGTH = 256
MAX_FALSE_NEGATIVE_RATE = 1e-5
"""Maximum probability that two sets exactly at the similarity threshold share no LSH band."""

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle. A null text or one without
    words yields none.
    """
    sets = []
    for words in to_numpy_arrays(
        hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    ):
        width = min(shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = combine_hashes(hashes, words[offset : offset + len(hashes)])
        sets.append(sorted_distinct(hashes))
    return sets


def rows_per_band(threshold: float) -> int:
    """Return the largest band size (fewest false positives) within ``MAX_FALSE_NEGATIVE_RATE``."""
    band_sizes = range(1, SIGNATURE_LENGTH + 1)
    valid_sizes = [
        size
        for size in band_sizes
        if (1 - threshold**size) ** (SIGNATURE_LENGTH // size)
        <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not valid_sizes or threshold > 1:
        raise ValueError(f"no banding finds pairs with a similarity of {threshold}")
    return max(valid_sizes)


class CirculantMinHash(NamedTuple):
    """The initial (``scatter``) and circulant (``circle``) permutations of C-MinHash.

    ``circle`` is padded with its leading values so that shifts can wrap around.
    """

    scatter: np.ndarray
    circle: np.ndarray

    @classmethod
    def draw(cls, seed: int = 0) -> "CirculantMinHash":
        """Generate both permutations deterministically from ``seed``."""
        rng = np.random.default_rng(seed)
        universe = np.arange(2**_UNIVERSE_BITS, dtype=np.int32)
        initial = rng.permutation(universe)
        circulant = rng.permutation(universe)
        return cls(
            initial, np.concatenate([circulant, circulant[: SIGNATURE_LENGTH - 1]])
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per set."""
        shifts = sliding_window_view(self.circle, SIGNATURE_LENGTH)
        signatures = np.full((len(sets), SIGNATURE_LENGTH), 2**_UNIVERSE_BITS, np.int32)
        for signature, shingles in zip(signatures, sets):
            indices = self.scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
                values = shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def buckets(self, sets: list[np.ndarray], band_size: int) -> np.ndarray:
        """Compute each set's LSH bucket keys by hashing every band together with its index."""
        n_bands = SIGNATURE_LENGTH // band_size
        bands = self.signatures(sets)[:, : n_bands * band_size].reshape(
            len(sets), n_bands, band_size
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(band_size):
            keys = combine_hashes(keys, bands[:, :, row].astype(np.uint64))
        return keys.view(np.int64)
