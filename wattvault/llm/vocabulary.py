"""A byte-level BPE vocabulary and vectorized merging of pre-tokenized text pieces."""

import base64
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wattvault.llm.batches import to_list_array, sizes_to_offsets

# Pre-tokenization pattern of the public 50k vocabularies, applied before any bytes are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A trained vocabulary.

    Attributes:
        tokens: The bytes of each token. A token's index is both its id and its merge rank.
        pattern: The pre-tokenization regex. It must not contain groups or lookbehinds.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file with a Base64 token and rank per line. Unused ranks decode to empty bytes."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)), pattern
        )


class Merges(NamedTuple):
    """A BPE merge table that maps token pairs to the token formed by concatenating them.

    Attributes:
        of_byte: The token id of each single byte.
        pairs: The two ids of each mergeable pair, packed into one integer.
        merged: The merged token id of each pair, followed by a sentinel for unmergeable pairs.
    """

    of_byte: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Merges":
        """Build the merge table of a vocabulary, which must have a token for every byte."""
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(pairs), dtype=np.int64),
            np.array([*pairs.values(), _NO_MERGE], dtype=np.int32),
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode non-empty pieces as lists of token ids.

        Each pass merges all occurrences of the lowest-ranked pair in each piece, from left to
        right. Pieces with no merges left are excluded from later passes.
        """
        piece_bytes = pieces.cast(pa.binary()).to_pylist()
        ids = self.of_byte[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        sizes = np.fromiter(map(len, piece_bytes), np.int64, len(piece_bytes))
        row_ids = np.arange(len(piece_bytes))
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        changed = np.arange(len(ids) - 1)
        finished = [(row_ids[:0], sizes[:0], ids[:0])]
        while len(row_ids):
            offsets = sizes_to_offsets(sizes)
            ranks[changed] = self._rank(ids[changed], ids[changed + 1])
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, sizes)
            active = target_ranks != _NO_MERGE
            finished.append((row_ids[done], sizes[done], ids[~active]))

            merge_positions = _drop_overlapping_positions(
                np.flatnonzero((ranks == target_ranks) & active)
            )
            ids[merge_positions] = ranks[merge_positions]
            active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            sizes = sizes - np.diff(np.searchsorted(merge_positions, offsets))
            ids = ids[active]
            ranks = ranks[active]
            row_ids = row_ids[~done]
            sizes = sizes[~done]
            changed = np.flatnonzero(ranks[:-1] < 0)
        row_ids, sizes, ids = map(np.concatenate, zip(*finished))
        return to_list_array(ids.astype(np.int32), sizes).take(np.argsort(row_ids))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer(left << 32 | right)]


class PieceCache:
    """Caches the token ids of the first pieces a task encodes, since most of them recur."""

    def __init__(self, capacity: int = 300_000):
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, pieces: pa.Array, merges: Merges) -> pa.ListArray:
        """Encode distinct pieces, passing only the cache misses to ``merges.encode``."""
        cache_indices = pc.index_in(pieces, self._pieces)
        is_miss = cache_indices.is_null()
        misses = pieces.filter(is_miss)
        ids = pa.concat_arrays([self._ids, merges.encode(misses)])
        new_indices = pa.array(np.arange(len(self._ids), len(ids), dtype=np.int32))
        if len(ids) <= self._capacity:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return ids.take(pc.replace_with_mask(cache_indices, is_miss, new_indices))


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]
