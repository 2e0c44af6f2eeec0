"""Extract hashed word n-gram and skip-gram features from a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wattvault.llm.batches import (
    to_list_array,
    combine_hashes,
    flat_map_distinct,
    hash_words,
    list_sizes,
    sorted_distinct,
)

# Relative word offsets of each feature type: unigram, bigram and skip-gram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
STEM_CHARS = 5
"""Longer words also emit a prefix of this length, so that inflected forms share a feature."""


def hash_features(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit feature hashes of each text, including duplicates."""
    row_ids, features = map(np.concatenate, zip(*_feature_occurrences(texts)))
    features_by_row = features[np.argsort(row_ids, kind="stable")]
    return to_list_array(features_by_row, np.bincount(row_ids, minlength=len(texts)))


def known_feature_indices(texts: pa.Array, known_features: pd.Index) -> pa.ListArray:
    """Return the distinct indices in ``known_features`` of each text's features."""
    matches = []
    for row_ids, features in _feature_occurrences(texts):
        indices = known_features.get_indexer(features)
        matches.append(row_ids[indices >= 0] << 32 | indices[indices >= 0])
    pairs = sorted_distinct(np.concatenate(matches))
    return to_list_array(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
    )


def _feature_occurrences(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row ids, feature hashes) for the stems and for each n-gram type.

    Words are lowercased runs of letters and digits.
    """

    def split_words(tokens: pa.Array) -> pa.ListArray:
        return pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")

    def hash_words_and_stems(tokens: pa.Array) -> pa.ListArray:
        terms = split_words(tokens)
        prefixes = pc.utf8_slice_codeunits(terms.flatten(), 0, STEM_CHARS)
        terms, prefixes = hash_words(terms), hash_words(
            to_list_array(prefixes, list_sizes(terms))
        )
        pairs = pa.StructArray.from_arrays(
            [terms.flatten(), prefixes.flatten()], ["word", "stem"]
        )
        return to_list_array(pairs, list_sizes(terms))

    hashed_texts = flat_map_distinct(
        pc.ascii_split_whitespace(texts), hash_words_and_stems
    )
    words, stems = (hashes.to_numpy() for hashes in hashed_texts.flatten().flatten())
    row_ids = np.repeat(np.arange(len(texts)), list_sizes(hashed_texts))
    occurrences = [(row_ids[stems != words], stems[stems != words].view(np.int64))]
    for offsets in NGRAM_OFFSETS:
        count = max(len(words) - offsets[-1], 0)
        hashes = words[:count]
        for offset in offsets[1:]:
            hashes = combine_hashes(
                hashes + np.uint64(offset), words[offset : offset + count]
            )
        is_same_row = row_ids[:count] == row_ids[offsets[-1] :]
        occurrences.append(
            (row_ids[:count][is_same_row], hashes[is_same_row].view(np.int64))
        )
    return occurrences
