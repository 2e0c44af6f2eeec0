"""Helpers for operators that process Arrow batches on executors."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * 2**20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    Spark's default allows thousands of long texts per batch, and intermediate arrays are many
    times larger than the input.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def broadcast_arrays[T: tuple](spark: SparkSession, arrays: T) -> Callable[[], T]:
    """Broadcast a named tuple of bounded-size arrays and return a getter for use in tasks.

    Only the arrays are broadcast, so executors do not need this package installed.
    """
    tuple_type = type(arrays)
    broadcast = spark.sparkContext.broadcast(tuple(arrays))
    return lambda: tuple_type(*broadcast.value)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array."""
    values = pc.list_flatten(lists).to_numpy()
    offsets = sizes_to_offsets(list_sizes(lists))
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def flat_map_distinct(
    lists: pa.Array, expand: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Flat-map each list in order, expanding each distinct item only once.

    ``expand`` takes an array of items and returns one list per item.
    """
    items = pc.list_flatten(lists).dictionary_encode()
    expanded = expand(items.dictionary).take(items.indices)
    offsets = sizes_to_offsets(list_sizes(expanded))[
        sizes_to_offsets(list_sizes(lists))
    ]
    return to_list_array(expanded.flatten(), np.diff(offsets))


def hash_words(lists: pa.Array) -> pa.ListArray:
    """Convert lists of words to lists of 64-bit hashes, dropping empty strings."""

    def hash_non_empty(distinct_words: pa.Array) -> pa.ListArray:
        non_empty = pc.binary_length(distinct_words).to_numpy() > 0
        words = distinct_words.to_numpy(zero_copy_only=False)[non_empty]
        return to_list_array(pd.util.hash_array(words, categorize=False), non_empty)

    return flat_map_distinct(lists, hash_non_empty)


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value."""
    mixed = hashes * _GOLDEN + next_values
    mixed ^= mixed >> np.uint64(31)
    return mixed * _SCRAMBLE


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
