"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substr,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from wattvault.functions.columns import ColumnOrName, to_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

_CHUNK_CHARS = 1024


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(to_column(text), lit(""))


def extract_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text, in order."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def content_hash(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest that identifies a text by its content."""
    return unhex(sha2(null_to_empty(text), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def pair_hashes(items: Column, distance: int = 1) -> Column:
    """Return a 64-bit hash of each pair of array elements ``distance`` positions apart."""

    def hash_pairs(array: Column) -> Column:
        n_pairs = greatest(size(array) - distance, lit(0))
        left = F.slice(array, 1, n_pairs)
        right = F.slice(array, distance + 1, n_pairs)
        return zip_with(left, right, lambda x, y: xxhash64(x, y))

    return let(items, hash_pairs)


def chunk_text(text: ColumnOrName) -> Column:
    """Split a text into an array of short chunks for ``chunked_substring``."""
    return regexp_extract_all(null_to_empty(text), lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` of a text split by ``chunk_text``.

    ``substring`` scans from the start of the text, so slicing a long one many times is quadratic.
    """
    first, last = (
        floor(i / _CHUNK_CHARS).cast("int") for i in (start, greatest(start, end))
    )
    joined = concat_ws("", transform(sequence(first, last), lambda i: get(chunks, i)))
    return substr(joined, start - first * _CHUNK_CHARS + 1, end - start)
