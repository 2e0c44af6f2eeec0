"""Locality-sensitive text digests, based on Oliver et al., "TLSH" (2013).

A five-byte window slides over the text, and six triplets per window are hashed into buckets and
counted. The digest body stores the quartile of each bucket's count in two bits. It is preceded by
a header containing the log-scaled text length and the quartile ratios.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wattvault.functions.columns import ColumnOrName, to_column
from wattvault.llm.batches import limit_arrow_batch_size
from wattvault.llm.text import null_to_empty

BUCKETS = 1024
MAX_DISTANCE = 2 * BUCKETS
"""Upper bound on the distance. Unrelated texts differ by about 1.6 per bucket."""

# Each triplet's byte offsets within the window, and the odd multiplier used to hash it.
_TRIPLETS = (
    ((0, 1, 2), 0x9E3779B97F4A7C15),
    ((0, 1, 3), 0xBF58476D1CE4E5B9),
    ((0, 1, 4), 0x94D049BB133111EB),
    ((0, 2, 3), 0xC2B2AE3D27D4EB4F),
    ((0, 2, 4), 0xFF51AFD7ED558CCD),
    ((0, 3, 4), 0xC4CEB9FE1A85EC53),
)
_MASKS = np.array(
    [[sum(0xFF << 8 * i for i in offsets)] for offsets, _ in _TRIPLETS], np.uint64
)
_MULTIPLIERS = np.array([[multiplier] for _, multiplier in _TRIPLETS], np.uint64)
_BUCKET_SHIFT = np.uint64(64 - (BUCKETS - 1).bit_length())
_WINDOW_BATCH_SIZE = 4096

_LENGTH_STEPS_PER_DOUBLING = 4
_SPREAD_STEPS = 15
_HEADER_BYTES = 3
# Distance penalties per bucket for quartiles 0, 1, 2 or 3 apart, and per unit of header difference.
_QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
_HEADER_COST = 8
_TWO_BIT_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def with_fingerprint(
    docs: DataFrame, text_col: ColumnOrName = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the hex-encoded digest of each full text as ``output_col``.

    Every text gets a digest, however short or uniform. Null text is treated as an empty string.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_digest(data).hex() for data in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        output_col, quartile_digest(null_to_empty(text_col).cast("binary"))
    )


def fingerprint_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two fingerprints, from 0 (identical) to ``MAX_DISTANCE``.

    The result is null if either input is null.
    """

    @arrow_udf("int")
    def digest_distance(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        (left_header, left_body), (right_header, right_body) = _unpack_digests(
            left_digests
        ), _unpack_digests(right_digests)
        distance = _QUARTILE_COSTS[np.abs(left_body - right_body)].sum(
            axis=1, dtype=np.int32
        )
        distance += _HEADER_COST * np.abs(left_header - right_header).sum(
            axis=1, dtype=np.int32
        )
        null_mask = np.asarray(left_digests.is_null()) | np.asarray(
            right_digests.is_null()
        )
        return pa.array(np.minimum(distance, MAX_DISTANCE), mask=null_mask)

    return digest_distance(to_column(left), to_column(right))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Rescale ``fingerprint_distance`` to a similarity from 0 to 1, where 1 means identical."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _digest(data: bytes) -> bytes:
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 :: BUCKETS // 4][:3]
    codes = (counts > quartiles[:, None]).sum(axis=0, dtype=np.uint8)
    log_length = round(_LENGTH_STEPS_PER_DOUBLING * np.log2(len(data) + 1))
    quartile_ratios = _SPREAD_STEPS * quartiles[:2] // max(quartiles[2], 1)
    body = codes[0::4] << 6 | codes[1::4] << 4 | codes[2::4] << 2 | codes[3::4]
    return bytes([log_length, *quartile_ratios]) + body.tobytes()


def _bucket_counts(data: bytes) -> np.ndarray:
    """Count triplets per bucket, starting a window at every byte and zero-padding at the end."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _WINDOW_BATCH_SIZE):
        hashes = windows[start : start + _WINDOW_BATCH_SIZE].copy() & _MASKS
        hashes *= _MULTIPLIERS
        hashes >>= _BUCKET_SHIFT
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _unpack_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return header fields and quartile codes as signed integer arrays, one row per digest."""
    width = _HEADER_BYTES + BUCKETS // 4
    packed = bytes.fromhex("".join(digests.fill_null("00" * width).to_pylist()))
    rows = np.frombuffer(packed, np.uint8).reshape(len(digests), width)
    codes = rows[:, _HEADER_BYTES:, None] >> _TWO_BIT_SHIFTS & 3
    return rows[:, :_HEADER_BYTES].astype(np.int32), codes.reshape(-1, BUCKETS).view(
        np.int8
    )
