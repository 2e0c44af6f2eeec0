"""Group near-duplicate documents: circulant MinHash, LSH banding, then exact Jaccard verification.

Exact duplicates are collapsed into one node first. For the full corpus, only the signature bands
are shuffled; shingle sets are materialized only for texts that share a bucket with another.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wattvault.functions.columns import unused_column_name
from wattvault.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    broadcast_arrays,
)
from wattvault.llm.bucket_links import BLOCK_SHINGLES, find_similarity_components
from wattvault.llm.circulant import CirculantMinHash, rows_per_band, shingle_sets
from wattvault.llm.frames import left_join_results
from wattvault.llm.text import WORD_PATTERN, content_hash, null_to_empty
from wattvault.operators.crowding import broadcast_if_small, salted_join
from wattvault.runtime import materialize
from wattvault.sources.intermediate import MaterializeFn, workspace


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to each document.

    Two documents share an edge if the Jaccard similarity of their shingle sets reaches
    ``threshold``. Each connected component is identified by its minimum ``doc_id``, and rows with
    that id are kept. A text shorter than ``shingle_words`` is a single shingle; a null or blank
    text has none and forms its own component. A component's id is null only if all its ids are.

    Every edge is verified on the full shingle sets. The false negative rate is below
    ``circulant.MAX_FALSE_NEGATIVE_RATE`` at the threshold, and far lower for more similar pairs.
    """
    texts = _group_distinct_texts(
        docs, threshold, shingle_words, block_shingles
    ).select("address", "n_shingles", col("first.doc_id").alias("component_id"))
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return (
        left_join_results(docs, content_hash("text"), texts, ["doc_id"])
        .withColumn("component_id", component_id)
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one unchanged row with the minimum id from each ``group_near_duplicates`` group.

    Among rows with the same ``doc_id`` and ``text``, an arbitrary one is kept.
    """
    texts = _group_distinct_texts(docs, threshold, shingle_words, BLOCK_SHINGLES)
    key_col, keep_col = (
        unused_column_name(prefix, docs) for prefix in ("row", "chosen")
    )
    representatives = texts.where(col("address") == col("first.address")).select(
        col("first").alias(key_col), lit(True).alias(keep_col)
    )
    return (
        docs.withColumn(
            key_col, struct("doc_id", content_hash("text").alias("address"))
        )
        .dropDuplicates([key_col])
        .join(representatives, key_col, "left")
        .where(col(keep_col) | ~null_to_empty("text").rlike(WORD_PATTERN))
        .drop(key_col, keep_col)
    )


def _group_distinct_texts(
    docs: DataFrame, threshold: float, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Return ``n_shingles`` and the component representative (``first``) per text ``address``."""
    band_size = rows_per_band(threshold)
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select("doc_id", content_hash("text").alias("address"), "text")
    with workspace(docs.sparkSession, "near_duplicates") as materialize_fn:
        # Materialize node ids as they are assigned, so a retry cannot give a node a second id.
        texts = _assign_lsh_buckets(docs, shingle_words, band_size)
        texts = materialize_fn(texts.withColumn("node", monotonically_increasing_id()))
        bucket_members = materialize_fn(_find_shared_buckets(texts, materialize_fn))
        candidates = texts.join(bucket_members.select("node").distinct(), "node")
        node_shingles = materialize_fn(
            _compute_node_shingles(docs, candidates, shingle_words, materialize_fn)
        )
        exact_threshold = Fraction(threshold).limit_denominator()
        roots = find_similarity_components(
            bucket_members,
            node_shingles,
            exact_threshold,
            materialize_fn,
            block_shingles,
        )

        row_key = struct(col("first_id").alias("doc_id"), "address")
        text_components = materialize_fn(
            texts.join(roots, "node", "left").select(
                "address",
                "first_id",
                "n_shingles",
                coalesce("root", "node").alias("root"),
            )
        )
        representative = min_by(row_key, struct(col("first_id").isNull(), row_key))
        representatives = materialize_fn(
            text_components.groupBy("root").agg(representative.alias("first"))
        )
        return materialize(
            salted_join(text_components, representatives, ["root"]).drop("root"),
            "duplicate_groups",
        )


def _assign_lsh_buckets(
    docs: DataFrame, shingle_words: int, band_size: int
) -> DataFrame:
    """Compute the LSH ``buckets`` of each distinct text; a text without words has none."""
    minhash = broadcast_arrays(docs.sparkSession, CirculantMinHash.draw())

    @arrow_udf("n_shingles long, buckets array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, shingle_words)
        sizes = np.fromiter(map(len, shingles), np.int64, len(shingles))
        keys = minhash().buckets(shingles, band_size)
        buckets = to_list_array(keys[sizes > 0].ravel(), (sizes > 0) * keys.shape[1])
        return pa.StructArray.from_arrays([sizes, buckets], ["n_shingles", "buckets"])

    return (
        docs.select("doc_id", "address", compute_buckets("text").alias("bands"))
        .groupBy("address", "bands.n_shingles", "bands.buckets")
        .agg(F.min("doc_id").alias("first_id"))
    )


def _find_shared_buckets(texts: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the minimum node as ``leader``."""
    bucket_members = texts.select("node", explode("buckets").alias("bucket"))
    leaders = (
        bucket_members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .where(col("size") > 1)
        .drop("size")
    )
    return salted_join(bucket_members, materialize_fn(leaders), ["bucket"])


def _compute_node_shingles(
    docs: DataFrame, texts: DataFrame, shingle_words: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Compute the ``shingles`` of each ``node`` in ``texts`` from its lowest-id document."""

    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles = [
            hashes.view(np.int64) for hashes in shingle_sets(batch, shingle_words)
        ]
        return pa.array(shingles, pa.list_(pa.int64()))

    node_lookup = materialize_fn(
        texts.select("address", xxhash64("first_id").alias("supplier"), "node")
    )
    return (
        docs.withColumn("supplier", xxhash64("doc_id"))
        .join(broadcast_if_small(node_lookup), ["address", "supplier"])
        .select("node", "text")
        .dropDuplicates(["node"])
        .select("node", compute_shingles("text").alias("shingles"))
    )
