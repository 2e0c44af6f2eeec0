"""Cluster similar sets that share an LSH bucket, without enumerating each bucket's pairs.

Large buckets come from near-duplicate clusters or from a passage shared by many unrelated texts.
Three steps resolve every pair exactly. The first two are linear and handle both of these cases.

1. Compare each set with two of its bucket leaders. This connects most of a near-duplicate cluster,
   and pairs already in the same component need no comparison.
2. Prune sets with too few shingles occurring in other components to meet the threshold. This
   removes texts that only share a passage.
3. Compare the remaining sets block by block, in tiles of bounded size. Each tile emits only the
   edges needed to connect its matches.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wattvault.llm.batches import list_sizes
from wattvault.operators.components import connected_components
from wattvault.operators.crowding import broadcast_if_small, salted_join
from wattvault.sources.intermediate import MaterializeFn

BLOCK_SHINGLES = 2**19
"""Approximate number of shingles per block (one side of a tile)."""

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 512
_SHINGLE_BATCH_SIZE = 2048


def find_similarity_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    hold: MaterializeFn,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Args:
        members: One row per ``bucket`` and ``node``, with the bucket's minimum node as ``leader``.
        shingle_sets: The ``shingles`` of each node in ``members``.
        threshold: Minimum Jaccard similarity for linking two nodes in the same bucket.
    """
    roots = connected_components(
        _link_to_leaders(members, shingle_sets, threshold, hold), hold
    )
    unresolved = hold(_filter_multi_component_buckets(members, roots, hold))
    candidates = hold(_find_link_candidates(unresolved, shingle_sets, threshold, hold))
    edges = hold(
        shingle_sets.join(
            broadcast_if_small(_tiles(unresolved, candidates, block_shingles, hold)),
            "node",
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, threshold), "node long, root long"
        )
        .distinct()
    )
    return (
        roots
        if edges.isEmpty()
        else connected_components(roots.unionByName(edges), hold)
    )


def _link_to_leaders(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    hold: MaterializeFn,
) -> DataFrame:
    """Link each node to its minimum and most frequent leaders if they meet the threshold."""
    selected_leaders = array(
        F.min("leader"), max_by("leader", struct("count", "leader"))
    )
    candidate_pairs = hold(
        members.where(col("node") > col("leader"))
        .groupBy("node", "leader")
        .count()
        .groupBy("node")
        .agg(array_distinct(selected_leaders).alias("leaders"))
        .select("node", explode("leaders").alias("root"))
    )
    leaders = shingle_sets.select(
        col("node").alias("root"), col("shingles").alias("others")
    )
    pairs = salted_join(broadcast_if_small(candidate_pairs), leaders, ["root"]).join(
        shingle_sets, "node"
    )
    n_shared = size(array_intersect("shingles", "others")).cast("long")
    is_similar = _meets_jaccard_threshold(
        threshold, n_shared, size("shingles").cast("long") + size("others")
    )
    return pairs.where(is_similar).select("node", "root")


def _filter_multi_component_buckets(
    members: DataFrame, roots: DataFrame, hold: MaterializeFn
) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``largest`` component."""
    member_components = hold(
        members.join(roots, "node", "left").select(
            "bucket", "node", coalesce("root", "node").alias("component")
        )
    )
    buckets = (
        member_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .where(col("components") > 1)
        .drop("components")
    )
    return salted_join(member_components, hold(buckets), ["bucket"])


def _find_link_candidates(
    contested: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    hold: MaterializeFn,
) -> DataFrame:
    """Return nodes sharing enough shingles with other components, with ``size`` and ``group``.

    A node's ``home`` is the largest component in any of its buckets. Nodes with the same ``home``
    form two groups: those inside that component and those outside it. A large cluster is therefore
    compared with its neighbours but never with itself.
    """
    nodes = contested.groupBy("node", "component").agg(
        F.max("largest")["component"].alias("home")
    )
    nodes = broadcast_if_small(hold(nodes))
    occurrences = shingle_sets.join(nodes, "node").select(
        *nodes.columns, size("shingles").alias("size"), "shingles"
    )
    occurrences = occurrences.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    cross_component_shingles = (
        occurrences.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("widespread"))
        .where("widespread")
        .select("shingle")
    )
    group_key = struct("home", (col("component") == col("home")).alias("connected"))
    return (
        salted_join(
            occurrences, hold(cross_component_shingles), ["shingle"], "left_semi"
        )
        .groupBy(*nodes.columns, "size")
        .count()
        .where(
            _meets_jaccard_threshold(
                threshold, col("count"), col("count") + col("size")
            )
        )
        .select("node", "component", "size", group_key.alias("group"))
    )


def _tiles(
    contested: DataFrame, suspects: DataFrame, block_shingles: int, hold: MaterializeFn
) -> DataFrame:
    """Split groups into blocks and replicate each node to every ``tile`` involving its block.

    Each pair of groups is compared once, regardless of how many buckets they share.
    """
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    groups = suspects.groupBy("group").agg(
        ceil(weight / block_shingles).alias("blocks")
    )
    bucket_groups = (
        contested.join(suspects, "node").select("bucket", "group").distinct()
    )
    group_pairs = (
        bucket_groups.join(bucket_groups.toDF("bucket", "other"), "bucket")
        .where((col("group") != col("other")) | ~col("group.connected"))
        .select("group", "other")
        .distinct()
        .join(groups, "group")
        .join(groups.toDF("other", "other_blocks"), "other")
    )

    def make_block_key(group_col: str, block_index: Column) -> Column:
        return struct(col(group_col).alias("group"), block_index.alias("number"))

    block = make_block_key("group", pmod(xxhash64("node"), "blocks"))
    other_block = make_block_key("other", col("other_block"))
    return hold(
        salted_join(suspects, hold(group_pairs), ["group"])
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            "node",
            "component",
            struct(least(block, other_block), greatest(block, other_block)).alias(
                "tile"
            ),
            (block <= other_block).alias("is_row"),
            (block >= other_block).alias("is_column"),
        )
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's row and column sets, and link matching components to their minimum id."""
    shingles = tile["shingles"].combine_chunks()
    sizes = list_sizes(shingles).astype(np.int64)
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
    )
    n_shared = _count_shared_shingles(shingles, rows, columns)
    src, dst = np.nonzero(
        _meets_jaccard_threshold(
            threshold, n_shared, sizes[rows, None] + sizes[columns]
        )
    )

    components, inverse = np.unique(tile["component"].to_numpy(), return_inverse=True)
    src = inverse[rows[src]]
    dst = inverse[columns[dst]]
    parents = np.arange(len(components))
    while (parents[src] != parents[dst]).any():
        endpoints = parents[src], parents[dst]
        np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
        parents = parents[parents]
    is_merged = components != components[parents]
    return pa.table(
        {"node": components[is_merged], "root": components[parents][is_merged]}
    )


def _count_shared_shingles(
    shingles: pa.Array, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set in ``rows`` shares with every other set in ``columns``."""
    set_indices = np.repeat(np.arange(len(shingles)), list_sizes(shingles))
    values = shingles.flatten().to_numpy()
    _, counts = np.unique(values, return_counts=True)
    set_indices = set_indices[np.argsort(values)][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    shingle_indices = np.repeat(np.arange(len(counts)), counts)

    n_shared = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(counts), _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(shingle_indices, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros((len(shingles), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_indices[batch], shingle_indices[batch] - start] = 1
        n_shared += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return n_shared


def _meets_jaccard_threshold[T](threshold: Fraction, n_shared: T, size_sum: T) -> T:
    """Check intersection / union >= threshold in integer arithmetic, for columns or arrays."""
    return (
        n_shared * threshold.denominator >= (size_sum - n_shared) * threshold.numerator
    )
