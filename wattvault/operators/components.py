"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wattvault.operators.crowding import salted_join
from wattvault.sources.intermediate import MaterializeFn


def connected_components(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Args:
        edges: Pairs of a ``node`` and a smaller node, its tentative ``root``.
        materialize: Materializes the edges after each step. The last such table is the result.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = salted_join(edges, min_roots, ["root"], "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges, _min_root_per_node(edges), ["node"])
    return joined_df.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_unresolved = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
