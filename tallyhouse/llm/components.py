"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Only built-in operators are used. Adjacency lists are never collected: each node's minimum neighbour is
aggregated and joined back to its edges, and adaptive query execution handles the skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import aggregate_for_skew_join
from tallyhouse.llm.steps import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each connected `node` with its `component`, the smallest node reachable from it.

    `edges` has two columns of the same orderable type. Direction and duplicates do not matter; self-loops
    and edges with a null endpoint are ignored. `materialize` stores the edges between iterations, and the
    result reads from its last output.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS large", "least(one, other) AS small"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("small AS node", "small AS component").distinct()
    return roots.union(edges.select("large", "small"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("large", "small")
    return edges.join(min_neighbours, "small", "left").select(
        "large", F.coalesce("least", "small").alias("small")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("small") == F.col("least"), F.col("large")).otherwise(
        F.col("small")
    )
    edges_with_min = edges.join(_find_min_neighbours(edges), "large")
    return edges_with_min.select(
        source_node.alias("large"), F.col("least").alias("small")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["large"], F.min("small").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, large, true, small, false) AS (node, is_large)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_large") & (F.count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
