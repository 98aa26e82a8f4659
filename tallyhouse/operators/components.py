"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its leader: the node with the smallest hash among itself and
its neighbours. The graph shrinks by a constant factor on average, so even a long chain takes only
a logarithmic number of iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` in an undirected edge list with bigint columns `a` and `b`."""
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leaders = checkpoint(_select_leaders(edges, seed=len(leader_mappings)))
        edges = checkpoint(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)
    return reduce(_propagate_components, reversed(leader_mappings))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve an earlier iteration's leaders to their final components."""
    final = later.select(
        F.col("node").alias("component"), F.col("component").alias("final")
    )
    return earlier.join(final, "component", "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )
