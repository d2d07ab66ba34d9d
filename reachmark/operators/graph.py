"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected ``source``/``target`` edges.

    A component is identified by one of its nodes. Use a self-loop to include an isolated node. Each
    iteration merges every node into its lowest-ranked neighbour. Ranking by node id collapses
    clusters immediately, and every third iteration ranks by hash, which shrinks any graph by a
    constant factor. The iteration count is thus logarithmic in graph size, regardless of diameter.
    """
    endpoints = F.explode(F.array("source", "target")).alias("node")
    mappings = [
        edges.select(endpoints).distinct().withColumn("component", F.col("node"))
    ]
    remaining_edges = edges.select("source", "target").where("source != target")
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_min_neighbours(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    # Compose in reverse, so the small later mappings are joined before the large early ones.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = lookup(mapping, final_mapping, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def rank(endpoint: str) -> Column:
        node_hash = F.xxhash64(F.lit(seed), endpoint) if seed % 3 == 0 else F.lit(0)
        return F.struct(node_hash.alias("hash"), F.col(endpoint).alias("node"))

    source, target = rank("source"), rank("target")
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(source, target).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, dropping self-loops and duplicate edges."""
    edges = lookup(edges, mapping.toDF("source", "one"), ["source"], "inner")
    edges = lookup(edges, mapping.toDF("target", "other"), ["target"], "inner")
    return (
        edges.where("one != other")
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )
