"""Connected components with DataFrames, in a number of rounds that grows with the logarithm of the graph.

Each round makes two moves on the edge list. First every node hands its larger
neighbours to the smallest node it knows; then every node hands its smaller
neighbours, and itself, to the smallest of them. Chains halve from round to
round, and the edge list never grows. Both moves are grouped minimums (combined
map-side, so a hub is cheap) and equi-joins, which adaptive execution splits
where a hub is large. Every round is stored in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediamart.sources.sinks import store


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `component` (the smallest node it is connected to) for every node that has an edge.

    Edges with a null end and edges from a node to itself connect nothing.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    pairs = edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    pairs, before = store(pairs, "components"), None
    while (state := _signature(pairs)) != before:
        before = state
        known = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = known.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        handed = pairs.join(least, "v").select("u", F.col("m").alias("v")).distinct()
        smallest = handed.groupBy("u").agg(F.min("v").alias("m"))
        below = handed.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = store(below.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "components")
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _signature(pairs: DataFrame) -> tuple[int, int | None]:
    row = pairs.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("mix")).first()
    return row["n"], row["mix"]


def components_by_attribute(nodes: DataFrame, edges: DataFrame, node: str, attr: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node`; `edges` has columns `node` and `attr`. Two
    nodes are connected when they share an attribute, transitively: each node is
    linked to the smallest one of every attribute it has. Returns `node`,
    `component_id` and `component_size`.
    """
    edges = store(edges.select(node, attr).where(f"{node} is not null and {attr} is not null").distinct(), "attributes")
    first = edges.groupBy(attr).agg(F.min(node).alias("_first"))
    found = connected_components(edges.join(first, attr), node, "_first")
    labels = nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left")
    labels = labels.select(node, F.coalesce("component", node).alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component_id").select(node, "component_id", "component_size")
