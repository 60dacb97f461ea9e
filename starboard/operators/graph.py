"""Connected components, and the reviewer communities found with them.

Components come from alternating two star operations until the edges no longer
change.  The large star hangs every larger neighbour of a node on the smallest
one around it, the small star does so with the smaller neighbours.  The number
of rounds grows with the logarithm of the longest path, and the result is exact.
Minimums are aggregated before each shuffle, and the joins meet one row per
node, so adaptive execution can split the edges of a node with very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.iterative import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    hubs = both.groupBy("node").agg(F.min("low").alias("hub"))
    return (
        both.where(F.col("low") > F.col("node"))
        .join(hubs, "node")
        .select(F.col("low").alias("node"), F.least("node", "hub").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    hubs = edges.groupBy("node").agg(F.min("low").alias("hub"))
    moved = (
        edges.join(hubs, "node")
        .where(F.col("low") != F.col("hub"))
        .select(F.col("low").alias("node"), F.col("hub").alias("low"))
    )
    return moved.unionByName(hubs.withColumnRenamed("hub", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    Args:
        edges: two columns of one type, the ends of each edge.  Directions,
            repeated edges, loops and edges with a null end don't matter.

    Returns:
        ``node`` and ``component``, the smallest node of its component, for every
        node but the smallest of each.
    """
    one, other = edges.columns
    edges = cut_lineage(
        edges.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        # Two sums of hashes identify the set of edges.
        state = edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")),
            F.sum(F.xxhash64("low", "node").cast("decimal(38,0)")),
        ).first()
        if state == seen or state[0] == 0:
            return edges.select("node", F.col("low").alias("component"))
        seen = state
        edges = cut_lineage(_small_star(_large_star(edges)))


def customer_product_edges(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )


def reviewer_components(clean: DataFrame) -> DataFrame:
    """(customer_id, component, component_customers); component is the smallest member id.

    Each product ties its reviewers to the smallest one, which connects the same
    customers as the graph of customers and products does.
    """
    reviewed = cut_lineage(customer_product_edges(clean))
    first = reviewed.groupBy("product_id").agg(F.min("customer_id").alias("first"))
    ties = reviewed.join(first, "product_id").select("customer_id", "first")
    found = connected_components(ties).withColumnRenamed("node", "customer_id")
    labels = (
        reviewed.select("customer_id")
        .distinct()
        .join(found, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_customers"))
    return labels.join(sizes, "component").select(
        "customer_id", "component", "component_customers"
    )
