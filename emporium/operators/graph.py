"""Connected components as iterated joins and aggregations.

Every round replaces the edges of a graph by edges to the smallest node next
to them, first from larger neighbours, then from smaller ones.  Rounds never
add edges, and their number grows with the logarithm of the longest path, so
long chains finish as quickly as dense groups.  Each round is written to the
shared checkpoint folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import work_dir
from emporium.sources.tables import materialize


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of an edge table."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")).first()
    return row["n"], row["sum"]


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges ``(u, v)`` with ``u > v``; the result has the same form and components."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    edges = (both.where("v > u").join(smallest, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def smallest_linked(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """For every node of the linked ``pairs``: ``(node, smallest)``, the smallest node it is connected to.

    Pairs with a null or with two equal ends link nothing.  Nodes that are the
    smallest of their component are not returned.
    """
    folder = work_dir(pairs.sparkSession, "components")
    edges = (pairs.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    edges = materialize(edges, "edges0", folder)
    state, rounds = _state(edges), 0
    while state[0]:
        rounds += 1
        edges = materialize(_towards_smallest(edges), f"edges{rounds}", folder)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("smallest"))


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds the node ids (``node_col``), ``edges`` holds
    ``(node_col, link_col)``: nodes with a common link value belong together.
    Each node is linked to the smallest node of its value, so a value shared by
    a million nodes contributes a million pairs, not a trillion.  Nodes without
    links form components of their own.
    """
    first = edges.groupBy(link_col).agg(F.min(node_col).alias("_first"))
    pairs = edges.join(first, link_col).select(node_col, "_first")
    linked = smallest_linked(pairs, node_col, "_first")
    return (nodes.select(node_col).distinct().join(linked, F.col(node_col) == F.col("node"), "left")
            .select(node_col, F.coalesce("smallest", node_col).alias("cluster_id")))
