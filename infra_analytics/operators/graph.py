"""Connected components of the role-policy attachment graph of each account.

The alternating large-star / small-star rewiring of Kiveris et al. ("Connected
Components in MapReduce and Beyond", 2014): each round links every node's
larger neighbours, then its smaller ones, to the least node of its
neighbourhood. Components keep their nodes, and after O(log^2 n) rounds every
component is a star around its least node. Each step emits one edge per
neighbour, so no node ever gathers its neighbourhood into one value, and the
edge set is checkpointed every round, so lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infra_analytics.operators.cleanup import policy_side_edges, role_side_edges
from infra_analytics.session import checkpoint_root

MAX_ROUNDS = 200


def attachment_graph(roles: DataFrame, policies: DataFrame) -> DataFrame:
    """Undirected edges (account_id, a, b) between ``role:NAME`` and ``policy:ARN`` nodes."""
    r = role_side_edges(roles)
    p = policy_side_edges(policies).withColumnRenamed("entity_name", "role_name")
    e = r.unionByName(p).distinct()
    return e.select("account_id", F.concat(F.lit("role:"), "role_name").alias("a"),
                    F.concat(F.lit("policy:"), "policy_arn").alias("b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select("account_id", F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node of its closed neighbourhood."""
    d = _both_ways(edges)
    low = d.groupBy("account_id", "a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (d.filter(F.col("b") > F.col("a")).join(low, ["account_id", "a"])
            .select("account_id", F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    d = _both_ways(edges).filter(F.col("b") < F.col("a"))
    low = d.groupBy("account_id", "a").agg(F.min("b").alias("m"))
    rewired = d.join(low, ["account_id", "a"]).select("account_id", F.col("b").alias("a"), F.col("m").alias("b"))
    return rewired.unionByName(low.select("account_id", "a", F.col("m").alias("b")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (smaller, larger) pairs without loops or repeats."""
    return (edges.filter(F.col("a") != F.col("b"))
            .select("account_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(account_id, node, component, size): component is the least node label in it."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _canonical(edges).checkpoint()
    size = current.count()
    for _ in range(max_rounds):
        nxt = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        # Both edge sets are distinct, so equal sizes and no new edge mean equal sets.
        nxt_size = nxt.count()
        settled = nxt_size == size and nxt.join(current, ["account_id", "a", "b"], "left_anti").isEmpty()
        current, size = nxt, nxt_size
        if settled:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    # Every component is now a star around its least node.
    d = _both_ways(current)
    labels = d.groupBy("account_id", F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label"))
    sizes = labels.groupBy("account_id", "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["account_id", "label"]).select(
        "account_id", "node", F.col("label").alias("component"), "size")


def policy_role_components(roles: DataFrame, policies: DataFrame) -> DataFrame:
    """Components of each account's attachment graph; isolated nodes give no row."""
    return connected_components(attachment_graph(roles, policies))
