"""Graph operators on vertex and edge DataFrames.

``connected_components`` contracts the graph to stars around each component's
smallest id; each round writes its edges to the shared checkpoint folder, so
the lineage stays one round deep and a lost executor recomputes one round only.

``pagerank`` computes the stationary vector of the damped random walk with
equi-joins only (see ``_walk_matrix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.session import Scratch, materialize

# Id of the hub node that carries the uniform jumps; no real node has it.
HUB = "\u0000hub"
# Steps of the walk between two written vectors.
STEPS_A_ROUND = 6


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Distinct (v, u) with u < v; loops and nulls go."""
    return (edges.select(F.greatest("v", "u").alias("v"), F.least("v", "u").alias("u"))
            .where(F.col("v") != F.col("u")).distinct())


def _least_above(edges: DataFrame) -> DataFrame:
    """(node, m): the smallest id next to each node, itself included."""
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    return both.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("node"), F.least("v", "m").alias("m"))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id next to the node."""
    return edges.join(least, edges["u"] == least["node"]).select("v", F.col("m").alias("u"))


def _least_below(edges: DataFrame) -> DataFrame:
    """(node, m): the smallest of each node's smaller neighbours."""
    return edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    moved = edges.join(least, edges["v"] == least["node"]).select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.unionByName(least.select(F.col("node").alias("v"), F.col("m").alias("u")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable from ``id``.

    ``vertices``: (id); ``edges``: (src, dst), read as undirected.  Large-star
    and small-star steps alternate until every component is a star around its
    smallest id.  A chain of n links takes about log n rounds, and no step
    gathers the neighbours of a node: minima combine before the shuffle and are
    written, so that both sides of the joins are shuffled afresh and Spark can split a
    node with very many links.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    stars = scratch.save(_towards_smaller(edges.select(F.col("src").alias("v"), F.col("dst").alias("u"))))
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        for least, star in ((_least_above, _large_star), (_least_below, _small_star)):
            before, minima = stars, scratch.save(least(stars))
            stars = scratch.save(_towards_smaller(star(before, minima)))
            scratch.drop(before, minima)
    return (vertices.select("id").distinct().join(stars, F.col("id") == F.col("v"), "left")
            .select("id", F.coalesce("u", "id").alias("component")))


def _node_index(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
            .distinct())


def _walk_matrix(edges: DataFrame, nodes: DataFrame, n: int, damping: float) -> DataFrame:
    """Sparse transition entries (dst, src, v) of the walk with a hub node.

    The uniform jumps (teleport, and every step out of a node without
    out-edges) are routed through one extra hub node that moves uniformly to
    every node.  The real-node visits of this walk are exactly the damped
    random walk, so its stationary vector restricted to the real nodes and
    renormalised is the PageRank vector, and no dense rank-one term or
    per-iteration global sum is needed.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    follow = edges.join(out_w, "src").select(
        "dst", "src", (F.lit(damping) * F.col("weight") / F.col("out_w")).alias("v"))
    to_hub = nodes.join(out_w, nodes["node"] == out_w["src"], "left").select(
        F.lit(HUB).alias("dst"), F.col("node").alias("src"),
        F.when(F.col("out_w").isNull(), F.lit(1.0)).otherwise(F.lit(1.0 - damping)).alias("v"))
    from_hub = nodes.select(F.col("node").alias("dst"), F.lit(HUB).alias("src"), F.lit(1.0 / n).alias("v"))
    return follow.unionByName(to_hub).unionByName(from_hub)


def _multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Matrix product of entry lists (dst, src, v): an equi-join on the inner index."""
    left = a.select(F.col("dst").alias("i"), F.col("src").alias("j"), F.col("v").alias("x"))
    right = b.select(F.col("dst").alias("j"), F.col("src").alias("k"), F.col("v").alias("y"))
    return (left.join(right, "j").groupBy("i", "k").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
            .select(F.col("i").alias("dst"), F.col("k").alias("src"), "v"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(node, score) for a weighted directed graph; scores sum to 1.

    ``edges``: (src, dst, weight).  Each node's out-weight is split in
    proportion to the weights; a node without out-edges spreads uniformly;
    the teleport is uniform over the nodes on any edge.  The walk goes on until
    a round of steps changes the scores by less than ``tolerance`` in all.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    edges = materialize(edges, "pagerank-edges")
    nodes = materialize(_node_index(edges), "pagerank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    walk = materialize(_walk_matrix(edges, nodes, n, damping), "pagerank-walk")
    scratch = Scratch(edges.sparkSession, "pagerank-steps")
    dist, change = walk.where(F.col("src") == HUB).select(F.col("dst").alias("node"), F.col("v").alias("score")), 1.0
    while change > tolerance:
        before = dist = scratch.save(dist)
        for _ in range(STEPS_A_ROUND):
            vec = dist.select(F.col("node").alias("dst"), F.lit(HUB).alias("src"), F.col("score").alias("v"))
            dist = _multiply(walk, vec).select(F.col("dst").alias("node"), F.col("v").alias("score"))
        dist = scratch.save(dist)
        moved = F.abs(F.coalesce(dist["score"], F.lit(0.0)) - F.coalesce(before["score"], F.lit(0.0)))
        change = dist.join(before, "node", "full").agg(F.sum(moved)).first()[0]
        scratch.drop(before)
    real = dist.where(F.col("node") != HUB)
    total = real.agg(F.sum("score")).scalar()
    return real.select("node", (F.col("score") / total).alias("score"))
