"""Iterative graph algorithms as DataFrame joins and aggregations.

Each iteration is one join of the edge table with the current vertex values
and one map-side-combined aggregation, so the work per iteration is spread
over the cluster like any other join. Lineage grows by a join per iteration,
so it is cut with a reliable
``checkpoint()`` into the session's checkpoint directory, which survives a
lost executor. Convergence tests are single-number actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.sources.sinks import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight) rows.

    Every node passes its rank along its out-edges in proportion to their
    weight; nodes without out-edges spread their rank evenly over all nodes;
    every node also receives (1 - damping) / N. Iterates until the largest
    relative change over ``check_every`` iterations is below ``tol``. The
    rank table is read twice per iteration (contributions and dangling
    mass), so it is checkpointed every iteration; otherwise the plan would
    double in size with each one. Returns (node, rank), ranks summing to 1.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    probs = _cut(edges.join(out_w, "src")
                 .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct())
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                       "node", "left").select("node", F.coalesce("has_out", F.lit(False))
                                             .alias("has_out"))
    nodes = _cut(nodes)
    n = nodes.count()
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    previous = ranks
    for i in range(1, max_iter + 1):
        contrib = (probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        # One-row total of dangling rank, joined on a constant key.
        dangling = (ranks.where(~F.col("has_out")).agg(F.sum("rank").alias("_d"))
                    .select(F.coalesce("_d", F.lit(0.0)).alias("_d"), F.lit(1).alias("_k")))
        ranks = (nodes.join(contrib, nodes.node == contrib.dst, "left")
                 .withColumn("_k", F.lit(1)).join(F.broadcast(dangling), "_k")
                 .select("node", "has_out",
                         (F.lit((1.0 - damping) / n)
                          + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.col("_d") / n))
                         .alias("rank")))
        ranks = _cut(ranks)
        if i % check_every == 0:
            change = (ranks.join(previous.select("node", F.col("rank").alias("_prev")), "node")
                      .agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")))
                      .first()[0])
            previous = ranks
            if change is None or change < tol:
                break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Undirected connected components of (src, dst) edges by min-label propagation.

    Returns (node, component) where component is the smallest node id of
    the component. Converges in about as many iterations as the graph's
    diameter; each iteration's labels are checkpointed.
    """
    pairs = edges.select("src", "dst")
    both = _cut(pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                .distinct())
    labels = _cut(both.select(F.col("src").alias("node")).distinct()
                  .withColumn("component", F.col("node")))
    for _ in range(max_iter):
        offered = (both.join(labels.select(F.col("node").alias("src"), "component"), "src")
                   .select(F.col("dst").alias("node"), "component"))
        updated = _cut(labels.union(offered).groupBy("node")
                       .agg(F.min("component").alias("component")))
        changed = (updated.join(labels.select("node", F.col("component").alias("_old")), "node")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_iter} iterations")
    return labels


def bfs_hops(edges: DataFrame, source: str, max_iter: int = 10_000) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node: (node, hops)."""
    spark = edges.sparkSession
    links = _cut(edges.select("src", "dst").distinct())
    visited = _cut(spark.createDataFrame([(source, 0)], "node string, hops int"))
    frontier = visited
    for i in range(1, max_iter + 1):
        reached = (links.join(frontier.select(F.col("node").alias("src")), "src")
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited.select("node"), "node", "left_anti")
                   .withColumn("hops", F.lit(i)))
        frontier = _cut(reached)
        if frontier.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(frontier))
    else:
        raise RuntimeError(f"nodes were still being reached after {max_iter} hops")
    return visited
