"""The route network of current flights and its graph measures.

Nodes are airport codes seen as origin or destination of a current flight;
each directed edge origin -> destination weighs the number of its flights.
The edge table is aggregated map-side from the flights, so its size is the
number of routes, not the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.operators import graph
from runway.sources.sinks import checkpoint_dir

# Damping factor of the airport PageRank.
DAMPING = 0.85


def route_edges(current: DataFrame) -> DataFrame:
    """(src, dst, weight): flights per directed route.

    The graph jobs read the table many times, so it is stored once instead of
    being merged from the landed rows each time.
    """
    checkpoint_dir(current.sparkSession)
    return current.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")).checkpoint()


def airport_pagerank(current: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Weighted PageRank of every airport in the route network."""
    ranks = graph.weighted_pagerank(route_edges(current), damping=damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def route_components(current: DataFrame) -> DataFrame:
    """Connected groups of airports, ignoring direction, with their sizes."""
    labels = graph.connected_components(route_edges(current))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport"), "component", "component_size")


def busiest_hub(edges: DataFrame) -> str:
    """The origin with the most flights (ties: smallest code)."""
    per_origin = edges.groupBy("src").agg(F.sum("weight").alias("n"))
    return per_origin.orderBy(F.desc("n"), F.asc("src")).first()["src"]


def hops_from_hub(current: DataFrame, hub: str | None = None) -> DataFrame:
    """Fewest flights from the hub to every airport reachable along directed routes."""
    edges = route_edges(current)
    source = hub if hub is not None else busiest_hub(edges)
    return graph.bfs_hops(edges, source).select(F.col("node").alias("airport"), "hops")
