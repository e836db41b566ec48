"""Route-network queries over current flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.plans import network
from runway.plans.current import current_flights
from runway.queries import sql_fragments as S
from runway.sources import landed


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_flights(landed.read_landed_rows(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of airports in the route network (damping 0.85)."""
    return network.airport_pagerank(_current(spark, data_dir))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected airport groups of the undirected route network."""
    return network.route_components(_current(spark, data_dir))


def hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from the busiest hub to each reachable airport."""
    return network.hops_from_hub(_current(spark, data_dir))


_EDGES = f"""edges AS (SELECT DISTINCT Origin AS src, Dest AS dst FROM ({S.CURRENT_FLIGHTS}) c)"""

ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
undirected AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
nodes AS (SELECT src AS node FROM undirected UNION SELECT dst FROM undirected),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, u.dst FROM reach r JOIN undirected u ON u.src = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS airport, component, count(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""

HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE {_EDGES},
hub AS (SELECT Origin FROM ({S.CURRENT_FLIGHTS}) c GROUP BY Origin
        ORDER BY count(*) DESC, Origin LIMIT 1),
bfs(node, hops) AS (
  SELECT Origin, 0 FROM hub
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.node
  WHERE b.hops < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges) n))
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""
