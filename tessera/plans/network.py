"""The flight network: airports as nodes and routes flown as edges.

The edge tables are aggregated from the flight records first (one row per route),
so the iterative algorithms work on routes, not on flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.flights import CANCELLED, DEST, ORIGIN
from tessera.session import prepare_session
from tessera.sources.tables import read_table


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "ontime")


def busiest_origin(ontime: DataFrame):
    """Origin id with the most rows (all rows count); ties go to the smallest id."""
    top = (ontime.groupBy(ORIGIN).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(ORIGIN).asc()).limit(1).first())
    return None if top is None else top[ORIGIN]


def hub_hop_distance(ontime: DataFrame) -> DataFrame:
    """Fewest flown legs (non-cancelled routes) from the busiest origin to each reachable airport."""
    source = busiest_origin(ontime)
    if source is None:
        return ontime.sparkSession.createDataFrame([], "airport_id INT, hops INT")
    edges = ontime.where(F.col(CANCELLED) <= 0.5).select(F.col(ORIGIN).alias("src"), F.col(DEST).alias("dst"))
    return graph.bfs_hops(edges, source).select(F.col("node").cast("int").alias("airport_id"),
                                                F.col("hops").cast("int"))


def run_hub_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_hop_distance(_ontime(spark, data_dir))


HUB_HOP_DISTANCE_SQL = """
WITH RECURSIVE src AS (
  SELECT origin_airport_id AS id FROM ontime GROUP BY origin_airport_id
  ORDER BY count(*) DESC, origin_airport_id LIMIT 1
), e AS (
  SELECT DISTINCT origin_airport_id AS a, dest_airport_id AS b FROM ontime WHERE cancelled <= 0.5
), bfs(node, hops) AS (
  SELECT id, 0 FROM src
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON e.a = bfs.node WHERE bfs.hops < 64
)
SELECT CAST(node AS INT) AS airport_id, CAST(min(hops) AS INT) AS hops FROM bfs GROUP BY node
"""


def route_graph_components(ontime: DataFrame) -> DataFrame:
    """Connected networks of airports (routes as undirected edges): smallest id and size of each."""
    edges = ontime.select(F.col(ORIGIN).alias("src"), F.col(DEST).alias("dst")).distinct()
    labels = graph.connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("airport_id"), F.col("component").cast("int").alias("component_id"),
        "component_size")


def run_route_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_graph_components(_ontime(spark, data_dir))


ROUTE_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT origin_airport_id AS a, dest_airport_id AS b FROM ontime
  UNION SELECT DISTINCT dest_airport_id, origin_airport_id FROM ontime
), nodes AS (SELECT DISTINCT a AS node FROM e),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, walk.label FROM walk JOIN e ON e.a = walk.node
), comp AS (SELECT node, min(label) AS component_id FROM walk GROUP BY node)
SELECT CAST(node AS INT) AS airport_id, CAST(component_id AS INT) AS component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
"""


def airport_pagerank(ontime: DataFrame) -> DataFrame:
    """Weighted PageRank of airports, edge weights being flight counts per route."""
    weights = ontime.groupBy(F.col(ORIGIN).alias("src"), F.col(DEST).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    nodes = (weights.select(F.col("src").alias("node"))
             .unionByName(weights.select(F.col("dst").alias("node"))).distinct())
    ranks = graph.pagerank(weights, nodes)
    return ranks.select(F.col("node").cast("int").alias("airport_id"), "rank")


def run_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_pagerank(_ontime(spark, data_dir))
