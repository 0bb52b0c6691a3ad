"""Connected components of the team-mate graph.

Drivers are nodes; two drivers are linked when they have results in the same
race for the same constructor. Instead of linking every pair of a team's
entries, each entry is linked to the smallest driver of its (race, constructor)
group: a star has the same components as the full clique and only as many
edges as entries.

Components come from contracting the graph. Every node with a smaller neighbour joins
the smallest one, and whoever that one joined in turn; then each group becomes one node,
and only links between groups remain. At least half of the linked nodes go in each round,
so all rounds together handle few more links than the first. Every step is stored, which
cuts the lineage, so a lost executor only recomputes the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.reports import latest_results
from paddock.session import stored
from paddock.sources.tables import read_feed_table


def teammate_edges(results: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst) between team-mates, plus one self-edge per node."""
    r = latest_results(results).where(F.col("driverId").isNotNull())
    nodes = r.select(F.col("driverId").alias("v")).distinct()
    entries = r.where(F.col("raceId").isNotNull() & F.col("constructorId").isNotNull()) \
        .select("raceId", "constructorId", "driverId")
    hubs = entries.groupBy("raceId", "constructorId").agg(F.min("driverId").alias("hub"))
    star = (entries.join(hubs, ["raceId", "constructorId"], "inner")
            .where(F.col("driverId") != F.col("hub"))
            .select(F.col("driverId").alias("src"), F.col("hub").alias("dst")).distinct())
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    selfs = nodes.select(F.col("v").alias("src"), F.col("v").alias("dst"))
    return both.unionByName(selfs).distinct()


def _joined(links: DataFrame) -> DataFrame:
    """(v, label): every node with a smaller neighbour, and the node without one that it ends at."""
    up = stored(links.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("label")), "joined")
    while True:
        targets = up.select(F.col("label").alias("v")).distinct()
        further = stored(up.join(targets, "v").select(F.col("v").alias("label"), F.col("label").alias("next")), "further")
        if further.isEmpty():
            return up
        up = stored(up.join(further, "label", "left").select("v", F.coalesce("next", "label").alias("label")), "joined")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(v, label) per node, where label is the smallest node it can reach.

    ``edges`` has (src, dst), in either direction or both; a node without links needs a
    self-edge.
    """
    edges = stored(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
                   "edges")
    links, rounds = edges.where("src > dst"), []
    while not links.isEmpty():
        joined = _joined(links)
        rounds.append(joined)
        # Most links lead to the node that their other end has joined, and are done.
        left = links.join(joined.toDF("src", "a"), "src").where("a <> dst") \
            .select("a", "dst").distinct()
        ends = left.join(joined.toDF("dst", "b"), "dst", "left") \
            .select("a", F.coalesce("b", "dst").alias("b")).where("a <> b")
        links = stored(ends.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct(), "links")
    labels = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct().withColumn("label", F.col("v"))
    for joined in rounds:
        labels = labels.join(joined.toDF("label", "next"), "label", "left") \
            .select("v", F.coalesce("next", "label").alias("label"))
    return stored(labels, "components")


def teammate_network_components(spark: SparkSession, results: DataFrame) -> DataFrame:
    labels = connected_components(spark, teammate_edges(results))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label", "inner")
            .select(F.col("v").alias("driverId"), F.col("label").alias("component"), "size"))


def run_teammate_network_components(spark: SparkSession, d: str) -> DataFrame:
    return teammate_network_components(spark, read_feed_table(spark, d, "results"))


TEAMMATE_NETWORK_COMPONENTS_SQL = r"""
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY landed_at DESC) AS rn
    FROM results WHERE resultId IS NOT NULL) WHERE rn = 1 AND driverId IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.driverId AS src, b.driverId AS dst
  FROM latest a JOIN latest b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
  UNION SELECT DISTINCT driverId, driverId FROM latest),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
comp AS (SELECT src AS driverId, min(dst) AS component FROM reach GROUP BY 1)
SELECT driverId, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
