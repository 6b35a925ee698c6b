"""Route network reach: fewest flights between every pair of connected airports.

A breadth-first search run as Spark joins. Every origin starts at its direct routes;
each round joins the newest frontier with the edge list, drops pairs already reached and
keeps the rest at one more hop. The number of rounds is the network's diameter, and the
visited set holds at most one row per ordered airport pair, so it grows with the number
of airports, not with the bookings. Each round is checkpointed to the session's shared
checkpoint folder so the plan stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.plans.bookings.analytics.common import distinct_rows
from staryard.session import checkpoint_root, new_scratch_dir
from staryard.sources.raw import read_parquet_table


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) with both codes present and different."""
    return (flights.select(F.col("airport_src").alias("src"), F.col("airport_dst").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def shortest_hops(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(origin, destination, hops) for every reachable ordered pair of distinct nodes."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    visited = edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"),
                           F.lit(1).alias("hops")).checkpoint()
    frontier = visited
    hops = 1
    while max_rounds is None or hops < max_rounds:
        step = (frontier.join(edges, frontier["destination"] == edges["src"])
                .select("origin", F.col("dst").alias("destination"))
                .where(F.col("origin") != F.col("destination"))
                .distinct())
        new = step.join(visited.select("origin", "destination"), ["origin", "destination"], "left_anti")
        hops += 1
        frontier = new.select("origin", "destination", F.lit(hops).alias("hops")).checkpoint()
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier).checkpoint()
    return visited


def airport_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least number of flights from each airport to every airport reachable from it."""
    edges = route_edges(read_parquet_table(spark, source_dir, "flight_bookings"))
    return shortest_hops(edges).select("origin", "destination", F.col("hops").cast("int"))


AIRPORT_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT airport_src AS src, airport_dst AS dst FROM flight_bookings
  WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL AND airport_src <> airport_dst),
r(origin, destination, hops) USING KEY (origin, destination) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.origin, e.dst, r.hops + 1 FROM r JOIN e ON r.destination = e.src
  WHERE r.origin <> e.dst
    AND NOT EXISTS (SELECT 1 FROM recurring.r v WHERE v.origin = r.origin AND v.destination = e.dst))
SELECT origin, destination, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY ALL
"""


# Share of an airport's importance that it passes on; steps worked out in one job, and the
# largest relative change over them that ends the iteration.
PASSED_ON = 0.85
STEPS = 8
TOLERANCE = 1e-6


def importance(links: DataFrame) -> DataFrame:
    """Rank nodes by what reaches them through other important nodes: columns ``node`` and ``importance``.

    ``links`` has ``src``, ``dst`` and a positive ``weight`` for each pair. A node passes PASSED_ON of its importance
    on to the nodes it leads to, by weight; one that leads nowhere passes it to all. The rest is
    spread evenly. All add up to 1.

    What is spread evenly is the same for every node. It is set to 1 here, which makes each step one
    join and one sum over the links, and the results are scaled to add up to 1 at the end.
    """
    spark, folder = links.sparkSession, new_scratch_dir(links.sparkSession, "importance")
    leaving = links.groupBy("src").agg(F.sum("weight").alias("all"))
    links.join(leaving, "src").select("src", "dst", (PASSED_ON * F.col("weight") / F.col("all")).alias("share")).write.parquet(f"{folder}/links")
    shares = spark.read.parquet(f"{folder}/links")
    base = shares.select(F.col("src").alias("node")).union(shares.select("dst")).distinct().withColumn("value", F.lit(1.0))
    base.write.parquet(f"{folder}/step=0")
    base = ranks = spark.read.parquet(f"{folder}/step=0")
    for step in count(1):
        later = ranks
        for _ in range(STEPS):
            passed = later.join(shares, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), (F.col("value") * F.col("share")).alias("value"))
            later = base.union(passed).groupBy("node").agg(F.sum("value").alias("value"))
        later.write.parquet(f"{folder}/step={step}")
        later = spark.read.parquet(f"{folder}/step={step}")
        change = later.join(ranks.withColumnRenamed("value", "before"), "node").agg(F.max(F.col("value") / F.col("before") - 1)).first()[0]
        ranks = later
        if change is None or change < TOLERANCE:
            break
    total = ranks.agg(F.sum("value")).first()[0]
    return ranks.select("node", (F.col("value") / F.lit(total)).alias("importance"))


def airport_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different airports, with the number of distinct bookings from one to the other as ``weight``."""
    rows = distinct_rows(spark, source_dir, "flight_bookings").where("airport_src != airport_dst")
    return rows.groupBy(F.col("airport_src").alias("src"), F.col("airport_dst").alias("dst")).agg(F.count("*").alias("weight"))


def airport_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports ranked by the flights that reach them from other important airports."""
    return importance(airport_links(spark, source_dir)).withColumnRenamed("node", "airport")
