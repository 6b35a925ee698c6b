"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staryard.llm.scratch import staged


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """One contraction: every node moves its larger, then its smaller, neighbours to the least one it knows."""
    both = pairs.select("node", "root").union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    larger = (both.join(least, "node").where("root > node")
              .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
    least = larger.groupBy("node").agg(F.min("root").alias("least"))
    smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"),
                                                                     F.col("least").alias("root"))
    return smaller.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: columns ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b`` in either order. Nodes without a link, and
    the smallest nodes themselves, have no row. Each step contracts the graph and stores
    it; the number of steps grows with the logarithm of the component size. No task holds
    the neighbours of a node together, so a hub may have any number of them.
    """
    pairs = staged(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    state = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found[0] == 0 or found == state:
            return pairs
        state = found
        pairs = staged(_towards_smallest(pairs), "components")
