"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import stored


def _joined(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a")).drop("_a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has the integer columns a and b. Each round hangs the larger neighbours
    of every node, then the smaller ones, on the smallest of them, until each component is a
    star. Nodes with very many links are aggregated before the shuffle and split in
    the joins. No links give no rows.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") != F.col("b")).distinct(), "components")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _joined(both, least).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), "components")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _joined(larger, least).where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
