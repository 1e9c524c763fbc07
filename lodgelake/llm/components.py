"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.tables import store


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour or itself."""
    both = links.union(links.select("b", "a")).distinct()
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select("b", "root")


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    return down.join(least, "a").select("b", "root").union(least.select("a", "root"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Each round's links are written to the shared folder. Rounds grow with the logarithm of the
    longest path, not with the number of links.
    """
    state, links = None, store(links.toDF("a", "b").where("a != b").distinct(), "links")
    while True:
        contracted = _small_star(_large_star(links).toDF("a", "b")).toDF("a", "b").where("a != b").distinct()
        links = store(contracted, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
