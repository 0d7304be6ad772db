"""Connected components of a link table by alternating star contraction.

Every round replaces links by links to smaller neighbours, so the link table
never grows and long chains shorten by half or more.  Minima are combined
before the shuffle and joined back, so a node with very many links is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import growing, stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return (both.join(growing(lowest), "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(growing(lowest), "a").filter(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns; order and repetition do not matter and
    links of a node with itself are ignored.  Returns ``node``, ``root`` for the
    nodes that are not their own root; an empty input gives an empty result.
    """
    a, b = links.columns
    edges = stored(links.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
