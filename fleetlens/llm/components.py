"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, integers);
    the root is the smallest node that can be reached.

    Links are rewired towards the smallest neighbour, in turn those to larger
    and to smaller nodes, until every node hangs on its root.  Each turn only
    takes minima and joins; the number of links never grows."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m")), "link-minima")
        # Every link (a, b), b < a, becomes (a, m): m is the smallest neighbour of b.
        larger = stored(edges.join(least, F.col("b") == F.col("node")).select("a", F.col("m").alias("b")).distinct(), "links")
        smallest = stored(larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node"), "link-minima")
        # Of the smaller neighbours of a, all hang on the smallest, and so does a.
        turned = larger.join(smallest, F.col("a") == F.col("node"))
        edges = stored(turned.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
