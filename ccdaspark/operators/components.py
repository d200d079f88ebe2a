"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: columns node, component.

    `links` has columns a and b, in any order and direction; nulls and self-links are ignored. Each round
    points the neighbours of every node at the smallest of them, first the larger neighbours and
    then the smaller ones. Chains shrink by a constant factor a round, so the number of rounds grows
    with the logarithm of the longest one. A node's neighbours are never gathered: the smallest is a
    partial aggregate that is joined back, where Spark can split the rows of a large node.
    """
    pointed = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pointed = stored(pointed, "components")
    before = None
    while True:
        both = pointed.unionByName(pointed.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pointed = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = tuple(pointed.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = pointed.select(F.col("b").alias("node")).distinct()
    return (pointed.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
