"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of its neighbours."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b`` (LONG).

    Alternates two steps until nothing changes: every node first links its
    larger neighbours, then itself and its smaller neighbours, to the smallest
    one. The links thus turn into stars, in a number of turns that grows with
    the logarithm of the longest chain. The links and each turn are stored, so
    nothing is computed again and a lost executor costs only part of one turn.
    Joins merge sorted rows: copies of one side for every executor would pass
    through the driver's memory.
    """
    links = stored(links.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _nearest(both).withColumn("root", F.least("node", "root"))
        large = (both.join(near.hint("merge"), both.a == near.node).filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        near = _nearest(large)
        small = (large.join(near.hint("merge"), large.a == near.node).filter(F.col("b") != F.col("root"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(near.select(F.col("node").alias("a"), F.col("root").alias("b"))).distinct())
        links = stored(small, "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
