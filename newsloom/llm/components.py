"""Connected components of very large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node that has an edge; ``root`` is the smallest node reachable.

    Every step hangs the neighbours of a node under the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes: a number of
    steps logarithmic in the longest chain. Each step is two keyed aggregates
    with joins, so no component is ever held in one place.
    """
    links = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        before = state
        both = links.select(F.inline(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                                             F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi")
                 .select(F.inline(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))))
                 .where("hi != lo").distinct())
        links = stored(small)
