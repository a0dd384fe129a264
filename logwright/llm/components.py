"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.scratch import Scratch


def _toward_least(links: DataFrame) -> DataFrame:
    """Links (x, y) with x > y, once each."""
    return links.where("x <> y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Give every node ``x`` that has a link the least node ``y`` of its component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its least neighbour, then its smaller ones.  Each step is one aggregate and one join
    on nodes, so a hub only costs its own links.  The least node itself is left out.
    """
    stars, before = scratch.keep(_toward_least(links)), None
    while True:
        both = stars.unionByName(stars.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        large = scratch.keep(_toward_least(large))
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        stars = scratch.keep(_toward_least(small.unionByName(least.withColumnRenamed("m", "y"))))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return stars
        before = now
