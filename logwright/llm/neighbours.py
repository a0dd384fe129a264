"""Each document together with the next one in the order of their ids."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.scratch import Scratch

#: Documents in one sorted block, and the most blocks; beyond that, blocks grow and their sort spills to disk.
BLOCK, MOST_BLOCKS = 1000, 10_000


def in_blocks(docs: DataFrame) -> DataFrame:
    """Add ``block``, cut at quantiles of doc_id: about ``BLOCK`` documents each, however uneven the ids are."""
    n = min(MOST_BLOCKS, max(2, -(-docs.count() // BLOCK)))
    cuts = F.percentile_approx("doc_id", [k / n for k in range(1, n)], max(10_000, 10 * n))
    cuts = sorted({float(x) for x in docs.agg(cuts).first()[0] or [0]})
    return Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="doc_id", outputCol="block").transform(docs)


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add next_<column> of the document with the next smaller doc_id, the largest after the last.

    Ids are cut into blocks that are sorted apart from each other.  The first document of
    each block also goes, last in order, to the block before it.
    """
    docs = in_blocks(docs)
    firsts = docs.groupBy("block").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("block")  # one row a block
    firsts = firsts.withColumn("guest_of", F.coalesce(F.lead("block").over(order), F.first("block").over(order)))
    # A written table has a known size, by which the planner decides to broadcast it.
    firsts = Scratch(docs.sparkSession, "neighbours").keep(firsts.select("doc_id", "guest_of"))
    rows = docs.join(firsts, "doc_id", "left")
    rows = rows.withColumn("at", F.explode(F.filter(F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")),
        F.struct(F.col("guest_of").alias("block"), F.lit(True).alias("guest")),
    ), lambda a: a["block"].isNotNull())))
    order = Window.partitionBy("at.block").orderBy("at.guest", F.desc("doc_id"))
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return rows.where("NOT at.guest").drop("block", "guest_of", "at")
