"""Top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    k: int,
    order: list[Column],
    group_by: list[str] | None = None,
    rank: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), overall or per group, ranked from 1.

    Overall: ``orderBy().limit()`` keeps a bounded top-k per task before merging.  Per
    group: candidates are first cut to ``k`` per (group, hash bucket), so a group with
    millions of rows never sits whole in one task; the final ranking sees at most
    ``k * salt_buckets`` rows per group.
    """
    if not group_by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_by, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order)
    return (
        candidates.withColumn(rank, F.row_number().over(final))
        .where(F.col(rank) <= k)
        .drop("__salt", "__r")
    )
