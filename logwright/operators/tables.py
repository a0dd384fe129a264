"""Changelog tables: the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str], extra_aggs=None) -> DataFrame:
    """One row per key with ``columns`` of its last row by ``order`` (unique within a key).

    ``max`` over a struct led by the order columns is a partial aggregate, so a hot key is
    combined map-side before the shuffle.  Extra aggregates are computed in the same pass.
    """
    carried = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__c_{c}") for c in columns])
    aggs = [F.max(carried).alias("__latest")] + list(extra_aggs or [])
    agg = df.groupBy(*keys).agg(*aggs)
    extra_names = [c for c in agg.columns if c not in keys and c != "__latest"]
    return agg.select(
        *keys, *[F.col(f"__latest.__c_{c}").alias(c) for c in columns], *extra_names
    )
