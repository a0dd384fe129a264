"""Columns computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, evaluated exactly once per row.

    A later filter on a projected column is pushed below the projection by inlining its
    expression, so an expensive parse (JSON, a decoder UDF) would run once in the filter
    and again in the projection.  Producing the columns from a one-row generator stops
    that: predicates on generator output stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
