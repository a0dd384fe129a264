"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theta sketches keep every hash until 2^LG_NOMINAL_ENTRIES distinct values, so small
# counts are exact; beyond that the relative standard error is about 1/sqrt(2^lg), 0.8%.
LG_NOMINAL_ENTRIES = 14


def distinct_sketch(col: Column, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> Column:
    """Aggregate: a theta sketch of the distinct text values (a mergeable binary column).

    The sketch library skips empty strings, so every value is prefixed with one fixed
    character: distinct values stay distinct and the empty string is counted.
    """
    tagged = F.concat(F.lit("#"), col.cast("string"))
    return F.call_function("theta_sketch_agg", tagged, F.lit(lg_nominal_entries))


def distinct_estimate(col: Column, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> Column:
    """Aggregate: estimated number of distinct values, exact below the sketch size."""
    return F.call_function("theta_sketch_estimate", distinct_sketch(col, lg_nominal_entries)).cast("bigint")
