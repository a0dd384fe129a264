"""Routing records to branches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match_branch(branches: list[tuple[str, Column]]) -> Column:
    """Name of the first branch whose predicate holds, else null (the record is dropped)."""
    expr = None
    for name, predicate in branches:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return expr
