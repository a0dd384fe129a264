"""Running (prefix) aggregates per key in arrival order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(position)`` puts every record of a key in one
task, so a key holding a third of a log would serialise the job.  Here each key's
sequence is cut into blocks of ``block`` consecutive positions, and each block is scanned
in its own task.  Block totals come from an ordinary aggregate that combines map-side;
only keys with an earlier block get a row in the prefix table.  The large side is
shuffled once, on (key, block), and the join with the prefix keeps that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions (offsets) per block.  A block holds at most this many records per topic
# partition.  Most keys fit one block, so the prefix table holds little but the hot keys.
DEFAULT_BLOCK = 1 << 22

_KEY = "__key"
_BLOCK = "__block"
_LOCAL = "__local"
_BEFORE = "__before"

# Comes before every block of positions.
_FIRST = -(1 << 63)

_AGGREGATES = {"sum": F.sum, "count": F.count, "max": F.max}


def _combine(how: str, a: Column, b: Column) -> Column:
    """Of two partial results; a null one has no values."""
    both = F.greatest(a, b) if how == "max" else a + b
    return F.coalesce(both, a, b)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str | None,
    out: str,
    how: str = "sum",
    block: int = DEFAULT_BLOCK,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` (sum, count or max) of ``value`` over each key's rows up to
    and including this one, ordered by ``order``.  ``order[0]`` must be an integer position
    (an offset); ``order`` must be unique within a key.  Null values are skipped, and null
    keys are one key.  ``start`` (``keys`` and ``out``) holds what keys have reached before
    these rows, each key once.
    """
    v = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    # A struct is never null and equals another with the same nulls, so plain equality joins it.
    blocked = df.withColumns(
        {_KEY: F.struct(*keys), _BLOCK: F.floor(F.col(order[0]) / F.lit(block)).cast("bigint")}
    )
    up_to_here = Window.partitionBy(_KEY, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn(_LOCAL, _AGGREGATES[how](v).over(up_to_here))
    earlier_blocks = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(_KEY, _BLOCK).agg(_AGGREGATES[how](v).alias("__total"))
    if start is not None:
        reached = F.col(out).cast(totals.schema["__total"].dataType).alias("__total")
        totals = totals.unionByName(start.select(F.struct(*keys).alias(_KEY), F.lit(_FIRST).alias(_BLOCK), reached))
    over_totals = F.max("__total") if how == "max" else F.sum("__total")
    before = totals.select(
        F.col(_KEY).alias("__its_key"), F.col(_BLOCK).alias("__its_block"), over_totals.over(earlier_blocks).alias(_BEFORE)
    ).where(F.col(_BEFORE).isNotNull())
    same = (F.col(_KEY) == F.col("__its_key")) & (F.col(_BLOCK) == F.col("__its_block"))
    return local.join(before, same, "left").select(
        *[F.col(c) for c in df.columns], _combine(how, F.col(_BEFORE), F.col(_LOCAL)).alias(out)
    )
