"""The row before each row of a key, in arrival order, safe for hot keys.

A plain ``lag`` puts every record of a key into one task.  Here each key's sequence is
cut into blocks of positions.  Rows look back within their block, and a small table with
the last row of each block serves the first row of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.operators.running import DEFAULT_BLOCK


def with_previous(df: DataFrame, keys: list[str], order: list[str], columns: list[str], out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the key's row before this one by ``order``, null for its first row.

    ``order[0]`` must be an integer position (an offset); ``order`` must be unique within a
    key.  Null keys are one key.
    """
    blocked = df.withColumns({"__key": F.struct(*keys), "__block": F.floor(F.col(order[0]) / block).cast("bigint")})
    row = F.struct(*columns)
    within = F.lag(row).over(Window.partitionBy("__key", "__block").orderBy(*order))
    lasts = blocked.groupBy("__key", "__block").agg(F.max_by(row, F.struct(*order)).alias("__last"))
    before = F.lag("__last").over(Window.partitionBy("__key").orderBy("__block")).alias("__before")
    lasts = lasts.select(F.col("__key").alias("__its_key"), F.col("__block").alias("__its_block"), before).where("__before IS NOT NULL")
    same = (F.col("__key") == F.col("__its_key")) & (F.col("__block") == F.col("__its_block"))
    found = blocked.withColumn("__within", within).join(lasts, same, "left")
    return found.select(*(F.col(c) for c in df.columns), F.coalesce("__within", "__before").alias(out))
