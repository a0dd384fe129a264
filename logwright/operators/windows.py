"""Event-time windows, stream time and late data, decided per record.

Stream time at a record is the largest event time seen in its topic partition up to and
including it, in offset order.  A record counts in a window only while
``window_end + grace > stream_time``; a window is final once
``window_end + grace <= stream_time`` on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.times import epoch_floor
from logwright.operators.running import running_aggregate

# Offsets per block of a clock.  A log has few clocks, each with many records, so blocks
# are smaller than for totals per key.
CLOCK_BLOCK = 1 << 18


def with_stream_time(
    df: DataFrame,
    time_col: str,
    out: str = "stream_time",
    clock: list[str] | None = None,
    block: int = CLOCK_BLOCK,
) -> DataFrame:
    """Add each record's stream time: the running max of ``time_col`` per clock in offset order.

    The clock is the topic partition by default.  Computed with the blocked prefix, so a
    large partition is spread over many tasks.
    """
    clock = clock or ["partition"]
    micros = df.withColumn("__t", F.unix_micros(F.col(time_col)))
    out_df = running_aggregate(micros, clock, ["offset"], "__t", "__st", how="max", block=block)
    return out_df.withColumn(out, F.timestamp_micros(F.col("__st"))).drop("__t", "__st")


def tumbling_window(ts: Column, seconds: int) -> tuple[Column, Column]:
    """Epoch-aligned, half-open ``[start, start + size)`` window of a timestamp."""
    start = epoch_floor(ts, seconds)
    return start, start + F.make_interval(secs=F.lit(seconds))


def hopping_windows(df: DataFrame, ts: str, size: int, slide: int) -> DataFrame:
    """One row per record and window holding it: windows of ``size`` seconds every ``slide``.

    Adds ``window_start`` and ``window_end``.  Each record falls in ``ceil(size/slide)``
    windows.
    """
    n = -(-size // slide)
    slide_us = slide * 1_000_000
    last_start = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).cast("bigint") * F.lit(slide_us)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: last_start - j * F.lit(slide_us))
    size_us = size * 1_000_000
    return (
        df.withColumn("__start", F.explode(starts))
        .where(F.col("__start") + F.lit(size_us) > F.unix_micros(F.col(ts)))
        .withColumn("window_start", F.timestamp_micros(F.col("__start")))
        .withColumn("window_end", F.timestamp_micros(F.col("__start") + F.lit(size_us)))
        .drop("__start")
    )


def closing_clock(df: DataFrame, time_col: str, clock: list[str] | None = None) -> Column:
    """Scalar: the smallest final stream time over all clocks (partitions) in ``df``.

    Evaluated as a scalar subquery, so no row of the input goes through the driver.
    """
    clock = clock or ["partition"]
    finals = df.groupBy(*clock).agg(F.max(time_col).alias("__final"))
    return finals.select(F.min("__final")).scalar()
