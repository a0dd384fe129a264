"""Sessions of players: events with less than half an hour between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.functions.times import epoch_floor
from logwright.plans.plays import LOG, parse_plays
from logwright.sources.topics import read_log

GAP = 30 * 60
#: Seconds of events that one task puts in order for a player.
BLOCK = 6 * 3600


def _joined(parts: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Join periods of each key that begin less than ``gap`` seconds after the one before has ended."""
    order = Window.partitionBy("id", *within).orderBy("session_start")
    since = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order))
    begins = F.coalesce(since >= gap * 1_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy("id", *within, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("session")


def sessions(events: DataFrame, gap: int = GAP, block: int = BLOCK) -> DataFrame:
    """Sessions from ``id`` and ``event_time``: a new one starts ``gap`` seconds or more after the event before.

    Each block of time is cut into sessions by itself.  What it leaves of a player is at
    most one period for each gap and block, however many events there were, and these few are joined
    across the blocks.
    """
    moments = events.groupBy("id", "event_time").agg(F.count("*").alias("events"))
    parts = moments.select(
        "id", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), "events",
        epoch_floor(F.col("event_time"), block).alias("block"),
    )
    return _joined(_joined(parts, ["block"], gap).drop("block"), [], gap)


def play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every player over all events with a valid id and time."""
    plays = parse_plays(read_log(spark, folder, LOG), record_time=False)
    return sessions(plays.where("n_fields >= 3 AND id IS NOT NULL AND event_time IS NOT NULL"))
