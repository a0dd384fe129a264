"""Final counts per window over several topics whose partitions have clocks of their own.

A partition's clock is the largest event time that it has delivered.  A record counts in
its window unless its own partition had passed the window's end by the grace period.  A
window is final once every partition of every topic has passed it so, and only then
goes out.

Two queries share the work.  The first one keeps each partition's clock, drops late
records and sums the others by window.  The second one follows these few sums with a
checkpoint of its own, and keeps the windows that are still open.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.text import split_fields, utf8_text
from logwright.functions.times import parse_event_time
from logwright.sources.topics import read_log_stream
from logwright.streaming.keyed import advance_keys, run_to_end

SIZE, GRACE = 60, 30
_SECOND = 1_000_000
_SUMS = "topic string, partition int, offset bigint, clock bigint, starts array<bigint>, counts array<bigint>"


def event_times(log: DataFrame) -> DataFrame:
    """``time`` in microseconds of the records whose third field is a valid time."""
    fields = log.select("topic", "partition", "offset", split_fields(utf8_text("value")).alias("fields"))
    time = parse_event_time(F.get("fields", F.lit(2)))
    return fields.select("topic", "partition", "offset", F.unix_micros(time).alias("time")).where("time IS NOT NULL")


def _sum_partition(value: tuple | None, records: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
    """Advance a partition's clock over its new records, and count those that are in time."""
    clock, turn = value or (np.iinfo(np.int64).min, 0)
    time = records["time"].to_numpy()
    clocks = np.maximum(np.maximum.accumulate(time), clock)
    starts = time // (SIZE * _SECOND) * (SIZE * _SECOND)
    starts, counts = np.unique(starts[starts + (SIZE + GRACE) * _SECOND > clocks], return_counts=True)
    row = {"topic": records["topic"].iloc[0], "partition": records["partition"].iloc[0], "offset": turn, "clock": clocks[-1]}
    return (int(clocks[-1]), turn + 1), pd.DataFrame([{**row, "starts": starts.tolist(), "counts": counts.tolist()}])


def _close_windows(topics: int, partitions: int):
    """Add sums to the open windows, and give out those that every partition has passed.

    The value holds each partition's clock, and the open windows' starts and counts, those
    of all topics for one window after the other.
    """

    def advance(value: tuple | None, sums: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        clocks, starts, counts = value or ([None] * partitions, [], [])
        clocks = list(clocks)
        open_windows = {s: list(counts[k * topics : (k + 1) * topics]) for k, s in enumerate(starts)}
        for row in sums.itertuples(index=False):
            clocks[row.partition] = int(row.clock)
            for start, n in zip(row.starts, row.counts):
                open_windows.setdefault(int(start), [0] * topics)[row.topic_index] += int(n)
        passed = -1 if None in clocks else min(clocks) - (SIZE + GRACE) * _SECOND
        closed = sorted(s for s in open_windows if s <= passed and None not in clocks)
        rows = pd.DataFrame({"start": closed, "counts": [open_windows.pop(s) for s in closed]})
        return (clocks, list(open_windows), [n for c in open_windows.values() for n in c]), rows

    return advance


def final_windows_stream(
    spark: SparkSession, sources: list[str], partitions: dict[str, list[int]], sums: str, out: str, checkpoint: str, **options
) -> None:
    """Count what has arrived since the last run, and append the windows that have become final.

    ``partitions`` lists the partitions of each topic.  No window closes before each of them
    has delivered a valid record, however late it starts.  One that is not listed stops the
    query, as windows might have closed without it.
    """
    logs = [read_log_stream(spark, source, **options) for source in sources]
    times = event_times(logs[0])
    for log in logs[1:]:
        times = times.unionByName(event_times(log))
    run_to_end(advance_keys(times, ["topic", "partition"], "clock bigint, turn bigint", _SUMS, _sum_partition), f"{checkpoint}/sums", sums)

    known = [(t, p) for t in partitions for p in partitions[t]]
    place = F.array_position(F.array(*(F.lit(f"{p} {t}") for t, p in known)), F.concat_ws(" ", "partition", "topic"))
    place = F.when(place > 0, place - 1).otherwise(F.raise_error(F.concat(F.lit("partition not listed: "), "topic", F.lit(" "), "partition")))
    topic_index = F.array_position(F.array(*map(F.lit, partitions)), F.col("topic")) - 1
    parts = spark.readStream.schema(_SUMS).parquet(sums).select(
        F.lit(0).alias("clock_group"), place.cast("int").alias("partition"), "offset", topic_index.cast("int").alias("topic_index"),
        "clock", "starts", "counts",
    )
    state = "clocks array<bigint>, starts array<bigint>, counts array<bigint>"
    # All sums meet in one group: a few numbers for each partition and micro-batch.
    closed = advance_keys(parts, ["clock_group"], state, "start bigint, counts array<bigint>", _close_windows(len(partitions), len(known)))
    run_to_end(closed, f"{checkpoint}/windows", out)


def final_windows(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """All final windows so far, with one column of counts for each topic."""
    rows = spark.read.schema("start bigint, counts array<bigint>").parquet(out)
    return rows.select(F.timestamp_micros("start").alias("window_start"), *(F.get("counts", F.lit(k)).alias(c) for k, c in enumerate(columns)))
