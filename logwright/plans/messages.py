"""App messages: ``id,type,createtime`` lines counted per id in event-time minutes with grace.

A message is valid with at least three fields and a strict ``yyyy-MM-dd HH:mm:ss`` UTC
createtime; the id is the first field as text.  Lateness is decided per record against
its partition's stream time, and a window is final once every partition's clock has
passed its end plus the grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.sketches import LG_NOMINAL_ENTRIES, distinct_estimate

from logwright.functions.text import field, split_fields, utf8_text
from logwright.functions.times import epoch_floor, parse_event_time, whole_seconds_between
from logwright.operators.windows import closing_clock, tumbling_window, with_stream_time
from logwright.sources.topics import distinct_records, read_log

LOG = "message_log"
WINDOW = 60
GRACE = 30
MONITOR_WINDOW = 600


def parse_messages(log: DataFrame) -> DataFrame:
    """Distinct records with id, type, createtime, event_time and the first failing reason."""
    recs = distinct_records(log.select("partition", "offset", "value"), ["partition", "offset"])
    df = recs.select("partition", "offset", "value", utf8_text("value").alias("raw")).withColumn(
        "__f", split_fields(F.col("raw"))
    )
    df = df.select(
        "partition", "offset", "value", "raw", F.size("__f").alias("n_fields"),
        field(F.col("__f"), 0).alias("id"), field(F.col("__f"), 1).alias("type"),
        field(F.col("__f"), 2).alias("createtime"),
    ).withColumn("event_time", parse_event_time(F.col("createtime")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("n_fields") < 3, F.lit("field_count"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    return df.withColumn("reason", reason)


def ingest(log: DataFrame) -> DataFrame:
    """Typed valid messages."""
    return parse_messages(log).where(F.col("reason").isNull()).select(
        "partition", "offset", "id", "type", "createtime", "event_time"
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Invalid messages with reason and raw text."""
    return parse_messages(log).where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def judged(log: DataFrame, grace: int = GRACE) -> DataFrame:
    """Valid messages with stream time, minute window and whether they count in it."""
    timed = with_stream_time(ingest(log).select("partition", "offset", "id", "event_time"), "event_time")
    start, end = tumbling_window(F.col("event_time"), WINDOW)
    deadline = F.col("window_end") + F.make_interval(secs=F.lit(grace))
    return (
        timed.withColumn("window_start", start).withColumn("window_end", end)
        .withColumn("counted", deadline > F.col("stream_time"))
    )


def window_counts(log: DataFrame, closed: bool, grace: int = GRACE) -> DataFrame:
    """Counts per id and window of the on-time messages, for closed or for open windows.

    The closing clock (the least final stream time over partitions) is a scalar subquery.
    """
    j = judged(log, grace)
    clock = closing_clock(ingest(log), "event_time")
    counts = j.where("counted").groupBy("id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))
    is_closed = counts["window_end"] + F.make_interval(secs=F.lit(grace)) <= clock
    return counts.where(is_closed if closed else ~is_closed)


def late_records(log: DataFrame, grace: int = GRACE) -> DataFrame:
    """Every valid message dropped as too late, with the clock that dropped it."""
    j = judged(log, grace).where(~F.col("counted"))
    return j.select(
        "partition", "offset", "id", "window_start", "event_time", "stream_time",
        whole_seconds_between(F.col("stream_time"), F.col("window_end")).alias("lateness_seconds"),
    )


def stream_time_trace(log: DataFrame) -> DataFrame:
    """Each valid message's partition stream time and how far its own time is behind it."""
    timed = with_stream_time(ingest(log).select("partition", "offset", "event_time"), "event_time")
    return timed.select(
        "partition", "offset", "event_time", "stream_time",
        whole_seconds_between(F.col("stream_time"), F.col("event_time")).alias("behind_seconds"),
    )


def late_summary(log: DataFrame, grace: int = GRACE) -> DataFrame:
    """Per partition: valid, counted and dropped messages and the largest lateness."""
    j = judged(log, grace).withColumn(
        "__late", F.when(~F.col("counted"), whole_seconds_between(F.col("stream_time"), F.col("window_end")))
    )
    return j.groupBy("partition").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if("counted").alias("counted"),
        F.count_if(~F.col("counted")).alias("dropped"),
        F.max("__late").alias("max_lateness_seconds"),
    )


def ids_per_window(log: DataFrame, lg_k: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Messages and estimated distinct ids per ten-minute window of createtime, late or not."""
    v = parse_messages(log).where(F.col("reason").isNull())
    return v.groupBy(epoch_floor(F.col("event_time"), MONITOR_WINDOW).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), distinct_estimate(F.col("id"), lg_k).alias("ids")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid messages with event time."""
    return ingest(read_log(spark, folder, LOG))


def final_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of closed windows, 30 s of grace."""
    return window_counts(read_log(spark, folder, LOG), closed=True)


def open_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current counts of windows still open at the end of input."""
    return window_counts(read_log(spark, folder, LOG), closed=False)


def grace_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages dropped as late, with their lateness."""
    return late_records(read_log(spark, folder, LOG))


def stream_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream time at every valid message."""
    return stream_time_trace(read_log(spark, folder, LOG))


def late_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counted and dropped messages per partition."""
    return late_summary(read_log(spark, folder, LOG))


def approx_ids_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ids per ten-minute window."""
    return ids_per_window(read_log(spark, folder, LOG))


def run_ingest_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Parse the message log once; write the typed table and the quarantine."""
    from pyspark import StorageLevel

    parsed = parse_messages(read_log(spark, folder, LOG)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {"messages": f"{out}/messages", "quarantine": f"{out}/quarantine"}
        parsed.where(F.col("reason").isNull()).select(
            "partition", "offset", "id", "type", "createtime", "event_time"
        ).write.mode("errorifexists").parquet(outputs["messages"])
        parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw").write.mode(
            "errorifexists"
        ).parquet(outputs["quarantine"])
        return outputs
    finally:
        parsed.unpersist()
