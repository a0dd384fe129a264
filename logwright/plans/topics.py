"""Topic archives as a whole: decoding, delivery audit, skew report and deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.times import utc_date
from logwright.operators.ranking import top_k
from logwright.schemas import ENVELOPE_COLUMNS, RECORD_ID
from logwright.sources.topics import decode_text, distinct_records, read_log

TEXT_LOGS = ["purchase_log", "play_log", "message_log", "text_log", "update_log", "student_log"]
ALL_LOGS = TEXT_LOGS + ["user_log"]
HOT_KEYS = 10


def union_logs(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Several topic archives as one envelope DataFrame."""
    return reduce(DataFrame.unionByName, [read_log(spark, folder, n) for n in names])


def scan_decode(logs: DataFrame) -> DataFrame:
    """Distinct records with key and value decoded as UTF-8 text."""
    recs = distinct_records(logs, RECORD_ID)
    return decode_text(recs).select("topic", "partition", "offset", "timestamp", "key_text", "value_text")


def delivery_audit(logs: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, replays, offset range, gaps, time range.

    Two-level aggregate: rows per offset first (combined map-side), then per partition.
    """
    per_offset = logs.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("__rows"), F.min("timestamp").alias("__ts"))
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("__ts").alias("first_timestamp"),
        F.max("__ts").alias("last_timestamp"),
    )
    return per_part.select(
        "topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("replayed"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_timestamp", "last_timestamp",
    )


def hot_keys(logs: DataFrame, k: int = HOT_KEYS) -> DataFrame:
    """The ``k`` most frequent keys per topic and their share of the topic's records."""
    recs = distinct_records(logs.select(*RECORD_ID, "key"), RECORD_ID)
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("__all"))
    # Null keys rank last and are dropped afterwards, so that both uses share one aggregate.
    order = [F.col("key").isNull(), F.col("records").desc(), F.col("key").asc()]
    ranked = top_k(per_key, k, order, ["topic"]).where(F.col("key").isNotNull())
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "key", "records", (F.col("records") / F.col("__all")).alias("share")
    )


def dedupe(logs: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset), all envelope columns."""
    return distinct_records(logs, RECORD_ID).select(*ENVELOPE_COLUMNS)


def write_archive(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an archive partitioned by topic and UTC record date."""
    records.withColumn("record_date", utc_date(F.col("timestamp"))).write.mode(mode).partitionBy(
        "topic", "record_date"
    ).parquet(path)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def topic_scan_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The six text topics with keys and values decoded."""
    return scan_decode(union_logs(spark, folder, TEXT_LOGS))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every topic partition."""
    return delivery_audit(union_logs(spark, folder, ALL_LOGS))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent keys per topic."""
    return hot_keys(union_logs(spark, folder, ALL_LOGS))


def archive_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive with replayed rows removed."""
    return dedupe(union_logs(spark, folder, ALL_LOGS))
