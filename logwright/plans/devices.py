"""Device updates: the update log read as a keyed table.

A key's latest record is its last in arrival order (offset, then partition).  A null
value deletes the key.  A value is well formed when it has exactly three
comma-separated fields (trailing empty fields dropped).  The well-formedness filter
applies to the latest value only, so a bad update removes the key rather than bringing
back an older good value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.functions.text import split_fields, utf8_text
from logwright.operators.fold import ordered_fold
from logwright.operators.tables import latest_per_key
from logwright.sources.topics import distinct_records, read_log

LOG = "update_log"
FIELDS = 3
DEFAULT_AS_OF = "2026-03-05 12:00:00"


def well_formed(value_text: Column) -> Column:
    """Non-null with exactly three fields."""
    return value_text.isNotNull() & (F.size(split_fields(value_text)) == F.lit(FIELDS))


def keyed_records(log: DataFrame) -> DataFrame:
    """Distinct records with a key: key, value (text), partition, offset, timestamp."""
    recs = log.where(F.col("key").isNotNull()).select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), "partition", "offset", "timestamp"
    )
    return distinct_records(recs, ["partition", "offset"])


def compact(log: DataFrame) -> DataFrame:
    """Latest record per key, deletes kept as null values (log compaction)."""
    return latest_per_key(keyed_records(log), ["key"], ["offset", "partition"], ["partition", "offset", "timestamp", "value"])


def latest_table(log: DataFrame) -> DataFrame:
    """Latest value per key; keys whose latest value is null are absent."""
    return compact(log).where(F.col("value").isNotNull()).select("key", "value", "partition", "offset")


def valid_latest_table(log: DataFrame) -> DataFrame:
    """Latest value per key, kept only when that value is well formed."""
    return compact(log).where(well_formed(F.col("value"))).select("key", "value", "partition", "offset")


def valid_changelog(log: DataFrame) -> DataFrame:
    """One change per record: the value when well formed, else a delete (null)."""
    recs = keyed_records(log)
    return recs.select("partition", "offset", "key", F.when(well_formed(F.col("value")), F.col("value")).alias("new_value"))


def snapshot_as_of(log: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest-value table from records appended up to ``as_of`` (UTC).

    The time filter is on the envelope timestamp, so it reaches the Parquet scan.
    """
    bound = F.to_timestamp(F.lit(as_of + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    return latest_table(log.where(F.col("timestamp") <= bound))


def churn(log: DataFrame) -> DataFrame:
    """Per key: updates, deletes, malformed values, first and last time, and liveness."""
    recs = keyed_records(log).withColumn("__ok", well_formed(F.col("value")))
    extra = [
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("value").isNull()).alias("deletes"),
        F.count_if(F.col("value").isNotNull() & ~F.col("__ok")).alias("malformed"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ]
    out = latest_per_key(recs, ["key"], ["offset", "partition"], ["__ok"], extra)
    return out.select("key", "updates", "deletes", "malformed", "first_seen", "last_seen", F.col("__ok").alias("live"))


# The example fold: status transitions per device.  The status is the first field of a
# well-formed value; a transition is a change from the previous well-formed status.
STATUS_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("updates", T.LongType()),
        T.StructField("transitions", T.LongType()),
        T.StructField("last_status", T.StringType()),
    ]
)


def _status_init():
    return {"updates": 0, "transitions": 0, "last_status": None}


def _status_step(acc, rec):
    acc["updates"] += 1
    value = rec.get("value")
    if value is not None:
        fields = value.rstrip(",").split(",") if value.strip(",") else []
        if value == "":
            fields = [""]
        if len(fields) == FIELDS:
            status = fields[0]
            if acc["last_status"] is not None and status != acc["last_status"]:
                acc["transitions"] += 1
            acc["last_status"] = status
    return acc


def _status_finish(acc):
    return acc


def status_transitions(log: DataFrame) -> DataFrame:
    """Ordered fold per device key: updates, status transitions and the last status."""
    recs = keyed_records(log).select("key", "partition", "offset", "value")
    return ordered_fold(
        recs, ["key"], ["offset", "partition"], _status_init, _status_step, _status_finish, STATUS_FOLD_SCHEMA
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def valid_table_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest well-formed value per device."""
    return valid_latest_table(read_log(spark, folder, LOG))


def valid_table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The filtered table's change per update."""
    return valid_changelog(read_log(spark, folder, LOG))


def table_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per device, deletes applied."""
    return latest_table(read_log(spark, folder, LOG))


def compacted_log(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted update log with tombstones."""
    return compact(read_log(spark, folder, LOG))


def table_snapshot_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest-value table as of a time."""
    return snapshot_as_of(read_log(spark, folder, LOG), as_of)


def key_churn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update, delete and malformed counts per device, with liveness."""
    return churn(read_log(spark, folder, LOG))


def ordered_status_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Status transitions per device from an ordered fold of its updates."""
    return status_transitions(read_log(spark, folder, LOG))
