"""Folds of device updates on a live topic: by default, each device's current status and for how long it has held."""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.functions.text import split_fields, utf8_text
from logwright.operators.fold import ordered_fold
from logwright.plans.devices import well_formed
from logwright.sources.topics import read_log_stream
from logwright.streaming.keyed import folded_values, read_values
from logwright.streaming.updates import each_new_batch

STATUS = "updates bigint, status string, since bigint, changes bigint, run bigint, longest_run bigint"


def no_status() -> tuple:
    """Before a device's first update."""
    return 0, None, None, 0, 0, 0


def next_status(value: tuple, record: Any) -> tuple:
    """Count an update, and begin a new run where its status differs from the one before."""
    updates, status, since, changes, run, longest = value
    if updates and record.status == status:
        run += 1
    else:
        changes += updates > 0
        status, since, run = record.status, record.time, 1
    return updates + 1, status, since, changes, run, max(longest, run)


def device_fold_stream(
    spark: SparkSession, source: str, checkpoint: str, state: str = STATUS,
    init: Callable[[], tuple] = no_status, step: Callable[[tuple, Any], tuple] = next_status, **options,
) -> None:
    """Fold the well-formed updates that have arrived since the last run into each device's value.

    ``step(value, record)`` gets the value so far, beginning with ``init()``, and a record
    with ``key``, ``partition``, ``offset``, ``time`` (microseconds), ``status`` and the
    whole ``text``.  ``state`` is the schema of the value.
    """
    values = folded_values(spark, checkpoint, f"key string, {state}")
    schema = T.StructType.fromDDL(state)
    names = schema.fieldNames()

    def updates(log: DataFrame) -> DataFrame:
        log = log.where("key IS NOT NULL").withColumn("text", utf8_text("value")).where(well_formed(F.col("text")))
        return log.select(
            utf8_text("key").alias("key"), "partition", "offset", F.unix_micros("timestamp").alias("time"),
            F.get(split_fields(F.col("text")), F.lit(0)).alias("status"), "text",
        )

    def advance(value: tuple, record: dict) -> tuple:
        # A device's stored value comes before its new records.
        stored = record.pop("stored")
        return step(value, SimpleNamespace(**record)) if stored is None else tuple(stored[n] for n in names)

    def apply(records: DataFrame, batch_id: int) -> None:
        before = values.read(before=batch_id).join(records.select("key").distinct(), "key", "left_semi")
        before = before.select(
            "key", F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"), F.lit(0).cast("long").alias("time"),
            F.lit("").alias("status"), F.lit("").alias("text"), F.struct(*names).alias("stored"),
        )
        both = before.unionByName(records, allowMissingColumns=True)
        folded = ordered_fold(both, ["key"], ["offset", "partition"], init, advance, lambda value: dict(zip(names, value)), schema)
        values.write(folded, batch_id)

    each_new_batch(read_log_stream(spark, source, **options), checkpoint, updates, apply)


def device_status(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every device's status as the stream has folded it so far."""
    since = F.timestamp_micros("since").alias("since")
    return read_values(spark, checkpoint).select("key", "updates", "status", since, "changes", "longest_run")
