"""The user topic as profile changes, and rewritten under one value schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.avro import avro_body, decode_framed, frame
from logwright.operators.once import with_computed_once
from logwright.operators.previous import with_previous
from logwright.operators.running import DEFAULT_BLOCK
from logwright.plans.registry import registry, schema_text
from logwright.plans.users import LOG, USER_FIELDS, decode_users
from logwright.session import scratch_folder
from logwright.sources.topics import distinct_records, read_log, write_topic

#: Value schemas of the user topic, the newest last.
VALUE_SCHEMAS = (2, 3)
PROFILE = [name for name, _ in USER_FIELDS]


def profile_changes(decoded: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The change that each decoded record with a user makes: insert, update or delete, and the new profile.

    A null value deletes, also a user without a profile.  A user's first record inserts, as
    does the next one after a delete.
    """
    usable = decoded.where("reason IS NULL AND user IS NOT NULL")
    before = with_previous(usable, ["user"], ["offset", "partition"], ["value_is_null"], "before", block)
    is_new = F.coalesce(F.col("before.value_is_null"), F.lit(True))
    change = F.when(F.col("value_is_null"), "delete").when(is_new, "insert").otherwise("update")
    return before.select("partition", "offset", "user", change.alias("change"), *PROFILE)


def rejected(decoded: DataFrame) -> DataFrame:
    """Records that make no change, and why."""
    reason = F.coalesce("reason", F.when(F.col("user").isNull(), "null_key"))
    return decoded.select("partition", "offset", reason.alias("reason")).where("reason IS NOT NULL")


def user_profile_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile changes, published keyed by user with deletes as null values; undecodable records are quarantined."""
    out = scratch_folder(spark, "profile-changes")
    decode_users(read_log(spark, folder, LOG), registry(spark, folder)).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    rejected(decoded).write.parquet(f"{out}/quarantine")
    profile_changes(decoded).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    value = F.when(F.col("change") != "delete", F.to_json(F.struct(*PROFILE), {"ignoreNullFields": "false"}))
    write_topic(changes, f"{out}/topic", F.col("user"), value, "user-profile-changes")
    return changes


def migrate(log: DataFrame, schemas: dict[int, str], old: tuple[int, ...] = VALUE_SCHEMAS) -> DataFrame:
    """Each distinct record with its key unchanged and its value under the last schema of ``old``.

    Fields are matched by name; one that the old schema lacks is null.  Null values stay
    null.  ``reason`` says why a record has no new value.
    """
    fields = {f["name"]: f for f in json.loads(schemas[old[-1]])["fields"]}
    types = {name: next(t for t in (f["type"] if isinstance(f["type"], list) else [f["type"]]) if t != "null") for name, f in fields.items()}
    records = distinct_records(log.select("partition", "offset", "key", "value"), ["partition", "offset"])
    found = decode_framed(records, "value", {i: schemas[i] for i in old}, types, "found")
    # A record's body is that of its fields, one after the other.  Each is a step of its own,
    # as one expression for all would be too long to compile.
    for name, field in fields.items():
        alone = json.dumps({"type": "record", "name": name, "fields": [field]})
        found = with_computed_once(found, {f"__{name}": avro_body(alone, {name: F.col(f"found.{name}")})})
    value = frame(old[-1], F.concat(*(f"__{name}" for name in fields)))
    moved = F.col("value").isNotNull() & F.col("found.reason").isNull()
    return found.select("partition", "offset", F.col("key").alias("out_key"), F.when(moved, value).alias("out_value"), "found.reason")


def user_topic_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """The user topic under the newest value schema, published with its keys; other records are quarantined."""
    out = scratch_folder(spark, "user-topic")
    schemas = {i: schema_text(spark, folder, i) for i in VALUE_SCHEMAS}
    migrate(read_log(spark, folder, LOG), schemas).write.parquet(f"{out}/all")
    records = spark.read.parquet(f"{out}/all")
    records.where("reason IS NOT NULL").select("partition", "offset", "reason").write.parquet(f"{out}/quarantine")
    moved = records.where("reason IS NULL").drop("reason")
    write_topic(moved, f"{out}/topic", F.col("out_key"), F.col("out_value"), "user-avro")
    return moved
