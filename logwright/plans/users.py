"""Users: framed Avro messages, the latest profile per user, Avro container files.

A framed message is byte 0, a 4-byte big-endian schema id from the registry, and the
Avro binary body under that writer schema, consumed exactly.  Values resolve by field
name to the user fields of the registry's current value schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.functions.avro import avro_body, decode_framed, frame
from logwright.operators.tables import latest_per_key
from logwright.plans.registry import registry, schema_text
from logwright.schemas import USER_ROWS
from logwright.session import scratch_folder
from logwright.sources.avro_files import read_avro, write_avro
from logwright.sources.topics import distinct_records, read_log, read_table

LOG = "user_log"
ROWS = "user_rows"
KEY_SCHEMA_ID = 1
VALUE_SCHEMA_ID = 2
USER_FIELDS = [("name", T.StringType()), ("age", T.IntegerType()), ("city", T.StringType()), ("score", T.IntegerType())]
BULK_PREFIX = "user-bulk-"
BULK_CITY_PREFIX = "city-"
BULK_AGE = 5
BULK_SCORE_STEP = 10


def decode_users(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Distinct records with the decoded key (``user``), value fields and a failing reason.

    The decoder is generated from the registered schemas, which are few.
    """
    texts = {r.schema_id: r.schema for r in schemas.select("schema_id", "schema").collect()}
    recs = distinct_records(log.select("partition", "offset", "key", "value"), ["partition", "offset"])
    decoded = decode_framed(recs, "key", texts, {"user": "string"}, "k")
    decoded = decode_framed(decoded, "value", texts, {n: t.simpleString() for n, t in USER_FIELDS}, "v")
    records = [i for i, text in texts.items() if text.startswith("{")]
    reason = (
        F.when(F.col("k.reason").isNotNull(), F.concat(F.lit("key_"), F.col("k.reason")))
        .when(F.col("v.reason").isNotNull(), F.concat(F.lit("value_"), F.col("v.reason")))
        .when(F.col("value").isNotNull() & ~F.col("v.schema_id").isin(*records), F.lit("value_not_a_record"))
    )
    return decoded.select(
        "partition", "offset", F.col("key").isNull().alias("key_is_null"), F.col("value").isNull().alias("value_is_null"),
        "k.user", "v.schema_id", *(f"v.{n}" for n, _ in USER_FIELDS), reason.alias("reason"),
    )


def ingest(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Typed users from records whose key and value are null or decode."""
    return typed(decode_users(log, schemas))


def typed(decoded: DataFrame) -> DataFrame:
    """The decoded records that have no fault."""
    return decoded.where("reason IS NULL").select("partition", "offset", "user", "schema_id", "name", "age", "city", "score")


def latest_profiles(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each user's latest profile; a null value deletes the user."""
    return latest(decode_users(log, schemas))


def latest(decoded: DataFrame) -> DataFrame:
    """As :func:`latest_profiles`, from records that are decoded already."""
    usable = decoded.where("reason IS NULL AND user IS NOT NULL")
    newest = latest_per_key(
        usable, ["user"], ["offset", "partition"], ["value_is_null", "name", "age", "city", "score"]
    )
    return newest.where(~F.col("value_is_null")).select("user", "name", "age", "city", "score")


def export(rows: DataFrame, key_schema: str, value_schema: str,
           key_id: int = KEY_SCHEMA_ID, value_id: int = VALUE_SCHEMA_ID) -> DataFrame:
    """Typed user rows to framed Avro keys (the name) and values (the user record)."""
    key = frame(key_id, avro_body(key_schema, {"name": F.col("name")}))
    value = frame(value_id, avro_body(value_schema, {n: F.col(n) for n, _ in USER_FIELDS}))
    return rows.withColumn("out_key", key).withColumn("out_value", value)


def bulk_users(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Numbered users 1..n: fixed age, score 10·i, a city on even i only."""
    i = F.col("id")
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.concat(F.lit(BULK_PREFIX), i.cast("string")).alias("name"),
        F.lit(BULK_AGE).cast("int").alias("age"),
        F.when(i % 2 == 0, F.concat(F.lit(BULK_CITY_PREFIX), i.cast("string"))).alias("city"),
        (i * BULK_SCORE_STEP).cast("int").alias("score"),
    )


def reader_schema(writer_schema: str) -> str:
    """Reader schema for stored user files: score, name and a ``tier`` defaulting to basic."""
    w = json.loads(writer_schema)
    return json.dumps(
        {
            "type": "record",
            "name": w["name"],
            "namespace": w.get("namespace", ""),
            "fields": [
                {"name": "score", "type": ["int", "null"]},
                {"name": "name", "type": "string"},
                {"name": "tier", "type": "string", "default": "basic"},
            ],
        }
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROWS, USER_ROWS)


def user_avro_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed users decoded from the framed Avro log."""
    return ingest(read_log(spark, folder, LOG), registry(spark, folder))


def user_latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile per user."""
    return latest_profiles(read_log(spark, folder, LOG), registry(spark, folder))


def user_avro_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed users encoded as framed Avro keys and values."""
    out = export(_rows(spark, folder), schema_text(spark, folder, KEY_SCHEMA_ID), schema_text(spark, folder, VALUE_SCHEMA_ID))
    return out.select("name", "out_key", "out_value")


def user_avro_file_write(spark: SparkSession, folder: str) -> DataFrame:
    """Users written as Avro container files with the value schema embedded, read back."""
    path = scratch_folder(spark, "user-avro")
    write_avro(_rows(spark, folder), path, schema_text(spark, folder, VALUE_SCHEMA_ID))
    return read_avro(spark, path)


def user_avro_file_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored user files read through a reordering, dropping and defaulting reader schema."""
    writer = schema_text(spark, folder, VALUE_SCHEMA_ID)
    path = scratch_folder(spark, "user-avro")
    write_avro(_rows(spark, folder), path, writer)
    return read_avro(spark, path, reader_schema(writer)).select("score", "name", "tier")


def user_bulk_load(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Numbered users, as many as user_rows has by default, with framed Avro encodings."""
    count = _rows(spark, folder).count() if n is None else n
    out = export(bulk_users(spark, count), schema_text(spark, folder, KEY_SCHEMA_ID), schema_text(spark, folder, VALUE_SCHEMA_ID))
    return out.select("name", "age", "city", "score", "out_key", "out_value")
