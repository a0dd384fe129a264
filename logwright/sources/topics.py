"""Topic archives and live topics as DataFrames with the record envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.functions.text import utf8_text
from logwright.schemas import ENVELOPE

_SPARK_KAFKA = "kafka"


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """A topic archive with the fixed envelope schema (never inferred).

    With ``fmt="kafka"`` the options are passed to Spark's Kafka source instead and ``name``
    is the topic to subscribe to.
    """
    if fmt == _SPARK_KAFKA:
        return (
            spark.read.format(_SPARK_KAFKA).option("subscribe", name).options(**options).load()
            .select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])
        )
    return spark.read.schema(ENVELOPE).options(**options).parquet(_path(folder, name))


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A topic as a stream: a folder of envelope files, or a Kafka topic with ``fmt="kafka"``."""
    reader = spark.readStream.options(**options)
    if fmt == _SPARK_KAFKA:
        return reader.format(_SPARK_KAFKA).load().select(
            *[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields]
        )
    return reader.schema(ENVELOPE).format(fmt).load(path)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A typed table stored as Parquet, read with an explicit schema."""
    return spark.read.schema(schema).parquet(_path(folder, name))


def distinct_records(df: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies.

    Copies are equal in every column, and so in every column computed from them, so a
    plain ``distinct`` over the projected columns removes them.  It plans as a hash
    aggregate keyed by the row (``dropDuplicates`` on a subset keeps the other columns
    with ``first``, which forces a sort-based aggregate).  Project to the needed columns
    first, including the id columns, so the shuffle only carries those.
    """
    cols = id_columns or [c for c in ("topic", "partition", "offset") if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns {missing}")
    return df.distinct()


def decode_text(df: DataFrame, key: str = "key_text", value: str = "value_text") -> DataFrame:
    """Add UTF-8 text of key and value; invalid bytes become U+FFFD, null stays null."""
    return df.withColumns({key: utf8_text("key"), value: utf8_text("value")})


def topic_partitioner(key: Column, partitions: int, fallback: Column) -> Column:
    """Output partition: a hash of the key bytes, or of ``fallback`` for records without a key."""
    return F.pmod(F.xxhash64(F.coalesce(key, fallback.cast("binary"))), F.lit(partitions)).cast("int")


def write_topic(
    df: DataFrame,
    path: str,
    key: Column,
    value: Column,
    topic: str,
    partitions: int = 8,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    number: bool = False,
    **options,
) -> DataFrame:
    """Publish keyed records; duplicates are kept.  Returns the written rows read back.

    With ``fmt="kafka"`` Spark's Kafka sink assigns partitions and offsets.  To a folder,
    records carry a key-hash partition and are laid out one folder per partition.  With
    ``number`` they also get offsets, which rise in each partition with gaps; then one task
    writes a partition, as one broker would.
    """
    out = df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
    if fmt == _SPARK_KAFKA:
        out.write.format(_SPARK_KAFKA).option("topic", topic).options(**options).save()
        return out
    seed = F.concat_ws("|", F.spark_partition_id().cast("string"), F.monotonically_increasing_id().cast("string"))
    out = out.withColumn("topic", F.lit(topic)).withColumn(
        "partition", topic_partitioner(F.col("key"), partitions, seed)
    )
    if number:
        # The lower 33 bits count the rows of a task.
        out = out.repartition("partition").withColumn("offset", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    out.write.mode(mode).partitionBy("partition").options(**options).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_keyed(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> None:
    """Write a table clustered by its key: each key's rows in one file, sorted by key.

    Readers that group or join by the key then read each key from one file.
    """
    clustered = df.repartition(files, *keys) if files else df.repartition(*keys)
    clustered.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
