"""Avro container files through Spark's built-in Avro file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The Avro data source by class name; the short name "avro" is not registered everywhere.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    """Write Avro container files that embed ``schema_json`` as their writer schema.

    A null in a field the schema marks as required fails the write.
    """
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, reader_schema_json: str | None = None) -> DataFrame:
    """Read Avro container files, resolving them to ``reader_schema_json`` when given.

    Resolution is by field name: fields are reordered, writer-only fields dropped and
    reader-only fields take their defaults.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema_json:
        reader = reader.option("avroSchema", reader_schema_json)
    return reader.load(path)
