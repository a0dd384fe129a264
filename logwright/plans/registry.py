"""The schema registry table: Avro schemas by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.schemas import REGISTRY
from logwright.sources.topics import read_table

TABLE = "schema_registry"


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry: schema_id, subject, version, schema (JSON text)."""
    return read_table(spark, folder, TABLE, REGISTRY)


def schema_text(spark: SparkSession, folder: str, schema_id: int) -> str:
    """One schema's JSON text, looked up when a job is planned (encoders are built from it)."""
    row = registry(spark, folder).where(F.col("schema_id") == schema_id).select("schema").first()
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return row["schema"]
