"""Intermediate tables in the cluster's shared checkpoint folder.

A table that is written and read again has no lineage: an executor that is lost later
costs a reread, not the work behind the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.session import scratch_folder


#: Spark's setting for dropping a query's shuffle files when it ends, not when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run, in a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_folder(spark, purpose)
        self._made = 0

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table and return it as read back.  What was shuffled for it leaves the disks at once."""
        self._made += 1
        path = f"{self.folder}/{self._made}"
        before = self.spark.conf.get(CLEAN_UP)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.partitionBy(*partition_by).parquet(path) if partition_by else df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)
