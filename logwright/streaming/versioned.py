"""Tables written once per micro-batch, safe to retry without removing anything.

``foreachBatch`` may run a batch again after a failure.  Every attempt writes a new
folder named by the batch id and a unique attempt id, and nothing is ever overwritten or
deleted.  A folder counts once its write has committed (Spark's ``_SUCCESS`` marker);
readers take one complete attempt per batch id.  Attempts of one batch read the same
input and state, so any complete attempt is as good as another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.operators.tables import latest_per_key

_PREFIX = "b="
_DONE = "_SUCCESS"


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _complete(self) -> dict[int, str]:
        """Batch id -> one complete attempt folder."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith(_PREFIX):
                continue
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE)):
                continue
            batch = int(name[len(_PREFIX):].split("-", 1)[0])
            found[batch] = max(found.get(batch, ""), f"{self.path}/{name}")
        return found

    def _write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        folder = f"{self.path}/{_PREFIX}{batch_id:020d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)


class VersionedTable(_BatchFolders):
    """A whole table per batch id; the newest complete version is current."""

    def versions(self) -> list[int]:
        return sorted(self._complete())

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version older than ``before`` (or the newest), empty if none."""
        complete = self._complete()
        ids = [b for b in complete if before is None or b < before]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(complete[max(ids)])

    def write(self, df: DataFrame, version: int) -> None:
        self._write(df.select(*self.schema.fieldNames()), version)


class BatchLog(_BatchFolders):
    """Rows appended per batch id; reading gives every batch once."""

    def append(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        self._write(df, batch_id, partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of every batch, or of those older than ``before``."""
        folders = [f for b, f in sorted(self._complete().items()) if before is None or b < before]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # the attempt folders become a partition column ``b`` under the common base path
        df = self.spark.read.option("basePath", self.path).parquet(*folders)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])


class KeyedTable(_BatchFolders):
    """The newest row of every key, where a batch stores only the keys that it changed.

    Every ``WHOLE``-th batch stores all keys, so reading never goes back further than that.
    """

    WHOLE = 16
    _VERSION = "__version"

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        super().__init__(spark, path, T.StructType.fromDDL(schema))
        self.keys = keys

    def stored(self) -> KeyedTable | None:
        """This table with all columns that it was written with, or None if nothing was."""
        folders = self._complete()
        if not folders:
            return None
        schema = self.spark.read.parquet(folders[max(folders)]).drop(self._VERSION).schema
        self.schema = schema
        return self

    def read(self, before: int | None = None) -> DataFrame:
        """Every key's newest row, or its newest from before a batch."""
        folders = {b: f for b, f in self._complete().items() if before is None or b < before}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        whole = max((b for b in folders if b % self.WHOLE == 0), default=0)
        stored = T.StructType([*self.schema.fields, T.StructField(self._VERSION, T.LongType())])
        rows = self.spark.read.schema(stored).parquet(*(f for b, f in folders.items() if b >= whole))
        columns = self.schema.fieldNames()
        return latest_per_key(rows, self.keys, [self._VERSION], [c for c in columns if c not in self.keys]).select(*columns)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store one row for each key that a batch changed."""
        columns = self.schema.fieldNames()
        changed = changed.select(*columns)
        if batch_id % self.WHOLE == 0 and batch_id:
            unchanged = self.read(before=batch_id).join(changed.select(*self.keys), self.keys, "left_anti")
            changed = changed.unionByName(unchanged.select(*columns))
        self._write(changed.withColumn(self._VERSION, F.lit(batch_id).cast("long")), batch_id)
