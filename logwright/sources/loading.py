"""Loading checked records into a typed table, with a choice of what bad ones do."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop", "quarantine")


class BadRecord(ValueError):
    """A load that allows no bad record has met one."""


def load_checked(checked: DataFrame, columns: list[str], path: str, policy: str = "fail") -> None:
    """Write the ``columns`` of records without a ``reason`` to ``<path>/table``.

    Bad records end the load under ``fail``, which then leaves nothing behind; ``drop``
    leaves them out, and ``quarantine`` writes their ``partition``, ``offset``, ``reason``
    and ``raw`` text to ``<path>/quarantine``.  ``path`` must not exist yet.

    Records are read once and written to a folder of the load's own.  It becomes ``path``
    in one step when everything in it is complete, so readers never see a part of a load.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    spark = checked.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    own = f"{path.rstrip('/')}-loading-{uuid.uuid4().hex}"
    inside = lambda name: hadoop.Path(f"{own}/{name}")
    try:
        details = ["partition", "offset", "reason", "raw"]
        good = F.col("reason").isNull()
        rows = checked.select(
            F.when(good, F.struct(*columns)).alias("good"), F.when(~good, F.struct(*details)).alias("bad"), good.alias("is_good")
        )
        rows.write.partitionBy("is_good").parquet(f"{own}/rows")
        written = spark.read.schema(rows.schema).parquet(f"{own}/rows")
        bad = written.where("NOT is_good").select("bad.*")
        if policy == "fail" and (first := bad.orderBy("offset", "partition").first()):
            raise BadRecord(f"{first.reason} in partition {first.partition}, offset {first.offset}: {first.raw!r}")
        written.where("is_good").select("good.*").write.parquet(f"{own}/table")
        if policy == "quarantine":
            bad.write.parquet(f"{own}/quarantine")
        files.delete(inside("rows"), True)
        if not files.rename(hadoop.Path(own), target):
            raise OSError(f"could not publish {path}")
    finally:
        # Gone already unless the load has failed.
        files.delete(hadoop.Path(own), True)
