"""Loads of the line-based logs under each policy for bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.plans import plays, students
from logwright.session import scratch_folder
from logwright.sources.loading import POLICIES, BadRecord, load_checked
from logwright.sources.topics import read_log

LOADS = {
    students.LOG: (students.parse_students, ["partition", "offset", "name", "age", "city", "room"]),
    plays.LOG: (plays.checked_events, ["partition", "offset", "id", "type", "createtime"]),
}


def bad_record_policies(spark: SparkSession, folder: str) -> DataFrame:
    """What a load of each log leaves behind under each policy."""
    report = []
    for log, (parse, columns) in LOADS.items():
        checked = parse(read_log(spark, folder, log))
        for policy in POLICIES:
            path, counts = f"{scratch_folder(spark, 'loads')}/{log}", [0, 0]
            try:
                load_checked(checked, columns, path, policy)
                counts[0] = spark.read.parquet(f"{path}/table").count()
                if policy == "quarantine":
                    counts[1] = spark.read.parquet(f"{path}/quarantine").count()
                report.append((log, policy, "loaded", *counts))
            except BadRecord:
                report.append((log, policy, "failed", *counts))
    return spark.createDataFrame(report, "log string, policy string, status string, loaded bigint, quarantined bigint")
