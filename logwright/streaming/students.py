"""Student lines to printed objects in two stages, with a topic of JSON records between them.

Each stage is a query with a checkpoint of its own, so either can stop and go on alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.plans.students import LOG, check_students, render, to_json_records
from logwright.session import scratch_folder
from logwright.sources.topics import read_log_stream
from logwright.streaming.keyed import once_each, run_to_end

JSON_RECORDS = "partition int, offset bigint, key binary, value binary"


def lines_to_json(spark: SparkSession, source: str, topic: str, quarantine: str, checkpoint: str, **options) -> None:
    """First stage: valid lines that have arrived since the last run go to ``topic``, the others to the quarantine."""
    lines = read_log_stream(spark, source, **options).select("partition", "offset", "key", "value")
    run_to_end(to_json_records(check_students(once_each(lines))), f"{checkpoint}/json", topic)
    invalid = check_students(once_each(lines)).where("reason IS NOT NULL").select("partition", "offset", "reason", "raw")
    run_to_end(invalid, f"{checkpoint}/quarantine", quarantine)


def print_json(spark: SparkSession, topic: str, out: str, text: str, checkpoint: str) -> None:
    """Second stage: print the records that ``topic`` has gained since the last run, as a table and as text."""
    printed = render(spark.readStream.schema(JSON_RECORDS).parquet(topic))
    run_to_end(printed, f"{checkpoint}/table", out)
    run_to_end(printed.select("line"), f"{checkpoint}/text", text, "text")


def student_csv_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages over the student log."""
    out = scratch_folder(spark, "student-json")
    lines_to_json(spark, f"{folder}/{LOG}.parquet*", f"{out}/topic", f"{out}/quarantine", f"{out}/first")
    print_json(spark, f"{out}/topic", f"{out}/printed", f"{out}/text", f"{out}/second")
    return spark.read.parquet(f"{out}/printed")
