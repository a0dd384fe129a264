"""Student lines: ``name,age,city,room`` to typed rows, JSON records and printed objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.numbers import strict_integer
from logwright.functions.text import field, object_text, split_fields, text_or_null, utf8_text
from logwright.schemas import STUDENT
from logwright.sources.topics import distinct_records, read_log

LOG = "student_log"
LABEL = "student"


def parse_students(log: DataFrame) -> DataFrame:
    """Distinct records with typed fields and the first failing reason."""
    return check_students(distinct_records(log.select("partition", "offset", "key", "value"), ["partition", "offset"]))


def check_students(recs: DataFrame) -> DataFrame:
    """As :func:`parse_students`, for records that are there once each."""
    df = recs.withColumn("raw", utf8_text("value")).withColumn("__f", split_fields(F.col("raw")))
    df = df.select(
        "partition", "offset", "key", "value", "raw", F.size("__f").alias("n_fields"),
        field(F.col("__f"), 0).alias("name"), field(F.col("__f"), 1).alias("age_text"),
        field(F.col("__f"), 2).alias("city"), field(F.col("__f"), 3).alias("room_text"),
    ).withColumns(
        {"age": strict_integer(F.col("age_text"), "int"), "room": strict_integer(F.col("room_text"), "int")}
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("n_fields") < 4, F.lit("field_count"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
        .when(F.col("room").isNull(), F.lit("bad_room"))
    )
    return df.withColumn("reason", reason)


def ingest(log: DataFrame) -> DataFrame:
    """Typed valid student rows."""
    return parse_students(log).where(F.col("reason").isNull()).select("partition", "offset", "name", "age", "city", "room")


def quarantine(log: DataFrame) -> DataFrame:
    """Invalid student lines with reason and raw text."""
    return parse_students(log).where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def to_json_records(checked: DataFrame) -> DataFrame:
    """Stage one: valid lines as JSON payloads, keyed as the input was."""
    payload = F.to_json(F.struct("name", "age", "city", "room"))
    return checked.where("reason IS NULL").select("partition", "offset", "key", payload.cast("binary").alias("value"))


def render(json_records: DataFrame, label: str = LABEL) -> DataFrame:
    """Stage two: JSON payloads read back and printed as ``[student]: key, Student{...}``."""
    s = F.from_json(utf8_text("value"), STUDENT)
    df = json_records.select("partition", "offset", "key", utf8_text("value").alias("json"), s.alias("s"))
    obj = object_text(
        "Student",
        [("name", F.col("s.name"), True), ("age", F.col("s.age"), False),
         ("city", F.col("s.city"), True), ("room", F.col("s.room"), False)],
        record=F.col("s"),
    )
    line = F.concat(F.lit(f"[{label}]: "), text_or_null(utf8_text("key")), F.lit(", "), text_or_null(obj))
    return df.select("partition", "offset", "json", line.alias("line"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def student_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed student rows."""
    return ingest(read_log(spark, folder, LOG))


def run_ingest_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Parse the student log once; write the typed table and the quarantine."""
    from pyspark import StorageLevel

    parsed = parse_students(read_log(spark, folder, LOG)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {"students": f"{out}/students", "quarantine": f"{out}/quarantine"}
        parsed.where(F.col("reason").isNull()).select("partition", "offset", "name", "age", "city", "room").write.mode(
            "errorifexists"
        ).parquet(outputs["students"])
        parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw").write.mode(
            "errorifexists"
        ).parquet(outputs["quarantine"])
        return outputs
    finally:
        parsed.unpersist()
