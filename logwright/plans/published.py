"""Jobs that write their results and return them as read back.

Each run writes to a new folder under the shared checkpoint folder, so a repeated run
never touches an earlier result.  Bad records go to a quarantine beside the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.plans import devices, messages, plays, purchases, students, topics, users, words
from logwright.plans.registry import registry
from logwright.schemas import ENVELOPE_COLUMNS
from logwright.session import scratch_folder
from logwright.sources.topics import distinct_records, read_log, write_keyed, write_topic


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = f"{scratch_folder(df.sparkSession, purpose)}/result"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _published(df: DataFrame, topic: str, key: str, value: str | None = None) -> DataFrame:
    """Write a table, and publish its rows keyed by ``key``: one column as payload, or all of them as JSON."""
    written = _written(df, topic)
    payload = F.col(value) if value else F.to_json(F.struct(*df.columns))
    write_topic(written, f"{scratch_folder(df.sparkSession, topic)}/topic", F.col(key), payload, topic)
    return written


def _quarantined(checked: DataFrame, job: str) -> None:
    """Write the records that a job leaves out, with the reason and their text."""
    bad = checked.where("reason IS NOT NULL").select("partition", "offset", "reason", "raw")
    bad.write.parquet(f"{scratch_folder(checked.sparkSession, job)}/quarantine")


def purchase_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards per masked member; receipts and quarantine are written from the same read."""
    outputs = purchases.run_rewards_job(spark, folder, scratch_folder(spark, "purchase-rewards"))
    return spark.read.parquet(outputs["rewards"]).select("masked_id", "total", "points", "purchases")


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed messages, with failing lines in the quarantine."""
    outputs = messages.run_ingest_job(spark, folder, scratch_folder(spark, "message-ingest"))
    return spark.read.parquet(outputs["messages"])


def student_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed students, with failing lines in the quarantine."""
    outputs = students.run_ingest_job(spark, folder, scratch_folder(spark, "student-ingest"))
    return spark.read.parquet(outputs["students"])


def uppercase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased lines, with null values in the quarantine."""
    outputs = words.run_uppercase_job(spark, folder, scratch_folder(spark, "uppercase-lines"))
    return spark.read.parquet(outputs["upper"])


def reduce_play_events(spark: SparkSession, folder: str) -> DataFrame:
    """The reduced events, with failing lines in the quarantine."""
    out = scratch_folder(spark, "reduced-plays")
    checked = plays.checked_events(read_log(spark, folder, plays.LOG))
    checked = checked.select("partition", "offset", "id", "type", "createtime", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("reason IS NOT NULL").select("partition", "offset", "reason", "raw").write.parquet(f"{out}/quarantine")
        write_keyed(plays.reduce_checked(checked), f"{out}/result", ["event_key"])
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/result")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The table of word counts."""
    return _written(words.word_count_table(spark, folder), "word-count")


def valid_table_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-value table of well-formed updates."""
    return _written(devices.valid_table_latest(spark, folder), "valid-table")


def compacted_log(spark: SparkSession, folder: str) -> DataFrame:
    """The update log's newest record of each key."""
    return _written(devices.compacted_log(spark, folder), "compacted-log")


def archive_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive without replayed rows, partitioned by topic and record date."""
    path = f"{scratch_folder(spark, 'archives')}/records"
    topics.write_archive(topics.archive_dedupe(spark, folder), path)
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def purchase_rewards_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running rewards, each update published keyed by masked id."""
    return _published(purchases.purchase_rewards_changelog(spark, folder), "purchase-rewards-changelog", "masked_id")


def purchase_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases; payloads that are not one JSON object go to the quarantine."""
    parsed = purchases.parse_purchases(read_log(spark, folder, purchases.LOG), [], with_double=False)
    _quarantined(distinct_records(parsed.where("reason = 'malformed_json'").select("partition", "offset", "reason", "raw")), "purchase-json-ingest")
    return _written(purchases.purchase_json_ingest(spark, folder), "purchase-json-ingest")


def purchase_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as JSON payloads, published keyed by id."""
    return _published(purchases.purchase_json_export(spark, folder), "purchase-json-export", "out_key", "out_value")


def peek_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase log passed through unchanged, with its numbers of rows, null values and bytes as a table beside it."""
    observed, metrics = purchases.peek(read_log(spark, folder, purchases.LOG))
    out = scratch_folder(spark, "peek-metrics")
    observed.write.parquet(f"{out}/records")
    spark.createDataFrame([metrics.get]).write.parquet(f"{out}/metrics")
    return spark.read.schema(observed.schema).parquet(f"{out}/records")


def word_count_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts published as keyed records."""
    return _published(words.word_count_publish(spark, folder), "word-counts", "out_key", "out_value")


def route_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Routed lines, each branch in an output of its own."""
    routed, path = words.route_by_prefix(spark, folder), f"{scratch_folder(spark, 'routes')}/result"
    words.write_routes(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled lines, also as a text output."""
    lines = _written(words.labelled_lines(spark, folder), "labelled-lines")
    words.write_lines(lines, f"{scratch_folder(spark, 'labelled-lines')}/text")
    return lines


def valid_table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the filtered table, published keyed by device with deletes as null values."""
    return _published(devices.valid_table_changelog(spark, folder), "valid-table-changelog", "key", "new_value")


def reduce_play_events_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Reduced events after every record, published keyed by event with framed Avro values."""
    return _published(plays.reduce_play_events_changelog(spark, folder), "reduced-plays-changelog", "event_key", "avro_value")


def event_time_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute counts; lines without a valid id and time go to the quarantine."""
    _quarantined(plays.timed_events(read_log(spark, folder, plays.LOG)), "minute-counts")
    return _written(plays.event_time_minute_counts(spark, folder), "minute-counts")


def final_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of closed windows; invalid lines go to the quarantine."""
    _quarantined(messages.parse_messages(read_log(spark, folder, messages.LOG)), "final-window-counts")
    return _written(messages.final_window_counts(spark, folder), "final-window-counts")


def _decoded_users(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The user log decoded once, with what can't be decoded in the quarantine."""
    decoded = _written(users.decode_users(read_log(spark, folder, users.LOG), registry(spark, folder)), job)
    bad = decoded.where("reason IS NOT NULL").select("partition", "offset", "reason")
    bad.write.parquet(f"{scratch_folder(spark, job)}/quarantine")
    return decoded


def user_avro_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed users; undecodable records go to the quarantine."""
    return users.typed(_decoded_users(spark, folder, "user-ingest"))


def user_latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile per user; undecodable records go to the quarantine."""
    return _written(users.latest(_decoded_users(spark, folder, "user-profiles")), "user-profiles")


def user_avro_export(spark: SparkSession, folder: str) -> DataFrame:
    """Users as framed Avro, published keyed by name."""
    return _published(users.user_avro_export(spark, folder), "user-avro-export", "out_key", "out_value")


def user_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered users as framed Avro, published keyed by name."""
    return _published(users.user_bulk_load(spark, folder), "user-bulk-load", "out_key", "out_value")
