"""Streaming versions of the jobs, each run until the available input is consumed.

``run`` starts a query with ``trigger(availableNow=True)`` and waits for it: the same
code runs on a schedule (each run resumes from the checkpoint) or, with another trigger,
continuously.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.text import split_fields, utf8_text
from logwright.functions.times import utc_date
from logwright.plans import devices, messages, plays, purchases, words
from logwright.plans.users import decode_users
from logwright.schemas import ENVELOPE, ENVELOPE_COLUMNS
from logwright.sources.topics import read_log_stream
from logwright.operators.windows import hopping_windows, tumbling_window, with_stream_time
from logwright.streaming.versioned import BatchLog, VersionedTable


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _source(spark: SparkSession, source: str, max_files: int | None, **options) -> DataFrame:
    opts = dict(options)
    if max_files:
        opts["maxFilesPerTrigger"] = str(max_files)
    return read_log_stream(spark, source, **opts)


DELIVERED = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())]
)


def _not_delivered(records: DataFrame, batch: DataFrame, delivered: BatchLog, batch_id: int) -> DataFrame:
    """``records`` of a micro-batch that no earlier one delivered.

    Only ids in the offset range that the batch has of their partition are read back, and
    records are compared with them only if there are any.
    """
    ids = DELIVERED.fieldNames()
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    ranges = batch.sparkSession.createDataFrame(ranges, "topic string, partition int, low long, high long")
    known = delivered.read(before=batch_id).join(F.broadcast(ranges), ["topic", "partition"])
    known = known.where("offset BETWEEN low AND high").select(*ids)
    return records if known.isEmpty() else records.join(known, ids, "left_anti")


def fresh_records(batch: DataFrame, delivered: BatchLog, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Records of a micro-batch not delivered before, and their ids to remember.

    A record is known by (topic, partition, offset), so files may arrive in any order.
    """
    ids = DELIVERED.fieldNames()
    # An id that is remembered twice does no harm, so finding the fresh ones is not repeated.
    return _not_delivered(batch.dropDuplicates(ids), batch, delivered, batch_id), batch.select(*ids)


# ---------------------------------------------------------------------------
# Keyed aggregates upserted into a result table


def _upsert_by_key(table: VersionedTable, keys: list[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        old = table.read(before=batch_id)
        kept = old.join(batch.select(*keys), keys, "left_anti")
        table.write(kept.unionByName(batch.select(*table.schema.fieldNames())), batch_id)

    return apply


QUARANTINE = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("reason", T.StringType()), T.StructField("raw", T.StringType())]
)
REWARDS_STATE = T.StructType(
    [T.StructField("masked_id", T.StringType()), T.StructField("spend", T.DecimalType(38, 9)),
     T.StructField("purchases", T.LongType())]
)


def _add_counts(old: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    both = old.join(delta.withColumnsRenamed({m: f"__d_{m}" for m in measures}), keys, "full_outer")
    return both.select(
        *keys, *[(F.coalesce(m, F.lit(0)) + F.coalesce(f"__d_{m}", F.lit(0))).cast(old.schema[m].dataType).alias(m) for m in measures]
    )


def rewards_batch(spark: SparkSession, result: str, quarantine: str, state: str):
    """``foreachBatch`` function: new purchases added to the running spend per masked id.

    Invalid records are written to the quarantine under the batch id.  State (record ids
    and totals) is versioned by batch id, so a retried batch rewrites the same version.
    """
    delivered = BatchLog(spark, f"{state}/delivered", DELIVERED)
    table = VersionedTable(spark, result, REWARDS_STATE)
    bad_log = BatchLog(spark, quarantine, QUARANTINE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh, ids = fresh_records(batch, delivered, batch_id)
        parsed = purchases.parse_purchases(fresh, [], with_double=False).select("partition", "offset", "reason", "raw", "masked_id", "amount_exact")
        parsed = parsed.persist()
        bad_log.append(parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw"), batch_id)
        delta = parsed.where(F.col("reason").isNull()).groupBy("masked_id").agg(
            F.sum("amount_exact").alias("spend"), F.count(F.lit(1)).alias("purchases")
        )
        table.write(_add_counts(table.read(before=batch_id), delta, ["masked_id"], ["spend", "purchases"]), batch_id)
        delivered.append(ids, batch_id)
        parsed.unpersist()

    return apply


def rewards_stream(
    spark: SparkSession, source: str, result: str, quarantine: str, checkpoint: str,
    max_files: int | None = None, **options,
) -> StreamingQuery:
    """The rewards job over a purchase stream: totals kept durably, updated each batch."""
    stream = _source(spark, source, max_files, **options)
    return run(
        stream.writeStream.queryName("purchase_rewards").foreachBatch(
            rewards_batch(spark, result, quarantine, f"{checkpoint}/state")
        ).option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
    )


def rewards_result(spark: SparkSession, result: str) -> DataFrame:
    """The rewards table as it stands: masked_id, total, points, purchases."""
    t = VersionedTable(spark, result, REWARDS_STATE).read()
    total = F.col("spend").cast("double")
    return t.select("masked_id", total.alias("total"), (total / F.lit(purchases.SPEND_PER_POINT)).alias("points"), "purchases")


WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_count_batch(spark: SparkSession, result: str, state: str):
    """``foreachBatch`` function: token counts of new records added to the counts table."""
    delivered = BatchLog(spark, f"{state}/delivered", DELIVERED)
    table = VersionedTable(spark, result, WORD_COUNTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh, ids = fresh_records(batch, delivered, batch_id)
        toks = fresh.select(F.explode(split_fields(utf8_text("value"))).alias("word"))
        delta = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        table.write(_add_counts(table.read(before=batch_id), delta, ["word"], ["count"]), batch_id)
        delivered.append(ids, batch_id)

    return apply


def word_count_stream(
    spark: SparkSession, source: str, result: str, checkpoint: str, max_files: int | None = None, **options
) -> StreamingQuery:
    """Word count over a text stream: counts kept durably, updated each batch."""
    stream = _source(spark, source, max_files, **options)
    return run(
        stream.writeStream.queryName("word_count").foreachBatch(word_count_batch(spark, result, f"{checkpoint}/state"))
        .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
    )


def word_count_result(spark: SparkSession, result: str) -> DataFrame:
    return VersionedTable(spark, result, WORD_COUNTS).read()


# ---------------------------------------------------------------------------
# Keyed table maintained by merge


MERGED = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
     T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("live", T.BooleanType())]
)


def merge_updates(table: VersionedTable):
    """``foreachBatch`` function: each key's latest record in the batch is merged.

    A well-formed value inserts or updates, a null or malformed one deletes.  Deleted keys
    stay as tombstones with their position, so a stale or replayed record (at or before
    the stored position) never overwrites a newer state.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        recs = devices.keyed_records(batch)
        latest = (
            recs.groupBy("key").agg(F.max(F.struct("offset", "partition", "value")).alias("__l"))
            .select("key", F.col("__l.value").alias("value"), F.col("__l.partition").alias("partition"),
                    F.col("__l.offset").alias("offset"))
            .withColumn("live", devices.well_formed(F.col("value")))
        )
        old = table.read(before=batch_id)
        both = old.alias("o").join(latest.alias("n"), "key", "full_outer")
        newer = F.col("n.offset").isNotNull() & (
            F.col("o.offset").isNull()
            | (F.struct(F.col("n.offset"), F.col("n.partition")) > F.struct(F.col("o.offset"), F.col("o.partition")))
        )
        merged = both.select(
            "key",
            *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ("value", "partition", "offset", "live")],
        )
        table.write(merged, batch_id)

    return apply


def upsert_merge_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None, **options
) -> StreamingQuery:
    """Merge the device update stream into a keyed target table, batch by batch."""
    table = VersionedTable(spark, target, MERGED)
    stream = _source(spark, source, max_files, **options)
    return run(
        stream.writeStream.queryName("table_upsert_merge").foreachBatch(merge_updates(table))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def merged_table(spark: SparkSession, target: str) -> DataFrame:
    """Live rows of the merged target table."""
    t = VersionedTable(spark, target, MERGED).read()
    return t.where("live").select("key", "value", "partition", "offset")


CHANGES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("key", T.StringType()),
     T.StructField("new_value", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())]
)


def coalesced_changes_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None, **options
) -> StreamingQuery:
    """The filtered table's changes merged per micro-batch: one change per key and batch.

    Within a batch only each key's last record counts; its change is the value when well
    formed, else a delete.  Each batch's changes are written under its own batch id.
    """

    delivered = BatchLog(spark, f"{checkpoint}/delivered", DELIVERED)
    change_log = BatchLog(spark, out, CHANGES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh, ids = fresh_records(batch, delivered, batch_id)
        recs = devices.keyed_records(fresh)
        latest = recs.groupBy("key").agg(F.max(F.struct("offset", "partition", "value")).alias("__l"))
        changes = latest.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "key",
            F.when(devices.well_formed(F.col("__l.value")), F.col("__l.value")).alias("new_value"),
            F.col("__l.partition").alias("partition"), F.col("__l.offset").alias("offset"),
        )
        change_log.append(changes, batch_id)
        delivered.append(ids, batch_id)

    stream = _source(spark, source, max_files, **options)
    return run(
        stream.writeStream.queryName("valid_table_changes").foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
    )


# ---------------------------------------------------------------------------
# Event-time windows with lateness decided per record across batches


CLOCKS = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("clock", T.TimestampType()),
     T.StructField("last_offset", T.LongType())]
)
WINDOW_COUNTS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
     T.StructField("window_end", T.TimestampType()), T.StructField("count", T.LongType())]
)


@dataclass
class WindowSpec:
    """How a windowed stream reads its records and assigns windows."""

    prepare: object  # batch envelope -> partition, offset, id, time (the clock input)
    windows: object  # timed records -> rows with window_start, window_end
    grace: int = 0
    id_type: T.DataType = T.LongType()


def _minute_prepare(batch: DataFrame) -> DataFrame:
    p = plays.parse_plays(batch)
    v = p.where(F.col("value").isNotNull() & (F.col("n_fields") >= 3) & F.col("id").isNotNull() & F.col("event_time").isNotNull())
    return v.select("partition", "offset", "id", F.col("event_time").alias("time"))


def _minute_windows(df: DataFrame) -> DataFrame:
    start, end = tumbling_window(F.col("time"), plays.MINUTE)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def _hop_prepare(batch: DataFrame) -> DataFrame:
    p = plays.parse_plays(batch)
    keyed = p.withColumn(
        "id", F.when(F.col("value").isNull() | (F.col("n_fields") != 3), F.lit(plays.INVALID_KEY).cast("bigint")).otherwise(F.col("id"))
    ).where(F.col("id").isNotNull())
    return keyed.select("partition", "offset", "id", F.col("timestamp").alias("time"))


def _hop_windows(df: DataFrame) -> DataFrame:
    return hopping_windows(df, "time", plays.HOP_SIZE, plays.HOP_SLIDE)


def _message_prepare(batch: DataFrame) -> DataFrame:
    m = messages.parse_messages(batch).where(F.col("reason").isNull())
    return m.select("partition", "offset", "id", F.col("event_time").alias("time"))


MINUTE_COUNTS = WindowSpec(_minute_prepare, _minute_windows, 0, T.LongType())
HOPPING_COUNTS = WindowSpec(_hop_prepare, _hop_windows, 0, T.LongType())
FINAL_MESSAGE_COUNTS = WindowSpec(_message_prepare, _minute_windows, messages.GRACE, T.StringType())


def _counts_schema(spec: WindowSpec) -> T.StructType:
    return T.StructType([T.StructField("id", spec.id_type)] + WINDOW_COUNTS.fields[1:])


def windowed_counts_batch(
    spark: SparkSession, spec: WindowSpec, state: str, final_out: str | None, partitions: list[int] | None = None
):
    """``foreachBatch`` function counting records per id and window, lateness per record.

    State, one version per batch: each partition's clock (stream time) and last offset,
    and the counts of windows still open.  With ``final_out`` a window is appended there
    once, when every partition's clock has passed its end plus grace, and its state is
    freed; without it, counts are upserted and kept.  ``partitions`` lists the topic's
    partitions: no window closes before each of them has delivered a record.

    Lateness depends on the order of records, so a new record that arrives behind a later
    one of its partition from an earlier batch stops the query with an error.
    """
    clocks = VersionedTable(spark, f"{state}/clocks", CLOCKS)
    counts = VersionedTable(spark, f"{state}/counts", _counts_schema(spec))
    delivered = BatchLog(spark, f"{state}/delivered", DELIVERED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = clocks.read(before=batch_id)
        fresh, ids = fresh_records(batch, delivered, batch_id)
        recs = spec.prepare(fresh).join(prev.withColumnRenamed("clock", "__seed"), "partition", "left")
        behind = recs.where(F.col("offset") < F.col("last_offset")).select("partition", "offset").first()
        if behind:
            raise ValueError(f"partition {behind.partition}: offset {behind.offset} arrived out of order")
        timed = with_stream_time(recs, "time", "__run").withColumn(
            "stream_time", F.greatest(F.col("__run"), F.coalesce(F.col("__seed"), F.col("__run")))
        )
        pairs = spec.windows(timed)
        deadline = F.col("window_end") + F.make_interval(secs=F.lit(spec.grace))
        delta = pairs.where(deadline > F.col("stream_time")).groupBy("id", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("__d")
        )
        old = counts.read(before=batch_id)
        merged = old.join(delta, ["id", "window_start", "window_end"], "full_outer").select(
            "id", "window_start", "window_end", (F.coalesce("count", F.lit(0)) + F.coalesce("__d", F.lit(0))).alias("count")
        )
        moved = timed.groupBy("partition").agg(F.max("stream_time").alias("clock"), F.max("offset").alias("last_offset"))
        new_clocks = prev.join(moved.withColumnsRenamed({"clock": "__c", "last_offset": "__o"}), "partition", "full_outer").select(
            "partition",
            F.greatest("clock", "__c").alias("clock"),
            F.greatest("last_offset", "__o").alias("last_offset"),
        )
        clocks.write(new_clocks, batch_id)
        delivered.append(ids, batch_id)
        if final_out is None:
            counts.write(merged, batch_id)
            return
        now = clocks.read()
        if partitions:
            now = spark.createDataFrame([(p,) for p in partitions], "partition int").join(now, "partition", "left")
        # The least clock, or null (nothing closes) while a partition has none.
        closing = now.select(F.when(F.count("clock") == F.count("*"), F.min("clock"))).scalar()
        closed = F.coalesce(F.col("window_end") + F.make_interval(secs=F.lit(spec.grace)) <= closing, F.lit(False))
        merged = merged.cache()
        BatchLog(spark, final_out, _counts_schema(spec)).append(merged.where(closed), batch_id)
        counts.write(merged.where(~closed), batch_id)
        merged.unpersist()

    return apply


def windowed_counts_stream(
    spark: SparkSession, spec: WindowSpec, source: str, state: str, checkpoint: str,
    final_out: str | None = None, partitions: list[int] | None = None, max_files: int | None = None, **options,
) -> StreamingQuery:
    """Run a windowed count over a topic stream; see :func:`windowed_counts_batch`."""
    stream = _source(spark, source, max_files, **options)
    return run(
        stream.writeStream.foreachBatch(windowed_counts_batch(spark, spec, state, final_out, partitions))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def window_counts_result(spark: SparkSession, spec: WindowSpec, state: str) -> DataFrame:
    """Current counts per id and window (open windows only when final output is used)."""
    return VersionedTable(spark, f"{state}/counts", _counts_schema(spec)).read()


def final_counts_result(spark: SparkSession, spec: WindowSpec, final_out: str) -> DataFrame:
    """All windows appended so far as final."""
    return BatchLog(spark, final_out, _counts_schema(spec)).read()


# ---------------------------------------------------------------------------
# Archives, consumer groups and inspectable state


# Up to so many repeated records are known to every task, 8 bytes each.
MOST_REPEATED = 1 << 21
ARCHIVED = T.StructType(
    list(ENVELOPE.fields) + [T.StructField("record_date", T.DateType())]
)


def _each_once(batch: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every record of a batch once, where ``repeated`` has hashes of the ids that occur more than once.

    Only repeated records move between tasks, unless there are too many to tell all tasks.
    """
    ids = DELIVERED.fieldNames()
    n = repeated.count()
    if n > MOST_REPEATED:
        return batch.dropDuplicates(ids)
    if not n:
        return batch
    marked, repeated = batch.withColumn("__id", F.xxhash64(*ids)), F.broadcast(repeated)
    copies = marked.join(repeated, "__id", "left_semi").dropDuplicates(ids)
    return marked.join(repeated, "__id", "left_anti").unionByName(copies).drop("__id")


def archive_ingest_stream(
    spark: SparkSession, sources: list[str], archive: str, checkpoint: str, max_files: int | None = None, **options
) -> StreamingQuery:
    """Copy topics into an archive partitioned by topic and UTC record date, exactly once.

    The topics are read as one stream.  Each micro-batch writes its new records under its
    own batch id (then topic and date), replacing any earlier attempt of the same batch.
    Replays are recognised by the record ids in the archive itself, so no record is lost or
    written twice.
    """
    archived, known = BatchLog(spark, archive, ARCHIVED), BatchLog(spark, archive, DELIVERED)
    ids = DELIVERED.fieldNames()

    def apply(batch: DataFrame, batch_id: int) -> None:
        repeated = batch.groupBy(*ids).count().where("count > 1").select(F.xxhash64(*ids).alias("__id")).distinct().persist()
        fresh = _not_delivered(_each_once(batch, repeated), batch, known, batch_id)
        out = fresh.select(*ENVELOPE_COLUMNS).withColumn("record_date", utc_date(F.col("timestamp")))
        archived.append(out, batch_id, ["topic", "record_date"])
        repeated.unpersist()

    streams = [_source(spark, s, max_files, **options) for s in sources]
    return run(
        reduce(DataFrame.unionByName, streams).writeStream.queryName("topic_archive").foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's records: envelope columns and record_date."""
    return BatchLog(spark, archive, ARCHIVED).read()


CONSUMED = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("user", T.StringType()), T.StructField("schema_id", T.IntegerType()),
     T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
     T.StructField("city", T.StringType()), T.StructField("score", T.IntegerType())]
)


def consume_incremental(
    spark: SparkSession, source: str, schemas: DataFrame, out: str, checkpoint: str, **options
) -> StreamingQuery:
    """One run of a named consumer group: decode the user records not read before.

    The group's position is the query's checkpoint (and the record ids kept with it); each
    run reads what arrived since the last run and writes the decoded rows under the
    batch id.
    """
    delivered = BatchLog(spark, f"{checkpoint}/delivered", DELIVERED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh, ids = fresh_records(batch, delivered, batch_id)
        decoded = decode_users(fresh, schemas).where(F.col("reason").isNull()).select(
            "partition", "offset", "user", "schema_id", "name", "age", "city", "score"
        )
        BatchLog(spark, out, CONSUMED).append(decoded, batch_id)
        delivered.append(ids, batch_id)

    stream = _source(spark, source, None, **options)
    return run(
        stream.writeStream.queryName("user_consumer").foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
    )


def window_state_stream(
    spark: SparkSession, source: str, checkpoint: str, name: str = "message_minute_counts",
    grace: str = "30 seconds", max_files: int | None = None, **options,
) -> StreamingQuery:
    """A named windowed count whose state lives in the checkpoint and can be inspected.

    Uses Spark's own watermark (decided per micro-batch), so its counts may keep more late
    records than the per-record jobs; its purpose is the durable, named state.
    """
    recs = _message_prepare(_source(spark, source, max_files, **options))
    counts = recs.withWatermark("time", grace).groupBy(F.window("time", "60 seconds"), "id").count()
    return run(
        counts.writeStream.queryName(name).outputMode("update").format("noop")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def consumed(spark: SparkSession, out: str) -> DataFrame:
    """Everything a consumer group has delivered so far."""
    return BatchLog(spark, out, CONSUMED).read()


def changes_result(spark: SparkSession, out: str) -> DataFrame:
    """All coalesced changes so far."""
    return BatchLog(spark, out, CHANGES).read()


def read_window_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The window-count state of :func:`window_state_stream`, one row per open window and id."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        F.col("key.id").alias("id"), F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"), F.col("value.count").alias("count"),
        F.col("partition_id").alias("state_partition"),
    )
