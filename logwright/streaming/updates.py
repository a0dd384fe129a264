"""Running totals and counts on live topics: one update for every record, published once.

Each update is published keyed by what it counts, with its fields as a JSON payload, so it
reads like any other topic.  ``rewards_updates`` and ``word_updates`` read such topics back.

A micro-batch starts from the totals that the ones before have stored, and a busy key's
records are spread over tasks by offset.  Replayed records are known by the last offset
seen of each topic partition, as a broker delivers the records of one in offset order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.functions.text import split_fields, utf8_text
from logwright.operators.running import running_aggregate
from logwright.plans.purchases import MONEY, SPEND_PER_POINT, parse_purchases
from logwright.sources.topics import distinct_records, read_log_stream
from logwright.streaming.versioned import BatchLog, KeyedTable

REWARDS_UPDATE = "partition int, offset bigint, masked_id string, running_total double, points double"
WORD_UPDATE = "partition int, offset bigint, position int, word string, count bigint"
QUARANTINED = "partition int, offset bigint, reason string, raw string"
PUBLISHED = "key binary, value binary"
# A line holds many tokens, so fewer offsets make a block than where a record counts once.
LINES_PER_BLOCK = 1 << 18


def keyed_json(updates: DataFrame, key: str) -> DataFrame:
    """Rows as records: ``key`` as UTF-8 bytes and all fields as a JSON payload."""
    return updates.select(F.col(key).cast("binary").alias("key"), F.to_json(F.struct(*updates.columns)).cast("binary").alias("value"))


def _log(spark: SparkSession, path: str, schema: str) -> BatchLog:
    return BatchLog(spark, path, T.StructType.fromDDL(schema))


def _published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    records = _log(spark, path, PUBLISHED).read()
    return records.select(F.from_json(F.col("value").cast("string"), schema).alias("update")).select("update.*")


def each_new_batch(stream: DataFrame, checkpoint: str, columns: Callable[[DataFrame], DataFrame], apply: Callable[[DataFrame, int], None]) -> None:
    """Call ``apply`` with the ``columns`` of the records that each micro-batch brings for the first time.

    Runs until all that has arrived is processed.  ``columns`` keeps ``partition`` and ``offset``.
    """
    seen = KeyedTable(stream.sparkSession, f"{checkpoint}/seen", ["partition"], "partition int, last bigint")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        last = F.broadcast(seen.read(before=batch_id))
        new = batch.join(last, "partition", "left").where("last IS NULL OR offset > last").drop("last")
        records = distinct_records(columns(new), ["partition", "offset"]).persist()
        try:
            apply(records, batch_id)
            seen.write(new.groupBy("partition").agg(F.max("offset").alias("last")), batch_id)
        finally:
            records.unpersist()

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", f"{checkpoint}/query")
    writer.trigger(availableNow=True).start().awaitTermination()


def rewards_updates_stream(spark: SparkSession, source: str, out: str, quarantine: str, checkpoint: str, **options) -> None:
    """Publish an update for each purchase that has arrived since the last run; invalid records go to the quarantine."""
    spend = KeyedTable(spark, f"{checkpoint}/spend", ["masked_id"], f"masked_id string, total {MONEY}")
    published, refused = _log(spark, out, PUBLISHED), _log(spark, quarantine, QUARANTINED)

    def parsed(purchases: DataFrame) -> DataFrame:
        raw = F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
        return parse_purchases(purchases, [], with_double=False).select("partition", "offset", "reason", raw, "masked_id", "amount_exact")

    def apply(records: DataFrame, batch_id: int) -> None:
        refused.append(records.where("reason IS NOT NULL").select("partition", "offset", "reason", "raw"), batch_id)
        valid = records.where("reason IS NULL").select("partition", "offset", "masked_id", "amount_exact")
        before = spend.read(before=batch_id)
        running = running_aggregate(valid, ["masked_id"], ["offset", "partition"], "amount_exact", "total", start=before)
        total = F.col("total").cast("double")
        running = running.select("partition", "offset", "masked_id", total.alias("running_total"), (total / SPEND_PER_POINT).alias("points"))
        published.append(keyed_json(running, "masked_id"), batch_id)
        spend.write(_added(before, valid.groupBy("masked_id").agg(F.sum("amount_exact").alias("new")), "total"), batch_id)

    each_new_batch(read_log_stream(spark, source, **options), checkpoint, parsed, apply)


def _added(before: DataFrame, new: DataFrame, total: str) -> DataFrame:
    """The totals of the keys that ``new`` adds to."""
    key = new.columns[0]
    both = new.join(before, key, "left")
    return both.select(key, (F.coalesce(total, F.lit(0)) + F.col("new")).cast(before.schema[total].dataType).alias(total))


def rewards_updates(spark: SparkSession, out: str) -> DataFrame:
    """All rewards updates published so far."""
    return _published(spark, out, REWARDS_UPDATE)


def word_updates_stream(spark: SparkSession, source: str, out: str, checkpoint: str, **options) -> None:
    """Publish an update for each token that has arrived since the last run."""
    counts = KeyedTable(spark, f"{checkpoint}/counts", ["word"], "word string, count bigint")
    published = _log(spark, out, PUBLISHED)

    def lines(log: DataFrame) -> DataFrame:
        return log.select("partition", "offset", utf8_text("value").alias("line"))

    def apply(records: DataFrame, batch_id: int) -> None:
        tokens = records.select("partition", "offset", F.posexplode(split_fields(F.col("line"))).alias("position", "word"))
        before = counts.read(before=batch_id)
        order = ["offset", "partition", "position"]
        running = running_aggregate(tokens, ["word"], order, None, "count", how="count", block=LINES_PER_BLOCK, start=before)
        published.append(keyed_json(running, "word"), batch_id)
        counts.write(_added(before, tokens.groupBy("word").agg(F.count("*").alias("new")), "count"), batch_id)

    each_new_batch(read_log_stream(spark, source, **options), checkpoint, lines, apply)


def word_updates(spark: SparkSession, out: str) -> DataFrame:
    """All word-count updates published so far."""
    return _published(spark, out, WORD_UPDATE)
