"""Purchases: JSON payloads to rewards per masked member id.

A purchase is valid when its value is one JSON object (white space around it allowed)
whose ``id`` is a string of at least 5 characters and whose ``amount`` is a JSON number or
a string holding a decimal number.  Members are grouped by the masked id, which drops
the 5-character store code, so one member's purchases at several stores share a total.
Money is summed as an exact decimal and converted to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.sketches import LG_NOMINAL_ENTRIES, distinct_estimate

from logwright.functions.json import is_single_object, number_field, parse_object, string_field
from logwright.functions.masking import mask_id, maskable
from logwright.functions.numbers import decimal_text
from logwright.functions.text import text_or_null, utf8_text
from logwright.functions.times import epoch_floor, parse_event_time
from logwright.operators.once import with_computed_once
from logwright.operators.ranking import top_k
from logwright.operators.running import running_aggregate
from logwright.schemas import PURCHASE_TEXT_FIELDS
from logwright.sources.topics import distinct_records, read_log

LOG = "purchase_log"
MONEY = "decimal(38,9)"
# Points are spend divided by this, unrounded.
SPEND_PER_POINT = 10


def parse_purchases(log: DataFrame, text_fields=PURCHASE_TEXT_FIELDS, with_double: bool = True) -> DataFrame:
    """Envelope rows with the parsed payload, validity and the first failing reason.

    Adds ``raw`` (UTF-8 text), ``is_object``, the text fields asked for (always ``id``),
    ``amount_exact`` (decimal), ``amount`` (double, when asked for), ``masked_id`` and
    ``reason`` (null for a valid purchase): null_value, malformed_json, bad_id or
    bad_amount.  Only the fields asked for are extracted from the parsed payload.
    """
    text = log.withColumn("raw", utf8_text("value"))
    with_json = with_computed_once(text, {"__json": parse_object(F.col("raw"))})
    j = F.col("__json")
    wanted = ["id"] + [f for f in text_fields if f != "id"]
    fields = {name: string_field(j, name) for name in wanted}
    fields["is_object"] = is_single_object(F.col("raw"), j)
    fields["amount_exact"] = number_field(j, "amount", MONEY)
    if with_double:
        fields["amount"] = number_field(j, "amount", "double")
    df = with_computed_once(with_json, fields).drop("__json")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("malformed_json"))
        .when(F.col("id").isNull() | ~maskable(F.col("id")), F.lit("bad_id"))
        .when(F.col("amount_exact").isNull(), F.lit("bad_amount"))
    )
    return with_computed_once(df, {"reason": reason}).withColumn(
        "masked_id", F.when(F.col("reason").isNull(), mask_id(F.col("id")))
    )


def valid_purchases(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct valid purchases: partition, offset, masked_id, amount_exact and ``extra``."""
    parsed = parse_purchases(log, [e for e in extra if e != "amount"], with_double="amount" in extra).where(F.col("reason").isNull())
    return distinct_records(
        parsed.select("partition", "offset", "masked_id", "amount_exact", *extra), ["partition", "offset"]
    )


def _totals(valid: DataFrame, *keys: str) -> DataFrame:
    return valid.groupBy("masked_id", *keys).agg(
        F.sum("amount_exact").cast("double").alias("total"), F.count(F.lit(1)).alias("purchases")
    )


def rewards(log: DataFrame) -> DataFrame:
    """Total spend, points and valid purchase count per masked member id."""
    totals = _totals(valid_purchases(log))
    return totals.select(
        "masked_id", "total", (F.col("total") / F.lit(SPEND_PER_POINT)).alias("points"), "purchases"
    )


def rewards_changelog(log: DataFrame) -> DataFrame:
    """One update per valid purchase: the running spend of its masked id after it."""
    valid = valid_purchases(log)
    running = running_aggregate(valid, ["masked_id"], ["offset", "partition"], "amount_exact", "__running")
    total = F.col("__running").cast("double")
    return running.select(
        "partition", "offset", "masked_id", total.alias("running_total"),
        (total / F.lit(SPEND_PER_POINT)).alias("points"),
    )


def receipt_lines(log: DataFrame) -> DataFrame:
    """A printable line per valid purchase: masked id, goods, amount and time."""
    valid = valid_purchases(log, "amount", "goods", "createtime")
    line = F.concat_ws(
        " ", F.col("masked_id"), text_or_null(F.col("goods")), decimal_text(F.col("amount")),
        text_or_null(F.col("createtime")),
    )
    return valid.select("partition", "offset", line.alias("line"))


def quarantine(log: DataFrame) -> DataFrame:
    """Every distinct record that fails validation, with the first reason and the raw text."""
    bad = parse_purchases(log, [], with_double=False).where(F.col("reason").isNotNull())
    return distinct_records(bad.select("partition", "offset", "reason", "raw"), ["partition", "offset"])


def json_ingest(log: DataFrame) -> DataFrame:
    """Typed purchases from payloads that are null or one JSON object.

    Text fields are null unless they are JSON strings; amount is the JSON number or the
    decimal inside a string.  Payloads that are not one object are left to the quarantine.
    """
    parsed = parse_purchases(log).where(F.col("value").isNull() | F.col("is_object"))
    cols = ["partition", "offset", "id", "name", "goods", "amount", "address", "cashier", "type", "createtime"]
    return distinct_records(parsed.select(*cols), ["partition", "offset"])


def json_export(typed: DataFrame) -> DataFrame:
    """Typed purchases to UTF-8 JSON payloads keyed by id; null fields are left out."""
    payload = F.to_json(
        F.struct("id", "name", "goods", "amount", "address", "cashier", "type", "createtime"),
        {"ignoreNullFields": "true"},
    )
    return typed.select(
        "partition", "offset", F.col("id").cast("binary").alias("out_key"), payload.cast("binary").alias("out_value")
    )


def _with_hour(log: DataFrame) -> DataFrame:
    valid = valid_purchases(log, "createtime")
    return valid.withColumn("__t", parse_event_time(F.col("createtime"))).where(F.col("__t").isNotNull()).withColumn(
        "hour_start", epoch_floor(F.col("__t"), 3600)
    )


def hourly_spend(log: DataFrame) -> DataFrame:
    """Spend and purchase count per masked id and UTC hour of a valid createtime."""
    return _totals(_with_hour(log), "hour_start").select("masked_id", "hour_start", "total", "purchases")


def top_spenders(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` masked ids with the largest total, ties broken by masked id."""
    ranked = top_k(rewards(log), k, [F.col("total").desc(), F.col("masked_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "masked_id", "total", "purchases")


def members_per_hour(log: DataFrame, lg_k: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct masked ids buying in each UTC hour (theta sketch, mergeable)."""
    valid = parse_purchases(log, ["createtime"], with_double=False).where(F.col("reason").isNull()).withColumn(
        "__t", parse_event_time(F.col("createtime"))
    ).where(F.col("__t").isNotNull())
    return valid.groupBy(epoch_floor(F.col("__t"), 3600).alias("hour_start")).agg(
        distinct_estimate(F.col("masked_id"), lg_k).alias("members")
    )


def peek(df: DataFrame, name: str = "batch_metrics") -> tuple[DataFrame, object]:
    """Pass rows through unchanged while collecting rows, null values and value bytes.

    Returns the observed DataFrame and its :class:`pyspark.sql.Observation`; on a stream
    the same metrics arrive per micro-batch in the query's progress reports.
    """
    from pyspark.sql import Observation

    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    ]
    if df.isStreaming:
        return df.observe(name, *metrics), None
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def purchase_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and points per masked member over all valid purchases."""
    return rewards(read_log(spark, folder, LOG))


def purchase_rewards_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend and points per masked member, one update per valid purchase."""
    return rewards_changelog(read_log(spark, folder, LOG))


def purchase_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One receipt line per valid purchase."""
    return receipt_lines(read_log(spark, folder, LOG))


def purchase_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid purchase records with reason and raw payload."""
    return quarantine(read_log(spark, folder, LOG))


def purchase_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchase table from the JSON payloads."""
    return json_ingest(read_log(spark, folder, LOG))


def purchase_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases written back out as JSON payloads keyed by id."""
    return json_export(_non_null_payloads(spark, folder))


def _non_null_payloads(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_purchases(read_log(spark, folder, LOG)).where(F.col("is_object"))
    cols = ["partition", "offset", "id", "name", "goods", "amount", "address", "cashier", "type", "createtime"]
    return distinct_records(parsed.select(*cols), ["partition", "offset"])


def hourly_spend_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per masked member and hour."""
    return hourly_spend(read_log(spark, folder, LOG))


def top_spenders_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 biggest spenders."""
    return top_spenders(read_log(spark, folder, LOG))


def approx_members_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying members per hour."""
    return members_per_hour(read_log(spark, folder, LOG))


def peek_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase log unchanged, with per-batch row, null and byte metrics observed."""
    observed, _ = peek(read_log(spark, folder, LOG))
    return observed


def run_rewards_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Read and parse the purchase log once; write rewards, receipt lines and quarantine.

    The parsed records are persisted for the three writes and released afterwards.
    Returns the output folders.
    """
    from pyspark import StorageLevel

    from logwright.sources.topics import write_keyed

    parsed = parse_purchases(read_log(spark, folder, LOG), ["goods", "createtime"]).select(
        "partition", "offset", "reason", "raw", "masked_id", "amount_exact", "amount", "goods", "createtime"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = distinct_records(
            parsed.where(F.col("reason").isNull()).drop("reason", "raw"), ["partition", "offset"]
        )
        totals = _totals(valid)
        rewards_df = totals.select(
            "masked_id", "total", (F.col("total") / F.lit(SPEND_PER_POINT)).alias("points"), "purchases"
        )
        line = F.concat_ws(
            " ", F.col("masked_id"), text_or_null(F.col("goods")), decimal_text(F.col("amount")),
            text_or_null(F.col("createtime")),
        )
        bad = distinct_records(
            parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw"), ["partition", "offset"]
        )
        outputs = {"rewards": f"{out}/rewards", "receipts": f"{out}/receipts", "quarantine": f"{out}/quarantine"}
        write_keyed(rewards_df, outputs["rewards"], ["masked_id"])
        valid.select("partition", "offset", line.alias("line")).write.mode("errorifexists").parquet(outputs["receipts"])
        bad.write.mode("errorifexists").parquet(outputs["quarantine"])
        return outputs
    finally:
        parsed.unpersist()
