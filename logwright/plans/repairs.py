"""Corrections of the rewards table: repaired purchases merged in, resent ones taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.plans.purchases import LOG, SPEND_PER_POINT, parse_purchases, quarantine, valid_purchases
from logwright.session import scratch_folder
from logwright.sources.topics import distinct_records, read_log

REPAIRS = "partition int, offset bigint, attempt int, value binary"


def stored_rewards(log: DataFrame) -> DataFrame:
    """Rewards with the exact ``spend``, to which later corrections can be added."""
    totals = valid_purchases(log).groupBy("masked_id").agg(F.sum("amount_exact").alias("spend"), F.count("*").alias("purchases"))
    return totals.withColumn("repaired", F.lit(0).cast("bigint"))


def repaired_purchases(rejected: DataFrame, repairs: DataFrame) -> DataFrame:
    """Valid purchases from the last attempt to repair each record of the quarantine."""
    last = repairs.groupBy("partition", "offset").agg(F.max(F.struct("attempt", "value")).alias("last"))
    payloads = last.select("partition", "offset", "last.value").join(rejected, ["partition", "offset"], "left_semi")
    return parse_purchases(payloads, [], with_double=False).where("reason IS NULL").select("partition", "offset", "masked_id", "amount_exact")


def merge_repairs(rewards: DataFrame, repaired: DataFrame) -> DataFrame:
    """Add repaired purchases to the rewards table by masked id."""
    added = repaired.select("masked_id", F.col("amount_exact").alias("spend"), F.lit(1).alias("purchases"), F.lit(1).alias("repaired"))
    both = rewards.unionByName(added).groupBy("masked_id")
    return both.agg(*(F.sum(c).cast(t).alias(c) for c, t in rewards.dtypes if c != "masked_id"))


def replay_quarantine(rewards: DataFrame, rejected: DataFrame, repairs: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the rewards table and the quarantine as they are after the repairs, to new tables in ``out``.

    A repaired record leaves the quarantine, so the same repairs find nothing to do when
    they are applied again.
    """
    spark = rewards.sparkSession
    repaired_purchases(rejected, repairs).write.parquet(f"{out}/repaired")
    repaired = spark.read.parquet(f"{out}/repaired")
    merge_repairs(rewards, repaired).write.parquet(f"{out}/rewards")
    rejected.join(repaired, ["partition", "offset"], "left_anti").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rewards"), spark.read.parquet(f"{out}/quarantine")


def purchase_quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards after the repaired purchases of the quarantine have been merged in."""
    out, log = scratch_folder(spark, "quarantine-replay"), read_log(spark, folder, LOG)
    stored_rewards(log).write.parquet(f"{out}/before/rewards")
    quarantine(log).write.parquet(f"{out}/before/quarantine")
    before = [spark.read.parquet(f"{out}/before/{name}") for name in ("rewards", "quarantine")]
    repairs = spark.read.schema(REPAIRS).parquet(f"{folder}/purchase_repairs.parquet")
    rewards, _ = replay_quarantine(*before, repairs, f"{out}/after")
    total = F.col("spend").cast("double")
    return rewards.select("masked_id", total.alias("total"), (total / SPEND_PER_POINT).alias("points"), "purchases", "repaired")


def resend_corrections(log: DataFrame) -> DataFrame:
    """Members to whom resent purchases were credited: what is left without them, and the points in excess.

    A purchase is resent when its partition holds the same key and payload at a smaller
    offset, however far back.  Equal payloads have the same member and amount, so each is
    counted once and needs no search for its first record.
    """
    same = F.sha2(F.concat(F.sha2(F.coalesce("key", F.lit(b"")), 256), F.col("key").isNull().cast("string"), F.sha2("value", 256)), 256)
    parsed = parse_purchases(log, [], with_double=False).where("reason IS NULL")
    records = distinct_records(parsed.select("partition", "offset", "masked_id", "amount_exact", same.alias("payload")), ["partition", "offset"])
    sent = records.groupBy("partition", "payload", "masked_id", "amount_exact").agg((F.count("*") - 1).alias("again"))
    members = sent.groupBy("masked_id").agg(
        F.count("*").alias("purchases"), F.sum("amount_exact").cast("double").alias("total"), F.sum("again").alias("resends"),
        (F.sum(F.col("amount_exact") * F.col("again").cast("decimal(10,0)")).cast("double") / SPEND_PER_POINT).alias("excess_points"),
    )
    return members.where("resends > 0")


def purchase_resend_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of spend and points for purchases that were sent twice."""
    return resend_corrections(read_log(spark, folder, LOG))
