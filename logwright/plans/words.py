"""Text lines: comma-separated tokens, upper-casing, routing and rendering.

Tokens come from splitting the UTF-8 value at every comma and dropping trailing empty
tokens: a value of only commas has none, an empty value has one empty token.  Tokens are
compared exactly: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.sketches import LG_NOMINAL_ENTRIES, distinct_estimate

from logwright.functions.binary import long_to_bytes
from logwright.functions.text import first_field, labelled_line, split_fields, utf8_text
from logwright.operators.ranking import top_k
from logwright.operators.routing import first_match_branch
from logwright.operators.running import running_aggregate
from logwright.session import scratch_folder
from logwright.sources.topics import distinct_records, read_log, write_topic

LOG = "text_log"
DEFAULT_LABEL = "text-lines"
# Heavy hitters are tokens with at least this share of all token occurrences.
HEAVY_HITTER_SHARE = 0.001


def records(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct records with the value decoded as text."""
    return distinct_records(log.select("partition", "offset", "key", "value", *cols), ["partition", "offset"])


def tokens(log: DataFrame) -> DataFrame:
    """One row per token occurrence: partition, offset, key, position (0-based) and word."""
    recs = records(log).select("partition", "offset", "key", split_fields(utf8_text("value")).alias("__f"))
    return recs.select("partition", "offset", "key", F.posexplode("__f").alias("position", "word"))


def word_count(log: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all records."""
    return tokens(log).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_changelog(log: DataFrame) -> DataFrame:
    """One update per token occurrence: the word's running count in arrival order."""
    occ = tokens(log).select("partition", "offset", F.col("position").cast("int"), "word")
    return running_aggregate(occ, ["word"], ["offset", "partition", "position"], None, "count", how="count")


def word_count_records(log: DataFrame) -> DataFrame:
    """Final counts as keyed records: UTF-8 token key, 8-byte big-endian count value."""
    return word_count(log).select(
        F.col("word").cast("binary").alias("out_key"), long_to_bytes(F.col("count")).alias("out_value")
    )


def top_words(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by code-point order of the word."""
    ranked = top_k(word_count(log), k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def uppercase(log: DataFrame) -> DataFrame:
    """Records with a value, upper-cased with the full Unicode mapping; key kept."""
    recs = records(log).where(F.col("value").isNotNull())
    return recs.select(
        "partition", "offset", utf8_text("key").alias("out_key"), F.upper(utf8_text("value")).alias("out_value")
    )


def null_values(log: DataFrame) -> DataFrame:
    """Quarantine for jobs that need a value: distinct records whose value is null."""
    return records(log).where(F.col("value").isNull()).select(
        "partition", "offset", F.lit("null_value").alias("reason"), utf8_text("key").alias("key_text")
    )


def map_variants(log: DataFrame) -> DataFrame:
    """Two rows per record with a value: (key, UPPER) and (value, UPPER), to one output."""
    recs = records(log).where(F.col("value").isNotNull()).select(
        "partition", "offset", utf8_text("key").alias("__k"), utf8_text("value").alias("__v")
    )
    upper = F.upper(F.col("__v"))
    pairs = F.array(
        F.struct(F.lit("key").alias("variant"), F.col("__k").alias("out_key"), upper.alias("out_value")),
        F.struct(F.lit("value").alias("variant"), F.col("__v").alias("out_key"), upper.alias("out_value")),
    )
    return recs.select("partition", "offset", F.inline(pairs))


# Routing tags looked for, upper-cased, in the first field; the first match wins.
ROUTES = [("ak", "AK-"), ("uzi", "UZI-")]


def route(log: DataFrame) -> DataFrame:
    """Records routed to a branch by a tag in their upper-cased first field; others dropped."""
    recs = records(log).where(F.col("value").isNotNull()).select(
        "partition", "offset", utf8_text("key").alias("out_key"), utf8_text("value").alias("out_value")
    )
    tag_field = F.upper(first_field(F.col("out_value")))
    branch = first_match_branch([(name, tag_field.contains(tag)) for name, tag in ROUTES])
    return recs.withColumn("branch", branch).where(F.col("branch").isNotNull()).select(
        "partition", "offset", "branch", "out_key", "out_value"
    )


def write_routes(routed: DataFrame, path: str) -> None:
    """Each branch to its own output folder (``branch=ak``, ``branch=uzi``)."""
    routed.write.mode("errorifexists").partitionBy("branch").parquet(path)


def labelled(log: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """``[label]: key, value`` per record, nulls printed as ``null``."""
    return records(log).select(
        "partition", "offset", labelled_line(label, utf8_text("key"), utf8_text("value")).alias("line")
    )


def distinct_token_estimates(log: DataFrame, lg_k: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Per record key, and overall (source null): exact token count and estimated distinct tokens.

    Every key with a record gets a row, with zero counts when its records hold no token.

    One pass with ``rollup``; the grouping id separates the overall row from the group of
    records whose key is null, which only counts in the overall row.
    """
    recs = records(log).select(utf8_text("key").alias("source"), split_fields(utf8_text("value")).alias("__f"))
    # an outer explode keeps keys whose records hold no token, so every key gets a row
    toks = recs.select("source", F.explode_outer("__f").alias("word"))
    agg = toks.rollup("source").agg(
        F.count("word").alias("tokens"),
        distinct_estimate(F.col("word"), lg_k).alias("distinct_tokens"),
        F.grouping_id().alias("__g"),
    )
    return agg.where((F.col("__g") == 1) | F.col("source").isNotNull()).select("source", "tokens", "distinct_tokens")


def heavy_hitters(log: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with their counts.

    Counts are combined map-side, so the shuffle carries one row per distinct token per
    task; the threshold is a scalar subquery over the same counts.
    """
    counts = word_count(log)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select("word", F.col("count").alias("est_count"))


def publish(log: DataFrame, path: str, topic: str = "text-lines-copy", partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Copy every row's key and value to an output topic, duplicates kept.

    Returns the written records, and for each output partition how many there are and
    their range of offsets.
    """
    written = write_topic(log, path, F.col("key"), F.col("value"), topic, partitions, number=True)
    offsets = [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")]
    report = written.groupBy("partition").agg(F.count(F.lit(1)).alias("records"), *offsets)
    return written.select(F.col("key").alias("out_key"), F.col("value").alias("out_value")), report


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every token across all text lines."""
    return word_count(read_log(spark, folder, LOG))


def word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per token, one update per occurrence."""
    return word_count_changelog(read_log(spark, folder, LOG))


def word_count_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts as keyed records with 8-byte big-endian values."""
    return word_count_records(read_log(spark, folder, LOG))


def top_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return top_words(read_log(spark, folder, LOG))


def uppercase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased text lines with their keys."""
    return uppercase(read_log(spark, folder, LOG))


def map_variant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Two upper-cased records per line, keyed by the key and by the value."""
    return map_variants(read_log(spark, folder, LOG))


def route_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines routed to the ak or uzi branch."""
    return route(read_log(spark, folder, LOG))


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rendered as ``[text-lines]: key, value``."""
    return labelled(read_log(spark, folder, LOG))


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and distinct-token estimates per source key and overall."""
    return distinct_token_estimates(read_log(spark, folder, LOG))


def frequent_tokens_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter tokens (at least 0.1% of occurrences) with their counts."""
    return heavy_hitters(read_log(spark, folder, LOG))


def string_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every text record copied to an output topic, duplicates kept, with a delivery report beside it."""
    out = scratch_folder(spark, "text-lines-copy")
    written, report = publish(read_log(spark, folder, LOG), f"{out}/topic")
    report.write.parquet(f"{out}/report")
    return written


def run_uppercase_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write upper-cased records and the quarantine of null values."""
    log = read_log(spark, folder, LOG)
    outputs = {"upper": f"{out}/upper", "quarantine": f"{out}/quarantine"}
    uppercase(log).write.mode("errorifexists").parquet(outputs["upper"])
    null_values(log).write.mode("errorifexists").parquet(outputs["quarantine"])
    return outputs


def write_lines(lines: DataFrame, path: str) -> None:
    """Write rendered lines as a text output, one line per record."""
    lines.select("line").write.mode("errorifexists").text(path)
