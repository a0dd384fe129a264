"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the documents that the one before kept.  Its result is written and read
again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm import bpe, decontaminate, line_dedup, ngram_join, quality
from logwright.llm.jobs import tokenizer
from logwright.llm.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality.judge(docs, trusted).where("keep").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten different texts or more hold, and documents of which nothing is left.

    Copies of one text stay whole for the next stage, which keeps one of them.  The first
    holder keeps a repeated line, so that no line is lost altogether.
    """
    kept = line_dedup.drop_repeated_lines(docs, keep_first=True, copies_once=True)
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each class of near copies."""
    classes = ngram_join.similar_documents(docs)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~decontaminate.is_contaminated()).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bpe.encode_and_decode(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
