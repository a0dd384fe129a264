"""The corpus operators applied to the tables of a folder, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm import alignment, bpe, decontaminate, language, licenses, line_dedup, ngram_join, quality, token_counts, toxicity

#: Texts of more tokens do not fit the context they are meant for.
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names, which the driver process reads."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def _digest(values: Column) -> Column:
    """SHA-256 of values joined by commas."""
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), width=3, percent=90)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten documents or more hold, as digests."""
    found = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they are too many for one context."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, licenses.fit(docs)).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = bpe.encode_and_decode(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the third of them that is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    found = toxicity.with_toxicity(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "toxic_spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document, and whether it passes its language's limit."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge(docs, trusted).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual the pairs are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = alignment.align(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt without the fifth of them that is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out).select("doc_id", "lang", "text"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
