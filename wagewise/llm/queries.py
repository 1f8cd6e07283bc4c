"""Corpus jobs over a folder of tables: each runs one operator over all rows of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm import (
    contamination,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    scoring,
    secrets,
    sharding,
    token_files,
)
from wagewise.session import fresh_path
from wagewise.sources.tables import read_table


def _bucket(buckets: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how an edit moves them."""
    return fingerprints.edited_likeness(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document contains passages of, and how many of its words they cover."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination.find_passages(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of the labelled ones outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    labelled = labels.where(_bucket(4) != 2).select("doc_id", "quality").where("quality IS NOT NULL")
    model = quality.train_quality_model(docs, labelled)
    return quality.score_quality(docs, model).select(
        "doc_id", (_bucket(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking tokens in every document."""
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 1024."""
    return packing.pack(read_table(spark, folder, "documents"), with_tokens=False)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, of those that other documents repeat, and a digest of what stays."""
    docs = read_table(spark, folder, "documents")
    joined = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    text, mark = F.coalesce("text", F.lit("")), F.col("line_bitmap")
    kept = F.when(mark.isNull(), text).otherwise(line_dedup.kept_text(F.col("text"), mark["kept"]))
    return joined.select(
        "doc_id", F.size(line_dedup.lines_of(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(mark["n_dropped"], F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by a model of the documents outside the held-out seventh."""
    found = scoring.score_texts(read_table(spark, folder, "documents"), _bucket(7) != 2)
    return found.select("doc_id", (_bucket(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: known formats, and what stands where they usually stand."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as flat token files, and what the files hold of each."""
    docs, path = read_table(spark, folder, "documents"), fresh_path(spark, "token-files")
    token_files.write_tokens(docs, path)
    found = token_files.read_tokens(spark, path, docs.schema["doc_id"].dataType.simpleString(), with_tokens=False)
    return found.withColumnRenamed("id", "doc_id")
