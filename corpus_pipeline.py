"""From a folder of documents to packed training sequences.

Each stage takes the documents that the one before kept, as a stored table, and
returns a table; all but the last keep the columns of documents.

    from corpus_pipeline import run
    run(spark, "s3://bucket/corpus")    # reads documents, labels and benchmark there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm import contamination, line_dedup, near_duplicates, packing, quality
from wagewise.session import fresh_path
from wagewise.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, finds good."""
    return quality.reject_low_quality(docs, quality.train_quality_model(docs, read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that three documents or more share stay in one of them; no document goes."""
    return _measured(line_dedup.drop_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the fullest document; of equally full ones that with the greatest id.

    A repeated line has stayed in one document only. That makes this document
    fuller than its near copies, so the line is not lost with it. Rows equal in id
    and text are one document.
    """
    path = fresh_path(spark, "corpus-copies")
    near_duplicates.near_duplicates(docs.select("doc_id", "text")).where("component_id IS NOT NULL").write.parquet(path)
    found = spark.read.parquet(path)
    fullest = found.groupBy("component_id").agg(F.max(F.struct("n_shingles", "doc_id"))["doc_id"].alias("kept_id"))
    copies = found.join(fullest, "component_id").where("doc_id != kept_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of the benchmark; documents that hardly hold anything else go."""
    return _measured(contamination.remove_passages(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, in pieces placed in sequences of 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
