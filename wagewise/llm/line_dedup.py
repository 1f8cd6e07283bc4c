"""Corpus-wide removal of repeated lines.

Texts are split into lines once, and only hashes of lines travel. They are
range-partitioned and sorted by hash, document and position. One pass over each
sorted range meets the first occurrence of every line in every document, and so
finds how many documents hold a line and which is to keep it. A very common line
spreads over several ranges, as the document belongs to the range key; each range
then adds one row to its count.

The outcome is one compressed bitmap per document that loses lines: the runs of
lines it keeps. Texts are only put together again where they are wanted.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.session import fresh_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_SPACES = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must share to be equal: the line without outer white space, A to Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The lines to keep of every document that loses some.

    A line whose key has ``min_chars`` characters and lies in ``min_documents``
    documents stays only in the document with the greatest id, in all its places.

    Columns: ``id`` and ``version`` (a hash of the text) name the document;
    ``kept`` has its runs of kept lines as (first, lines), from line 0;
    ``n_dropped``. Rows equal in id and text are one document. A null id is less
    than any other. A null text is one empty line.
    """
    spark = docs.sparkSession
    stored = fresh_path(spark, "line-hashes")
    whole = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
        lines_of(F.col(text_column)).alias("lines"), F.size("lines").alias("n_lines"),
    )
    lines = whole.select("id", "version", "n_lines", F.posexplode("lines").alias("position", "line")).where(F.length("line") >= min_chars)\
        .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    lines.select("id", "version", "n_lines", "position", F.xxhash64("key").alias("hash"),
                 F.xxhash64(F.lit(1), "key").alias("check")).write.parquet(stored)
    hashes = spark.read.parquet(stored)
    in_document = Window.partitionBy("hash", "id", "check", "version").orderBy("position")  # each lies within one range
    repeated = (
        hashes.repartitionByRange("hash", "id").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
        .groupBy("hash", "check").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    path = fresh_path(spark, "repeated-lines")
    repeated.write.parquet(path)  # as a table of its own, its join with a very common line can be split
    repeated = spark.read.parquet(path)
    dropped = (
        hashes.join(repeated, ["hash", "check"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "version").agg(F.max("n_lines").alias("n_lines"), F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    runs = """filter(transform(sequence(0, size(dropped)), i -> struct(
        if(i = 0, 0, get(dropped, i - 1) + 1) AS first,
        coalesce(get(dropped, i), n_lines) - if(i = 0, 0, get(dropped, i - 1) + 1) AS lines)), x -> x.lines > 0)"""
    return dropped.select("id", "version", F.expr(runs).alias("kept"), F.size("dropped").cast("bigint").alias("n_dropped"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``kept`` and ``n_dropped`` under the struct ``line_bitmap``; null where all lines stay."""
    found = bitmaps.select(F.col("id").alias("_id"), F.col("version").alias("_version"),
                           F.struct("kept", "n_dropped").alias("line_bitmap"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_version"))
    return docs.join(found, same, "left").drop("_id", "_version")


def kept_text(text: Column, kept: Column) -> Column:
    """The lines of ``text`` that the bitmap ``kept`` keeps, joined again."""
    parts = F.transform(kept, lambda run: F.slice(lines_of(text), run["first"] + 1, run["lines"]))
    return F.array_join(F.flatten(parts), "\n")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines cut out of their texts; all rows and other columns stay."""
    marked = with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_documents, id_column, text_column), id_column, text_column)
    kept = kept_text(F.col(text_column), F.col("line_bitmap.kept"))
    text = F.when(F.col("line_bitmap").isNull(), F.col(text_column)).otherwise(kept).alias(text_column)
    return marked.select(*(text if c == text_column else F.col(f"`{c}`") for c in docs.columns))
