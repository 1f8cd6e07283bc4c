"""Structured Streaming jobs over arriving extract files.

Every job reads extract files from a folder with a declared schema and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left
off: files already committed are not read again, and sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that put each
attempt at a batch in a new folder and then append a commit marker naming
it. Readers follow the markers, taking one attempt per batch, so a batch
replayed after a failure is counted once and nothing is ever deleted.

State lives in the state store, partitioned by key across the cluster:
- ingestion keeps the (record_id, ingested_at) pairs seen, to drop copies;
- daily arrivals keep the (day, record_id) and (day, source_file) pairs as one keyed set;
- risk counts keep the current version of each record_id.
A stateful query has as many state partitions for good as
``spark.sql.shuffle.partitions`` says at its first start; size it for growth.
No watermark is set, because rows may arrive any time after their fiscal
year closes and every row must count; state therefore grows with the number
of distinct keys. On a cluster, use the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagewise.functions import MONEY_COLUMNS, parse_amount, parse_start_date, utc_day
from wagewise.operators import cleaning
from wagewise.settings import PayrollSettings
from wagewise.sources.tables import PAY_RECORDS_SCHEMA

_DEFAULT = PayrollSettings()


def extract_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract rows as a stream of the Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(PAY_RECORDS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Ingestion into an append-only typed table.


def typed_extract(rows: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Raw columns with the start date and the pay and hours columns parsed; no row filtered."""
    return rows.withColumns(
        {
            "agency_start_date": parse_start_date(F.col("agency_start_date"), settings),
            **{c: parse_amount(F.col(c)) for c in MONEY_COLUMNS},
        }
    ).select(*cleaning.RAW_COLUMNS)


def start_ingest(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct row, typed, to the Parquet table at ``table``.

    Rows sharing record_id and ingested_at are copies, so those two columns
    are the deduplication key; re-deliveries at a later time are kept.
    """
    distinct = source.dropDuplicates(["record_id", "ingested_at"])
    writer = (
        typed_extract(distinct)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return _run(writer, available_now)


# Commit markers: one JSON row (kind, path) per finished attempt, under _commits/batch=<id>.


def _attempt(table: str, part: str, batch_id: int) -> str:
    return f"{table}/{part}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def _commit(spark: SparkSession, table: str, batch_id: int, kind: str, path: str) -> None:
    spark.createDataFrame([(kind, path)], "kind string, path string").coalesce(1).write.mode("append").json(
        f"{table}/_commits/batch={batch_id}"
    )


def _committed(spark: SparkSession, table: str, before: int = 1 << 62) -> list[tuple[int, str, str]]:
    """(batch, kind, path) of the committed attempts before ``before`` that still count, one per batch and kind.

    Those are the last whole snapshot (a base or complete counts) and what came after it.
    """
    try:
        markers = spark.read.schema("kind string, path string, batch bigint").json(f"{table}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    # Marker folders are named batch=<id>, so the batch id is a partition column.
    markers = markers.filter(F.col("batch") < before)
    whole = markers.filter(F.col("kind").isin("base", "counts")).agg(F.max("batch")).first()[0]
    live = markers if whole is None else markers.filter(F.col("batch") >= whole)
    return sorted(map(tuple, live.groupBy("batch", "kind").agg(F.min("path")).collect()))


# Rows, records and files arriving per UTC day.


def daily_arrival_counts(source: DataFrame) -> DataFrame:
    """Streaming counts per (day, kind): all rows, distinct records, distinct files.

    Records and files are one deduplication over exploded (day, kind, key)
    facts, so each micro-batch is read twice: once for the row counts, once
    for the distinct keys.
    """
    day = utc_day("ingested_at").alias("day")
    rows = source.select(day, F.lit("rows").alias("kind"))
    facts = source.select(
        day,
        F.explode(
            F.array(
                F.struct(F.lit("records").alias("kind"), F.col("record_id").cast("string").alias("key")),
                F.struct(F.lit("files").alias("kind"), F.col("source_file").alias("key")),
            )
        ).alias("fact"),
    ).select("day", "fact.kind", "fact.key")
    distinct = facts.dropDuplicates(["day", "kind", "key"]).select("day", "kind")
    return rows.unionByName(distinct).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))


def start_daily_arrivals(
    spark: SparkSession, source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the complete per-day counts; each batch writes the whole result as a new attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = _attempt(table, "counts", batch_id)
        batch.write.parquet(path)
        _commit(batch.sparkSession, table, batch_id, "counts", path)

    writer = (
        daily_arrival_counts(source)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_daily_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete counts, one row per day."""
    commits = _committed(spark, table)
    if not commits:
        return spark.createDataFrame([], "day date, rows bigint, records bigint, files bigint")
    current = spark.read.parquet(commits[-1][2])
    return current.groupBy("day").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n"))).cast("bigint").alias(k) for k in ("rows", "records", "files")]
    )


# Keyed upsert: the latest delivered version of each record.
#
# The table is kept merge-on-read: each micro-batch appends only its own
# latest rows per record_id as a delta (cost grows with the batch, not the
# table), and every ``compact_every`` batches a compaction writes a new base
# holding one row per record. A read takes the latest row per record_id over
# the last base and the deltas committed after it. Commit markers are written
# last, so a batch replayed after a failure rewrites the same folders.


def _live_parts(spark: SparkSession, table: str, before: int) -> tuple[str | None, list[str]]:
    """The last committed base before ``before`` and the committed deltas after it."""
    commits = _committed(spark, table, before)
    bases = [(b, path) for b, kind, path in commits if kind == "base"]
    base_batch, base = bases[-1] if bases else (None, None)
    deltas = [path for b, kind, path in commits if kind == "delta" and (base_batch is None or b > base_batch)]
    return base, deltas


def _latest_rows(spark: SparkSession, table: str, before: int = 1 << 62) -> DataFrame | None:
    """The latest committed row per record_id; None before the first commit."""
    base, deltas = _live_parts(spark, table, before)
    paths = ([base] if base is not None else []) + deltas
    if not paths:
        return None
    parts = spark.read.parquet(*paths)
    return parts if len(paths) == 1 else cleaning.latest_versions(parts)


def _append_latest(latest: DataFrame, table: str, batch_id: int, compact_every: int) -> None:
    """Append a batch's latest rows, one per record_id, as a delta; write a new base when deltas pile up."""
    spark = latest.sparkSession
    delta = _attempt(table, "delta", batch_id)
    latest.write.parquet(delta)
    _commit(spark, table, batch_id, "delta", delta)
    if len(_live_parts(spark, table, batch_id + 1)[1]) >= compact_every:
        base = _attempt(table, "base", batch_id)
        _latest_rows(spark, table, batch_id + 1).write.parquet(base)
        _commit(spark, table, batch_id, "base", base)


def read_current_table(spark: SparkSession, table: str, before: int = 1 << 62) -> DataFrame | None:
    """The keyed table as of its last committed batch (optionally before batch ``before``)."""
    rows = _latest_rows(spark, table, before)
    return None if rows is None else rows.select(*cleaning.RAW_COLUMNS)


def start_upsert(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Merge arriving rows into a table holding each record_id's latest version.

    A row older than the stored version of its record loses, whatever order
    the rows arrive in; corrections replace every column, NULLs included.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        _append_latest(cleaning.latest_versions(batch.select(*cleaning.RAW_COLUMNS)), table, batch_id, compact_every)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# Per-agency, per-year valid and at-risk counts with corrections applied.

def record_versions(source: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Each row reduced to what the counts need: arrival time, group, clean flag, risk flag."""
    parsed = cleaning.parsed_records(source, settings)
    counted = cleaning.in_analysed_years(settings) & cleaning.is_valid(settings)
    return parsed.select(
        "record_id",
        "ingested_at",
        "agency_name",
        "fiscal_year",
        F.coalesce(counted, F.lit(False)).alias("counted"),
        F.col("at_risk").cast("int").alias("at_risk"),
    )


def start_risk_counts(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep each record's current version as state, and append those that a batch touches to a keyed table.

    The counts are taken when the table is read, so a correction moves its record between them.
    """
    version = F.struct("agency_name", "fiscal_year", "counted", "at_risk")
    current = record_versions(source).groupBy("record_id").agg(
        F.max("ingested_at").alias("ingested_at"), F.max_by(version, "ingested_at").alias("version")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_latest(batch, table, batch_id, compact_every)

    writer = current.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_risk_counts(spark: SparkSession, table: str) -> DataFrame:
    """Valid and at-risk records per agency and year, each record in its latest version."""
    rows = _latest_rows(spark, table)
    if rows is None:
        return spark.createDataFrame([], "agency_name string, fiscal_year int, n bigint, at_risk_rows bigint")
    return rows.select("version.*").filter("counted").groupBy("agency_name", "fiscal_year").agg(
        F.count("*").alias("n"), F.sum("at_risk").cast("bigint").alias("at_risk_rows")
    )
