"""MinHash fingerprints of texts, and the copies they lead to.

A text's set is its five-word shingles. Each of a fixed number of universal hash
functions permutes all shingles; the least value under each is a slot of the
fingerprint. The share of equal slots estimates the Jaccard likeness of two
texts' sets, so equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import as_bytes, map_texts, mixed, random_values, shingles, slices
from wagewise.session import fresh_path

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_SLOTS = 4
THRESHOLD = 0.75
BLOCK_ROWS = 1000

_FACTORS = random_values(11, PERMUTATIONS).astype(np.uint32) | np.uint32(1)
_OFFSETS = random_values(12, PERMUTATIONS).astype(np.uint32)


def signatures(texts: list[bytes]) -> np.ndarray:
    """A row of PERMUTATIONS 16-bit slots for each text; zeros for a text without words."""
    values, counts = shingles(texts, SHINGLE_WORDS)
    values = (values >> np.uint64(32)).astype(np.uint32)
    least = np.zeros((len(texts), PERMUTATIONS), np.uint32)
    some = counts > 0
    if some.any():
        starts = (np.cumsum(counts) - counts)[some]
        for i in range(PERMUTATIONS):
            permuted = values * _FACTORS[i]
            permuted += _OFFSETS[i]
            least[some, i] = np.minimum.reduceat(permuted, starts)
        least[some] = mixed(least[some].astype(np.uint64)) >> np.uint64(48)  # a minimum's own high bits are all but zero
    return least.astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal slots, row by row."""
    return (a == b).mean(1)


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's ``fingerprint`` in hexadecimal digits, four for a slot. A null text counts as empty."""
    def start():
        return lambda texts: [[s.astype(">u2").tobytes().hex() for s in signatures(texts)]]

    return map_texts(docs, "fingerprint string", start, id_column, text_column)


def find_copies(
    docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pairs (id, ``copy_of``, ``jaccard``) of near copies found by joining fingerprint bands.

    Documents with equal shingle sets form a class: each is a copy of the one
    with the least id, which stands for the class. Any two classes with equal
    slots in some band are compared; a pair stays if the Jaccard likeness of
    their whole shingle sets is ``threshold`` or more. Rows without an id or
    without words take no part.

    A band that many classes share is compared in pairs of blocks of about
    ``block_rows`` classes, so its work spreads over tasks.
    """
    spark = docs.sparkSession
    bands = ", ".join(f"xxhash64({i}, substring(fingerprint, {1 + 4 * i}, {4 * BAND_SLOTS}))"
                      for i in range(0, PERMUTATIONS, BAND_SLOTS))
    named = docs.where(F.col(id_column).isNotNull())
    marked = fingerprint_texts(named, id_column, text_column).select(
        F.col(id_column).alias("id"), F.expr(f"array({bands})").alias("bands"))
    words = F.filter(F.split(F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                             r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))),
                       lambda i: F.xxhash64(F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " ")))
    sets = named.select(F.col(id_column).alias("id"), words.alias("words")).where(F.size("words") > 0).select(
        "id", F.array_sort(F.array_distinct(runs)).alias("set"))
    path = fresh_path(spark, "shingle-sets")
    marked.join(sets, "id").withColumn("class", F.sha2(F.array_join("set", ",").cast("binary"), 256)).write.parquet(path)
    rows = spark.read.parquet(path)

    classes = rows.groupBy("class").agg(F.min("id").alias("copy_of"))
    members = rows.select("id", "class").join(classes, "class").where("id != copy_of").select(
        "id", "copy_of", F.lit(1.0).alias("jaccard"))
    first = rows.join(classes.select(F.col("copy_of").alias("id"), "class"), ["id", "class"], "left_semi").dropDuplicates(["id"])

    banded = first.select("id", F.size("set").alias("n"), "bands", F.posexplode("bands").alias("nth", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "band", F.ceil(F.col("rows") / block_rows).alias("blocks"))
    placed = banded.join(shared, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    one = placed.select("band", "nth", F.struct("id", "n", "bands").alias("a"), F.col("block").alias("low"),
                        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    other = placed.select("band", F.struct("id", "n", "bands").alias("b"), F.col("block").alias("high"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("low"))
    # A pair is taken in the first band that it shares only, and if the sizes of its sets allow the likeness.
    equal = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    pairs = one.join(other, ["band", "low", "high"]).where(
        ((F.col("low") < F.col("high")) | (F.col("a.id") < F.col("b.id")))
        & (F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n"))
        & (F.array_position(equal, True) == F.col("nth") + 1)
    ).select(F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("copy_of"))

    both = pairs.join(first.select("id", F.col("set").alias("id_set")), "id").join(
        first.select(F.col("id").alias("copy_of"), F.col("set").alias("copy_of_set")), "copy_of")
    common = F.size(F.array_intersect("id_set", "copy_of_set"))
    jaccard = common / (F.size("id_set") + F.size("copy_of_set") - common)
    links = both.select("id", "copy_of", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)
    return links.unionByName(members).distinct().withColumnRenamed("id", id_column)


def edited_likeness(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react to an edit and to another text, for every document.

    The edited text has its last third of characters replaced by as many (or all)
    of the first ones of the next document in descending order of ids; after the
    last comes the first. Columns: ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint
    to the edited text's (``near_edited``) and to the next document's
    (``near_next``). Null texts are empty; rows without an id come last; rows
    with the same id are ordered by text.

    Ranges of ids are sorted apart, so no task sees more than its range; the
    first document of the range below comes along to close each range.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce(F.col(id_column).cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), rank.alias("rank"))
    cuts = rows.where(F.col("id").isNotNull()).agg(
        F.percentile_approx("rank", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="rank", outputCol="range") if len(splits) > 2 else None
    ranged = ranges.transform(rows) if ranges else rows.withColumn("range", F.lit(0.0))
    ranged = ranged.withColumn("range", F.col("range").cast("int"))
    firsts = sorted((tuple(r) for r in ranged.groupBy("range").agg(F.max("rank")).collect()), reverse=True)
    before = [(r[1], firsts[i - 1][0]) for i, r in enumerate(firsts)]  # the range that each first document closes
    closing = rows.join(F.broadcast(spark.createDataFrame(before, "rank double, range int")), "rank") if before else None
    both = ranged.withColumn("closing", F.lit(False))
    if closing is not None:
        both = both.unionByName(closing.withColumn("closing", F.lit(True)))
    ordered = both.repartitionById(max(len(splits) - 1, 1), "range").sortWithinPartitions(
        "closing", F.desc("rank"), F.desc("id"), "text").select("id", "text", "closing")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, ends, marks = [], [], [], np.zeros((0, PERMUTATIONS), np.uint16)
        for batch in batches:
            for part, more in slices(batch, as_bytes(batch.column(1))):
                if ends and ends[-1]:
                    continue  # the range is closed
                ids, texts, ends = ids + part.column(0).to_pylist(), texts + more, ends + part.column(2).to_pylist()
                marks = np.concatenate([marks, signatures(more)])
                n = ends.index(True) if ends[-1] else len(ids) - 1  # the last one waits for the next
                if n > 0:
                    plain = [t.decode() for t in texts[: n + 1]]
                    edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(plain, plain[1:], strict=False)]
                    coded = [t.encode() for t in edited]
                    changed = signatures(coded)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[:n], part.schema.field(0).type), pa.array([len(t) for t in plain[:n]], pa.int64()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in coded]),
                        pa.array([s.astype(">u2").tobytes().hex() for s in marks[:n]]),
                        pa.array([s.astype(">u2").tobytes().hex() for s in changed]),
                        pa.array(likeness(marks[:n], changed)), pa.array(likeness(marks[:n], marks[1 : n + 1])),
                    ], [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                ids, texts, ends, marks = ids[n:], texts[n:], ends[n:], marks[n:]

    kind = docs.schema[id_column].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{id_column}` {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")
