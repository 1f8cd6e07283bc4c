"""Near-duplicate documents by SuperMinHash, exact verification and union-find.

1. Every text's shingle set gets a SuperMinHash signature: each shingle permutes
   the slots at random and offers its k-th slot a value between k and k + 1, so
   the slots are correlated and vary less than independent ones. A text is done
   as soon as no later step could lower a slot. Texts with equal sets become one
   class, however many there are.
2. Classes with equal signature bands meet. Those not yet known to be connected
   are compared on their full sets, within blocks of bounded size, and a
   union-find per block keeps only the links that connect something new.
3. Connected components are found over those links. A second round does the
   same for the other bands, where groups that the first has connected are done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import as_bytes, distinct_per_text, map_texts, mixed, shingles, slices
from wagewise.session import fresh_path

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
SLOTS = 128
BAND_SLOTS = 4
# Bands of each round. Sets of exactly the threshold's likeness share none of the 32 once in 190,000 times.
ROUNDS = ((0, 8), (8, 32))
BLOCK_CLASSES = 256
FILTER_BITS = 1 << 26

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WHOLE = np.uint64(48)  # a slot's value: the step above this bit, the random part below


def super_minhash(values: np.ndarray, counts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """A row of slots per text, from its ``counts`` distinct values; texts without values keep the greatest."""
    signature = np.full((len(counts), slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.zeros((0, slots), np.uint8)
    for step in range(slots):
        if not len(values):
            break
        drawn = mixed(values + _STEP * np.uint64(step + 1))
        chosen = step + ((drawn >> _WHOLE) * np.uint64(slots - step) >> np.uint64(16)).astype(np.int64)
        if step:
            rows = np.arange(len(values))
            slot = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[rows, step]
        else:
            slot = chosen
        offered = (drawn & np.uint64((1 << 48) - 1)) | (np.uint64(step) << _WHOLE)
        np.minimum.at(signature.reshape(-1), owner * slots + slot, offered)
        going = (signature.max(1) >> _WHOLE > step)[owner]
        values, owner = values[going], owner[going]
        if step:
            order = order[going]
        else:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(values), 1))
            order[np.arange(len(values)), chosen[going]] = 0
    return signature


def sketch(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``n_shingles``, two sums that tell its shingle set from others, and its signature's ``bands``."""
    def start():
        def work(texts: list[bytes]) -> list:
            values, counts = distinct_per_text(*shingles(texts, SHINGLE_WORDS))
            signature = super_minhash(values, counts).reshape(-1, SLOTS // BAND_SLOTS, BAND_SLOTS)
            bands = np.broadcast_to(np.arange(SLOTS // BAND_SLOTS, dtype=np.uint64), signature.shape[:2]).copy()
            for i in range(BAND_SLOTS):
                bands = mixed(bands * np.uint64(31) + signature[:, :, i])
            bands = bands[counts > 0].astype(np.int64).reshape(-1)
            starts = np.concatenate([[0], np.cumsum(np.where(counts > 0, SLOTS // BAND_SLOTS, 0))])
            ends = np.cumsum(counts)
            sums = []
            for x in (mixed(values), mixed(values ^ _STEP)):
                total = np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])
                sums.append((total[ends] - total[ends - counts]).astype(np.int64))
            return [counts, *sums, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(bands))]

        return work

    fields = "n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return map_texts(docs, fields, start, id_column, text_column)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sorted shingle hashes (``set``) of at least the texts whose id (``rep``) is in ``wanted``.

    Texts stay where they are: a bit per hash of a wanted id, FILTER_BITS in all,
    goes to every task. Ids that share a bit with a wanted one come along.
    """
    place = F.pmod(F.xxhash64("rep"), F.lit(FILTER_BITS))
    table = wanted.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 6] >> (at & 63) & 1).astype(bool)))
            for part, texts in slices(batch, as_bytes(batch.column(1))):
                values, counts = distinct_per_text(*shingles(texts, SHINGLE_WORDS))
                found = [x.tobytes() for x in np.split(values, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["rep", "set"])

    kind = docs.schema["rep"].dataType.simpleString()
    return docs.where("rep IS NOT NULL").select("rep", "text", place.alias("place")).mapInArrow(run, f"rep {kind}, set binary")


def new_links(ids: list, sets: list[np.ndarray], components: list, blocks: list[int]) -> list[tuple]:
    """Links between given classes, enough to connect all that are connected.

    ``components`` are those known before. Only classes of different blocks are
    compared if there are two blocks.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, known = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    _, root = np.unique(np.array(components), return_inverse=True)
    block = np.array(blocks)
    across = block.min() != block.max()
    marked = np.zeros(known.max() + 1, np.int64)
    links = []
    for i in np.flatnonzero(block == block.min()) if across else range(len(ids) - 1):
        open_ = root != root[i]
        open_ &= (block != block[i]) if across else (np.arange(len(ids)) > i)
        if not open_.any():
            continue
        own = known[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[known], starts)
        marked[own] = 0
        alike = np.flatnonzero(open_ & (100 * shared >= THRESHOLD_PERCENT * (sizes + sizes[i] - shared)))
        joined, first = np.unique(root[alike], return_index=True)
        links += [(ids[i], ids[alike[k]]) for k in first]
        root[np.isin(root, joined)] = root[i]
    return links


def _linked(meetings: DataFrame, kind: str) -> DataFrame:
    """Links (a, b) found in each (``bucket``, ``low``, ``high``), whose rows must be together and in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, links = None, [], []

        def close() -> None:
            if len(rows) > 1:
                ids, components, blocks, sets = zip(*rows, strict=True)
                links.extend(new_links(ids, [np.frombuffer(s, np.uint64) for s in sets], components, blocks))

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], arrow) for i in (0, 1)], ["a", "b"])

        arrow = None
        for batch in batches:
            arrow = batch.schema.field("rep").type
            columns = [batch.column(c).to_pylist() for c in ("bucket", "low", "high", "rep", "component", "block", "set")]
            for bucket, low, high, *row in zip(*columns, strict=True):
                if (bucket, low, high) != now:
                    close()
                    now, rows = (bucket, low, high), []
                rows.append(row)
            if links:
                yield batch_of()
                links.clear()
        close()
        if links:
            yield batch_of()

    return meetings.mapInArrow(run, f"a {kind}, b {kind}")


def connected_components(links: DataFrame) -> DataFrame:
    """Per id in ``links`` (a, b): ``component``, the least id reachable.

    Alternates two steps until nothing changes: every id links its greater
    neighbours to the least of its neighbourhood, then its lesser ones. Only sums
    come back to the driver.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        path = fresh_path(spark, "links")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            edges.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).select("u", F.col("m").alias("v"))
        ).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of distinct five-word shingles have at
    least 75 percent of their union in common. ``component_id`` is the least id
    reachable over links; the row with that id is kept. A text of one to four
    words has its sequence as its only shingle. A text without words, or a null
    one, is linked with nothing. Repeated rows are linked like other copies and
    share their id's fate. A row without an id is kept and has no component.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    path = fresh_path(spark, "near-sketches")
    sketch(docs, id_column, text_column).withColumnRenamed(id_column, "id").write.parquet(path)
    sketches = spark.read.parquet(path)
    same_set = ["n_shingles", "set_a", "set_b"]
    path = fresh_path(spark, "near-classes")
    sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set).agg(
        F.min("id").alias("rep"), F.any_value("bands").alias("bands")).write.parquet(path)
    classes = spark.read.parquet(path)

    links, components, sets = None, None, None
    for first, last in ROUNDS:
        members = classes.select("rep", F.explode(F.slice("bands", first + 1, last - first)).alias("bucket"))
        if components is None:
            members = members.withColumn("component", F.col("rep"))
        else:
            members = members.join(components.withColumnRenamed("id", "rep"), "rep", "left").withColumn(
                "component", F.coalesce("component", "rep"))
        unconnected = members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who"),
            F.min("component").alias("least"), F.max("component").alias("most"),
        ).where("least < most").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))  # the same company once
        path = fresh_path(spark, "near-buckets")
        members.join(unconnected.select("bucket", "n"), "bucket").write.parquet(path)
        met = spark.read.parquet(path)

        sets = shingle_sets(docs.select(F.col(id_column).alias("rep"), F.col(text_column).alias("text")), met)
        n_blocks = F.ceil(F.col("n") / BLOCK_CLASSES).cast("int")
        placed = met.withColumn("block", F.pmod(F.xxhash64("rep"), n_blocks).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        meetings = placed.join(sets, "rep").select(
            "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "rep", "component", "block", "set",
        ).repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "rep")
        path = fresh_path(spark, "near-links")
        _linked(meetings, kind).write.parquet(path)
        found = spark.read.parquet(path)
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)

    labelled = classes.select(*same_set, "rep").join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component"))
    return sketches.drop("bands").join(labelled, same_set, "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
