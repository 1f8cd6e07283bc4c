"""Balanced shards by vector bin packing.

Texts that are equal form a group and stay together. Groups are bundled by hash
into a fixed number of units, so the list to place is bounded however many
documents there are. A large group is a unit of its own; only one that exceeds a
whole shard is split into several.
Each unit, the largest first, goes to the shard whose residual capacity has the
highest dot product with the unit's bytes, tokens and rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewise.llm.texts import WHITE_SPACE_PATTERN
from wagewise.session import fresh_path

SHARDS = 8
UNITS = 4096
# A group larger than this share of a shard, in bytes, tokens or rows, is counted in pieces of about that size.
PIECE_SHARE = 1 / 16


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``sizes`` has a unit per row and a resource per column."""
    share = sizes / np.maximum(sizes.sum(0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), int)
    for unit in np.argsort(-share.max(1), kind="stable"):
        chosen[unit] = np.argmax(left @ share[unit])
        left[chosen[unit]] -= share[unit]
    return chosen


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, units: int = UNITS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every row's ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    A null text is empty. Repeated rows are placed each; rows without an id too.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = fresh_path(spark, "text-sizes")
    docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.size(F.split(text, WHITE_SPACE_PATTERN)).cast("bigint").alias("tokens"),
    ).write.parquet(measured)
    rows = spark.read.parquet(measured)

    resources = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    total = rows.agg(*resources).first()
    share = F.greatest(*(F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("size", "tokens", "n"))) * shards
    large = (  # at most 3 * shards / PIECE_SHARE groups
        rows.groupBy("group").agg(*resources).where(share > PIECE_SHARE)
        .select("group", F.ceil(share / PIECE_SHARE).cast("bigint").alias("pieces"), (share > 1).alias("split"))
    )
    # A piece is numbered by one task. The pieces of a group are one unit, unless the group exceeds a shard.
    piece = F.coalesce(F.pmod(F.xxhash64("id"), "pieces"), F.lit(0))
    unit = F.when(F.col("pieces").isNull(), F.pmod(F.col("group"), F.lit(units))).otherwise(
        units + F.pmod(F.xxhash64("group", F.when(F.col("split"), F.col("piece")).otherwise(0)), F.lit(1 << 40)))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("piece", piece).withColumn("unit", unit)

    sums: dict[int, list] = {}
    for row in rows.groupBy("unit", "piece").agg(*resources).orderBy("unit", "piece").collect():
        sums.setdefault(row["unit"], []).append(row)
    sizes = np.array([[sum(r[c] for r in pieces) for c in ("size", "tokens", "n")] for pieces in sums.values()], float)
    filled, placed = [0] * shards, []
    for pieces, shard in zip(sums.values(), place(sizes.reshape(-1, 3), shards).tolist(), strict=True):
        for row in pieces:
            placed.append((row["unit"], row["piece"], shard, filled[shard]))
            filled[shard] += row["n"]
    places = spark.createDataFrame(placed, "unit bigint, piece bigint, shard int, before bigint")
    within = F.row_number().over(Window.partitionBy("unit", "piece").orderBy("id", "text_crc32")) - 1
    return rows.join(F.broadcast(places), ["unit", "piece"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + within).alias("slot"))
