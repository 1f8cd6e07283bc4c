"""Distributed running totals and exact rank cut-offs.

Running totals in a global order would normally need a window with no
partition key, which moves every row into one task. Here each value falls
in an order-preserving range. Within groups that is ``order_bucket``, a fixed
log-scale grid that no pass over the data is needed to draw; for a whole table
it is ``with_even_ranges``, whose ranges hold about equally many rows however
close their values lie. Per-range totals are one small aggregate (at most
groups x 67,171 rows, collected), their prefix sums give each range an offset,
and the running total inside a range is an ordinary window partitioned by
range. Every pass is distributed.

Exact "first k rows by hash" selection uses the same idea on hash prefixes:
count rows per prefix, find the prefix where the count crosses k, and refine
only inside that prefix, so no step sorts the whole table.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ranges per doubling of magnitude; a range spans a factor of 2 ** (1 / 16), about 4.4%.
RANGES_PER_OCTAVE = 16
# Ranges of a whole table; up to twice as many, as edges have their own.
EVEN_RANGES = 1024
_LOG2_SHIFT = 1075  # log2 of the smallest positive double is -1074
_MAX_RANGE = (1024 + _LOG2_SHIFT) * RANGES_PER_OCTAVE + 1


def order_bucket(c: Column) -> Column:
    """An integer range id that never decreases as the value increases.

    0 holds zero; positive values map to 1 .. 33,585 by log2 of the value,
    negative values to the mirrored negative ids. log2 is monotone in Java,
    so equal or larger values never land in a smaller range.
    """
    v = c.cast("double")
    magnitude = F.floor((F.log2(F.abs(v)) + _LOG2_SHIFT) * RANGES_PER_OCTAVE) + 1
    magnitude = F.least(F.greatest(magnitude, F.lit(1)), F.lit(_MAX_RANGE))
    return F.when(v == 0, F.lit(0)).when(v > 0, magnitude).otherwise(-magnitude).cast("int")


def with_even_ranges(df: DataFrame, column: str, ranges: int = EVEN_RANGES) -> DataFrame:
    """Add ``_bucket``, an integer range id that never decreases as ``column`` increases.

    The edges are approximate quantiles. A value that is an edge has a range of
    its own, so no other value shares a range with a very frequent one.
    """
    value = F.col(column).cast("double")
    cuts = df.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    edges = {e for c in cuts if c == c for e in (c, math.nextafter(c, math.inf))} - {-math.inf, math.inf}
    if not edges:
        return df.withColumn("_bucket", F.lit(0))
    splits = [-math.inf, *sorted(edges), math.inf]
    marked = df.withColumn("_value", value)
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_range", handleInvalid="keep")
    return bucketizer.transform(marked).withColumn("_bucket", F.col("_range").cast("int")).drop("_value", "_range")


def _sum_type(df: DataFrame, column: str) -> T.DataType:
    kind = df.schema[column].dataType
    return T.LongType() if isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) else T.DoubleType()


def range_offsets(
    keyed: DataFrame,
    sum_cols: list[str],
    groups: list[str],
    descending: bool = False,
    extra: dict[str, Column] | None = None,
) -> tuple[DataFrame, list]:
    """Per (group, range): the sums of all earlier ranges, as a small broadcastable table.

    ``keyed`` carries a ``_bucket`` column. Returns the offsets table (groups,
    _bucket, <c>_offset) and the collected per-range rows (with any ``extra``
    aggregates), ordered within each group.
    """
    spark = keyed.sparkSession
    aggs = [F.sum(c).alias(c) for c in sum_cols] + [e.alias(k) for k, e in (extra or {}).items()]
    # One row per non-empty range and group: bounded by groups x 67,171.
    rows = keyed.groupBy(*groups, "_bucket").agg(*aggs).collect()
    by_group: dict = defaultdict(list)
    for r in rows:
        by_group[tuple(r[g] for g in groups)].append(r)
    types = [_sum_type(keyed, c) for c in sum_cols]
    cast = [int if isinstance(t, T.LongType) else float for t in types]
    ordered, out = [], []
    for g, items in by_group.items():
        items.sort(key=lambda r: r["_bucket"], reverse=descending)
        acc = [0] * len(sum_cols)
        for r in items:
            out.append((*g, r["_bucket"], *[f(a) for f, a in zip(cast, acc)]))
            acc = [a + (r[c] or 0) for a, c in zip(acc, sum_cols)]
        ordered.append((g, items))
    schema = T.StructType(
        [keyed.schema[g] for g in groups]
        + [T.StructField("_bucket", T.IntegerType())]
        + [T.StructField(f"{c}_offset", t) for c, t in zip(sum_cols, types)]
    )
    return spark.createDataFrame(out, schema), ordered


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    groups: list[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``<c>_cum`` = sum of ``c`` over all rows up to and including this one.

    Rows are ordered by ``order_col`` within each group; ``df`` should hold one
    row per distinct order value (ties would be split arbitrarily). Runs small
    aggregates eagerly (the range edges of a whole table, and the per-range
    totals) and returns a lazy plan that reads ``df`` once more.
    """
    added = not groups
    if added:
        keyed = with_even_ranges(df, order_col).withColumn("_all", F.lit(0))
    else:
        keyed = df.withColumn("_bucket", order_bucket(F.col(order_col)))
    groups = list(groups or ["_all"])
    offsets, _ = range_offsets(keyed, sum_cols, groups, descending)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = keyed.join(F.broadcast(offsets), on=[*groups, "_bucket"], how="inner")
    return joined.withColumns(
        {f"{c}_cum": F.sum(c).over(within) + F.col(f"{c}_offset") for c in sum_cols}
    ).drop("_bucket", *[f"{c}_offset" for c in sum_cols], *(["_all"] if added else []))


def md5_rank_key(seed: int, key: Column) -> Column:
    """Repeatable pseudo-random order of rows: md5 of 'seed:key' as hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_cutoffs(
    df: DataFrame,
    hash_col: str,
    key_col: str,
    quotas: dict,
    group_col: str | None = None,
    refine_limit: int = 200_000,
) -> dict:
    """Per group, the (hash, key) of the quota-th smallest row by (hash, key).

    ``quotas`` maps group value (or None without groups) to k, or is a
    function from the group sizes to that mapping. Returns a dict
    of group value to (hash, key) tuples, or None where k is 0. Each pass is
    one distributed count over 4096 hex-prefix ranges of the hash, for all
    groups at once; passes narrow a group's prefix until the range that
    holds its k-th row is small enough to sort.
    """
    group = F.lit(None) if group_col is None else F.col(group_col)
    rows = df.select(group.alias("_g"), hash_col, key_col)
    if callable(quotas):
        # Quotas that depend on group sizes come from the first prefix pass,
        # whose counts sum to those sizes, so no separate count is needed.
        first = rows.groupBy("_g", F.substring(hash_col, 1, 3).alias("_p")).count().collect()
        sizes: dict = {}
        for r in first:
            sizes[r["_g"]] = sizes.get(r["_g"], 0) + r["count"]
        quotas = quotas(sizes)
    else:
        first = None
    # Per group: (prefix so far, rank still to go inside it).
    pending = {g: ("", k) for g, k in quotas.items() if k > 0}
    result: dict = {g: None for g in quotas}
    while pending:
        depth = len(next(iter(pending.values()))[0]) + 3
        cond = None
        for g, (prefix, _) in pending.items():
            c = (F.col("_g").isNull() if g is None else F.col("_g") == F.lit(g)) & F.col(hash_col).startswith(prefix)
            cond = c if cond is None else cond | c
        if first is not None and depth == 3:
            counts = [r for r in first if r["_g"] in pending]
        else:
            counts = (
                rows.filter(cond)
                .groupBy("_g", F.substring(hash_col, 1, depth).alias("_p"))
                .count()
                .collect()
            )
        # At most 4096 (prefix, count) rows per pending group come back per pass.
        by_group: dict = {}
        for r in counts:
            by_group.setdefault(r["_g"], []).append((r["_p"], r["count"]))
        next_pending = {}
        for g, (prefix, remaining) in pending.items():
            before = 0
            chosen = None
            for p, c in sorted(by_group.get(g, [])):
                if before + c >= remaining:
                    chosen = (p, c)
                    break
                before += c
            if chosen is None:
                raise ValueError("quota exceeds the rows of the group")
            p, c = chosen
            remaining -= before
            if c <= refine_limit or depth >= 32:
                match = F.col("_g").isNull() if g is None else F.col("_g") == F.lit(g)
                last = (
                    rows.filter(match & F.col(hash_col).startswith(p))
                    .select(hash_col, key_col)
                    .orderBy(hash_col, key_col)
                    .limit(remaining)
                    .orderBy(F.col(hash_col).desc(), F.col(key_col).desc())
                    .first()
                )
                result[g] = (last[hash_col], last[key_col])
            else:
                next_pending[g] = (p, remaining)
        pending = next_pending
    return result


def at_or_below(hash_col: str, key_col: str, cutoff) -> Column:
    """True for rows ordered at or before the cut-off (hash, key)."""
    if cutoff is None:
        return F.lit(False)
    h, k = cutoff
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key_col) <= F.lit(k)))


def largest_remainder(total: int, counts: dict) -> dict:
    """Split ``total`` over groups in proportion to ``counts``, exactly.

    Each share is the floor of its exact proportion, and the leftover units go
    to the largest fractional parts (ties by group value), so every share is
    within 1 of its exact proportion and the shares sum to ``total``.
    """
    n = sum(counts.values())
    if n == 0:
        return {g: 0 for g in counts}
    exact = {g: total * c / n for g, c in counts.items()}
    shares = {g: math.floor(x) for g, x in exact.items()}
    left = total - sum(shares.values())
    order = sorted(counts, key=lambda g: (-(exact[g] - shares[g]), g))
    for g in order[:left]:
        shares[g] += 1
    return shares
