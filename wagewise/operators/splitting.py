"""Exact, repeatable train/test splits keyed by record_id.

A row's place in the order is md5('<seed>:<record_id>'), so the assignment
depends only on the seed and the key, never on partitioning or row values.
The test set is the first k rows of that order, found with hash-prefix
counting passes (``ranking.hash_cutoffs``); the split itself is then a
narrow comparison against one cut-off per class, with no shuffle of the rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.operators.ranking import at_or_below, hash_cutoffs, largest_remainder, md5_rank_key
from wagewise.settings import SplitSettings

_DEFAULT = SplitSettings()


def holdout_size(n: int, fraction: float) -> int:
    """ceil(fraction x n), computed exactly on the decimal fraction."""
    return math.ceil(Fraction(str(fraction)) * n)


def train_test_split(df: DataFrame, key: str = "record_id", settings: SplitSettings = _DEFAULT) -> DataFrame:
    """Add split = 'test' for exactly ceil(fraction x n) rows, else 'train'.

    Runs one or more small aggregation passes over ``df`` (the first also
    gives its size); materialise ``df`` first when it is expensive to recompute.
    """
    hashed = df.withColumn("_h", md5_rank_key(settings.seed, F.col(key)))
    cuts = hash_cutoffs(
        hashed, "_h", key, lambda sizes: {None: holdout_size(sizes.get(None, 0), settings.test_fraction)}
    )
    cut = cuts.get(None)
    return hashed.withColumn(
        "split", F.when(at_or_below("_h", key, cut), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def stratified_split(
    df: DataFrame, label: str, key: str = "record_id", settings: SplitSettings = _DEFAULT
) -> DataFrame:
    """As ``train_test_split``, with each class's test share proportional to its size.

    Class quotas come from largest-remainder rounding of ceil(fraction x n),
    so each is within 1 of its exact share and they sum to the test size.
    """
    hashed = df.withColumn("_h", md5_rank_key(settings.seed, F.col(key)))

    def quotas(sizes: dict) -> dict:
        return largest_remainder(holdout_size(sum(sizes.values()), settings.test_fraction), sizes)

    cuts = hash_cutoffs(hashed, "_h", key, quotas, group_col=label)
    is_test = F.lit(False)
    for value, cut in cuts.items():
        is_test = is_test | ((F.col(label) == F.lit(value)) & at_or_below("_h", key, cut))
    return hashed.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def _salary_features_sql() -> str:
    from wagewise.operators.cleaning import SALARY_FEATURES_SQL

    return SALARY_FEATURES_SQL


# Reference SQL (DuckDB dialect): the first ceil(0.2 n) rows in md5('42:' || record_id) order.
TRAIN_TEST_SPLIT_SQL = f"""
WITH f AS ({_salary_features_sql()}),
r AS (
  SELECT record_id, row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS rn,
         count(*) OVER () AS n
  FROM f
)
SELECT record_id, CASE WHEN rn <= ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM r
"""
