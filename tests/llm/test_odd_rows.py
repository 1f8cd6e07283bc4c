"""Every operator over odd rows, made up for the test, and over an empty table."""

from __future__ import annotations

import pytest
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
)

WORDS = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, WORDS, "x"), (1, WORDS, "x"), (2, None, None), (3, "", "y"), (None, WORDS, "z"), (None, None, None),
    (4, " \n\t ", "x"), (5, "ü" * 50_000, "x"), (6, f"{WORDS}\n{WORDS}", "x"), (7, "a b", "x"), (8, "A  B", "x"),
]
# The further columns bear names that operators use themselves.
SCHEMA = "doc_id bigint, text string, score string, id int, shard int, start int, kept string, block int"


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = [(*r, 1, 2, 3, "k", 4) for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "fingerprints": lambda d: fingerprints.edited_likeness(d),
    "scores": lambda d: scoring.score_texts(d, F.col("doc_id") % 2 == 1),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "passages": lambda d: contamination.find_passages(
        d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "quality": lambda d: quality.score_quality(d, quality.train_quality_model(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "secrets": lambda d: secrets.find_secrets(d),
    "personal data": lambda d: personal_data.find_personal_data(d),
    "shards": lambda d: sharding.assign_shards(d),
    "packing": lambda d: packing.pack(d).where("piece = 0"),
    "lines": lambda d: line_dedup.drop_repeated_lines(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_a_result_for_every_row(docs, name):
    found = sorted((r["doc_id"] or 0) for r in OPERATORS[name](docs).collect())
    assert found == sorted((r["doc_id"] or 0) for r in docs.collect())
