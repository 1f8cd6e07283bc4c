"""Random tokens of every alphabet are found, ordinary text isn't; all input is made up for the test."""

from __future__ import annotations

import random
import string

import pytest

from wagewise.llm import secrets

PROSE = "The quarterly report lists 12 offices and 2040 people; see section 3 of the handbook for the details of each. " * 20
ALPHABETS = {
    "small letters": string.ascii_lowercase, "capitals": string.ascii_uppercase, "digits": string.digits,
    "base32": string.ascii_uppercase + "234567", "base62": string.ascii_letters + string.digits,
}


@pytest.mark.parametrize("kind", ALPHABETS)
def test_random_tokens_of_one_kind_are_found(spark, kind):
    rng = random.Random(3)
    tokens = ["".join(rng.choices(ALPHABETS[kind], k=rng.randint(24, 52))) for _ in range(100)]  # made up, no real keys
    docs = spark.createDataFrame([(i, f"{PROSE}{t} end") for i, t in enumerate(tokens)], "doc_id bigint, text string")
    spans = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).collect()}
    start = len(PROSE)
    # Long runs of digits also have the known form of hexadecimal keys.
    assert sum(spans[i].split(":", 1)[-1] == f"{start}:{start + len(t)}" for i, t in enumerate(tokens)) >= 90


def test_ordinary_long_tokens_are_not_found(spark):
    long = ["thedetailsofeachofthepeople", "section_of_the_handbook_for_people", "0" * 30, "report/offices/people/details"]
    docs = spark.createDataFrame([(i, PROSE + t) for i, t in enumerate(long)], "doc_id bigint, text string")
    assert {r["spans"] for r in secrets.find_secrets(docs).collect()} == {""}
