"""Probabilities of texts sum to one at most; all texts are made up for the test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wagewise.llm import scoring


def total(spark, training: list[str], others: list[str]) -> float:
    rows = [(i, t, True) for i, t in enumerate(training)] + [(-1 - i, t, False) for i, t in enumerate(others)]
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean"), F.col("learn"))
    return sum(10 ** r["score"] for r in found.collect() if r["doc_id"] < 0)


def test_texts_of_one_line_and_of_single_letters(spark):
    assert 0.1 < total(spark, ["same line\n" * 100] * 10, ["same line\n" * n for n in range(600)]) <= 1
    assert total(spark, ["a", "b a", "a\nb"], ["", *"abcdefg", *(f"{x} {y}" for x in "ab" for y in "ab"), "a\na", "b\nb", "a\nb"]) <= 1


def by_hand(training: list[str], text: str) -> float:
    """The log10 probability of ``text``, symbol by symbol, from counts over all contexts."""
    end, seen = "\xff", defaultdict(Counter)
    for t in training:
        for i in range(1, len(t) + 2):
            for n in range(min(i, scoring.MAX_CONTEXT) + 1):
                seen[(end + t + end)[i - n : i]][(end + t + end)[i]] += 1
    total, whole = 0.0, end + text + end
    for i in range(1, len(whole)):
        excluded: set[str] = set()
        for n in range(min(i, scoring.MAX_CONTEXT), -1, -1):
            counts = {s: c for s, c in seen[whole[i - n : i]].items() if s not in excluded}
            here = sum(counts.values()) + len(counts)
            if whole[i] in counts:
                total += math.log10(counts[whole[i]] / here)
                break
            if counts:
                total += math.log10(len(counts) / here)
            excluded |= set(counts)
        else:
            total -= math.log10(scoring.SYMBOLS - len(seen[""]))
    return total


def test_every_symbol_is_predicted_from_the_bytes_before_it_across_words(spark):
    training = ["the cat sat\non the mat", "the hat of the cat", "a cat", ""]
    others = ["the cat sat on the hat", "cat the", "the\nmat", "xyz the cat", "", "sat on a mat of hats"]
    rows = [(i, t, i < len(training)) for i, t in enumerate(training + others)]
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean"), F.col("learn"))
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert scores == {i: pytest.approx(by_hand(training, t)) for i, t, _ in rows}
