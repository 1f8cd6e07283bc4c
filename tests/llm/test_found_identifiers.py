"""Identifiers that their surroundings give away; all texts and numbers are made up for the test."""

from __future__ import annotations

from wagewise.llm import personal_data


def found(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    return [[t[int(a):int(b)] for k, a, b in (s.split(":") for s in spans[i].split(",") if s) if k == "found"]
            for i, t in enumerate(texts)]


def test_identifiers_with_spaces_are_found_whole(spark):
    known = [f"please call +1 555 000 1{i:03} today" for i in range(20)]
    assert found(spark, [*known, "please call 555 123 4567 today", "please call me@example.org 77 88 today"])[20:] == [
        ["555 123 4567"], ["77 88"]]


def test_patterns_are_followed_to_the_last(spark):
    # Each word introduces many identifiers that the word before it introduces too, and few others.
    texts = [f"first user{i}@example.org now" for i in range(800)]
    for a, b, n in (("first", "second", 190), ("second", "third", 45), ("third", "fourth", 11)):
        texts += [f"{word} {a}-id{i}x9 now" for i in range(n) for word in (a, b)]
    assert found(spark, [*texts, "fourth id-99 now"])[-1] == ["id-99"]
