"""Rows without an id; the addresses are made up for the test."""

from __future__ import annotations

from wagewise.llm import personal_data


def test_an_address_is_reported_once(spark):
    text = "write to jane@example.com or joe@example.org or ann@example.net today"
    docs = spark.createDataFrame([(None, text), (1, text)], "doc_id bigint, text string")
    found = {r["spans"] for r in personal_data.find_personal_data(docs, min_instances=1).collect()}
    assert found == {"email:9:25,email:29:44,email:48:63"}
