"""The whole pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline
from wagewise.sources.tables import read_table


def test_every_stage_takes_what_the_last_one_kept(spark, sf001, scratch):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if i < 4:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] > 0
    assert docs.select("doc_id").distinct().count() == counts[4]
    assert docs.where("size(tokens) != length OR length > 1024").count() == 0
