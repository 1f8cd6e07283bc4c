"""Lines that documents share survive the removal of near copies; all texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_repeated_lines_still_stand_in_one_document(spark, scratch):
    body = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    line = "this very line stands in several documents"
    texts = {
        1: f"{body[0]}\n{line}", 2: f"{body[1]}\n{line}",
        3: f"{body[2]}\n{line}", 4: f"{body[3]}\n{line}", 5: f"{body[3]} more\n{line}",  # 4 and 5 are near copies
        6: f"{body[4]}\n{line} too", 7: f"{body[4]}", 8: f"{body[1]} x\n{line} too", 9: f"{body[5]}\n{line} too", 10: f"{body[5]}",
    }
    rows = [(i, t) for i, t in texts.items()] + [(5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for i, stage in enumerate((pipeline.drop_repeated_lines, pipeline.keep_one_of_near_duplicates)):
        stage(spark, docs, "").write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    kept = [r["text"] for r in docs.collect()]
    assert len(kept) == len({r["doc_id"] for r in docs.collect()}) == 6
    for shared in (line, f"{line} too"):
        assert sum(shared in text.split("\n") for text in kept) == 1
