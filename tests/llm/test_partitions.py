"""Shards and sequences when documents are spread over many tasks; all texts are made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

from wagewise.llm import packing, sharding


def test_many_tasks_need_hardly_more_sequences(spark):
    docs = spark.createDataFrame([(i, "word " * (5 + i * 7 % 60)) for i in range(400)], "doc_id bigint, text string")
    counts = []
    for n in (1, 100):
        places = defaultdict(list)
        for r in packing.pack(docs.repartition(n)).collect():
            assert r["length"] == len(r["tokens"])
            places[r["sequence_id"]].append((r["offset"], r["length"]))
        for pieces in places.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 1024
        counts.append(len(places))
    assert counts[1] <= counts[0] + 1


def test_only_groups_larger_than_a_shard_are_split(spark):
    rows = [("copy a", i) for i in range(100)] + [("copy b", i) for i in range(500)] + [(f"text {i}", i) for i in range(1400)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    placed = sharding.assign_shards(docs).collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in placed:
        shards[rows[r["doc_id"]][0]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(shards["copy a"]) == 1 and len(shards["copy b"]) > 1  # 5 and 25 percent; a shard has 12.5
    assert all(len(x) == 1 for text, x in shards.items() if text != "copy b")
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    sizes = Counter()
    for r in placed:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())
