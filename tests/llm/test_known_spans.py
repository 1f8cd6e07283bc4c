import random

from wagewise.llm.personal_data import _with_seeds


def test_tokens_meet_the_known_span_they_overlap(spark):
    rng = random.Random(5)
    tokens, known, expected = [], [], {}
    for text in range(60):
        text_id, at, of_text = text or None, 0, []
        for _ in range(rng.randrange(12)):
            at += rng.randrange(1, 4)
            of_text.append((at, at := at + rng.randrange(1, 6)))
        spans = sorted((start := rng.randrange(40), start + rng.randrange(1, 12)) for _ in range(rng.randrange(5)))
        merged = []
        for start, end in spans:
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        tokens += [(text_id, 1, *t) for t in of_text]
        known += [(text_id, 1, *k) for k in spans]
        expected |= {(text_id, s): next((a for a, b in merged if a < e and b > s), None) for s, e in of_text}
    columns = "id long, version long, start long, end long"
    found = _with_seeds(spark.createDataFrame(tokens, columns), spark.createDataFrame(known, columns))
    assert {(r["id"], r["start"]): r["seed"] for r in found.collect()} == expected
    assert found.count() == len(tokens)
