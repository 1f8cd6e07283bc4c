"""Removing benchmark passages gives the same texts however many blocks the benchmark takes; all texts are made up."""

from __future__ import annotations

from wagewise.llm import contamination


def words(name: str, n: int) -> list[str]:
    return [f"{name}{i}" for i in range(n)]


def test_blocks_do_not_change_what_is_removed(spark):
    a, b, own = words("a", 60), words("b", 30), words("own", 200)
    benchmark = spark.createDataFrame([("1", " ".join(a)), ("2", " ".join(b))], "item_id string, text string")
    texts = {
        1: a + own[:10] + b,  # 90 of 100 words, in two items
        2: own[:100] + a[:20] + own[100:] + b[:15],
        3: own[:100] + a[:6] + b[:12] + a[6:12] + own[100:],  # cutting one passage joins the halves of another
        4: own,
    }
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()] + [(5, None)], "doc_id bigint, text string")
    one, two = (
        {r["doc_id"]: r["text"] and r["text"].split() for r in
         contamination.remove_passages(docs, benchmark, block_words=n).collect()} for n in (500, 60))
    assert two == one == {2: own, 3: own, 4: own, 5: None}


def test_blocks_do_not_change_what_is_found(spark):
    a, b, own = words("a", 30), words("b", 30), words("own", 50)
    benchmark = spark.createDataFrame([("1", " ".join(a)), ("2", " ".join(b)), (None, " ".join(b[:12]))], "item_id string, text string")
    rows = [(1, own + a[:12] + b), (1, own), (None, b[:15]), (None, a[:9]), (2, a[5:20] + b[:11])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(2, None)], "doc_id bigint, text string")
    one, several = (
        sorted(map(tuple, contamination.find_passages(docs, benchmark, block_words=n).collect()), key=str) for n in (500, 30))
    assert several == one == sorted(
        [(1, 92, 42, ["1", "2"]), (1, 50, 0, []), (None, 15, 15, ["2"]), (None, 9, 0, []), (2, 26, 26, ["1", "2"]), (2, 0, 0, [])], key=str)
