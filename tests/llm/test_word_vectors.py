import numpy as np

from wagewise.llm import quality
from wagewise.llm.texts import word_hashes

# Made-up sentences: "cat" and "dog" stand among the same words, "bond" among others.
SENTENCES = [
    "the old cat sleeps near our warm stove", "the old dog sleeps near our warm stove", "a small cat ate fresh fish",
    "a small dog ate fresh fish", "each issued bond pays yearly interest", "that listed bond lost market value", "", None, "cat",
]


def _docs(spark, n=len(SENTENCES)):
    return spark.createDataFrame([(i, t) for i, t in enumerate(SENTENCES[:n])], "doc_id long, text string")


def _index_vector(word):
    value, vector = int(word_hashes([word.encode()])[0][0]), np.zeros(quality.CONTEXT_DIMENSIONS)
    for i in range(quality.CONTEXT_TERMS):
        bits = value >> (7 * i)
        vector[bits % 64] += -1 if bits & 64 else 1
    return vector


def _slot(word):
    return int(word_hashes([word.encode()])[0][0]) >> 49


def test_context_vectors_are_sums_over_neighbours(spark):
    expected = np.zeros((quality.WORD_SLOTS, quality.CONTEXT_DIMENSIONS))
    for text in SENTENCES:
        words = (text or "").split()
        for i, word in enumerate(words):
            for j, other in enumerate(words):
                if 0 < abs(i - j) <= quality.NEIGHBOURS:
                    expected[_slot(word)] += _index_vector(other)
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    found = quality.context_vectors(_docs(spark).repartition(4))
    assert np.abs(found - expected).max() <= 1 / 1024
    cat, dog, bond = (found[_slot(w)] for w in ("cat", "dog", "bond"))
    assert cat @ dog > 0.9 > 0.5 > cat @ bond


def test_no_texts_give_empty_vectors(spark):
    assert not quality.context_vectors(_docs(spark, 0)).any()


def test_storage_order_and_batches_do_not_change_the_model(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 30), i -> concat('w', (id * i) % 37, if(id % 2 = 0, 'x', ''))))  AS text")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    one = quality.train_quality_model(docs.coalesce(1), labels)
    other = quality.train_quality_model(docs.orderBy("text").repartition(7), labels.orderBy("doc_id", ascending=False))
    texts = [r["text"].encode() for r in docs.collect()]
    assert (one.score(texts) == other.score(texts)).all()
    whole = quality.text_vectors(texts, one.contexts)
    assert (whole == np.vstack([quality.text_vectors([t], one.contexts) for t in texts])).all()
