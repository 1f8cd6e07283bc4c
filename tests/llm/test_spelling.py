"""Spelling variants against a search over all deletions; all words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from wagewise.llm import spelling


def near_words(words: list[str]) -> dict[str, set[str]]:
    """Words one edit apart share a deletion at the same place, or one is a deletion of the other."""
    gaps = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            gaps[w[:i] + "*" + w[i + 1 :]].add(w)
    near = defaultdict(set)
    for group in gaps.values():
        for w in group:
            near[w] |= group - {w}
    known = set(words)
    for w in words:
        for i in range(len(w)):
            if (shorter := w[:i] + w[i + 1 :]) in known:
                near[w].add(shorter)
                near[shorter].add(w)
    return near


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near, forms = near_words(list(counts)), {}
    for w in counts:
        best = min(((-counts[x], x) for x in near[w]), default=(0, None))
        forms[w] = best[1] if -best[0] >= 2 * counts[w] else None
    result = {}
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        result[w] = (form, root, counts[w], len(near[w]), counts[form] if form else None)
    return result


def test_variants_equal_those_of_a_full_search(spark):
    chance, counts = random.Random(3), Counter()
    words = ["".join(chance.choices("abé", k=chance.randint(5, 9))) for _ in range(1500)]
    words += ["x" * n for n in (5, 6, 7, 45, 46, 47, 48, 49, 50, 51)] + ["y" * 60 + "z" * 60, "y" * 60 + "a" + "z" * 59, "y" * 59 + "z" * 60]
    for i, w in enumerate(dict.fromkeys(words)):
        counts[w] = 3 + i % 11 * (1 + i % 3)
    texts = [" ".join(w for w, n in counts.items() if n > i) for i in range(max(counts.values()))]
    rows = [(t.replace("a", "A") if i % 2 else t.replace(" ", "; 7"), 1) for i, t in enumerate(texts)] + [(None, 1), ("", 1), ("rare word abcde", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word int")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected(counts)
    assert len(found) == len(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs).count() == 0
