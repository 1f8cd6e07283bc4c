"""Copies found by joining fingerprint bands, on texts made up for the test."""

from __future__ import annotations

import random

from wagewise.llm import fingerprints


def shingle_set(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_bands_lead_to_verified_copies(spark):
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = []
    for group in range(20):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        rows.append((10 * group, " ".join(words)))
        rows.append((10 * group + 1, " ".join(words).upper()))  # equal but for case
        near = words[:190] + ["changed"] * 10
        rows.append((10 * group + 2, "\n".join(near)))
        far = words[:60] + [f"x{rng.randrange(5000)}" for _ in range(140)]
        rows.append((10 * group + 3, " ".join(far)))
    rows += [(900, None), (901, ""), (902, " \n"), (None, rows[0][1]), (903, "two words"), (904, "Two  words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r["doc_id"], r["copy_of"]): r["jaccard"] for r in fingerprints.find_copies(docs).collect()}
    texts = dict(rows)
    expected = {(10 * g + k, 10 * g) for g in range(20) for k in (1, 2)} | {(904, 903)}
    # A near copy also meets a lesser one where the least id of the group differs from it in a band.
    assert expected <= set(got)
    for (a, b), jaccard in got.items():
        one, other = shingle_set(texts[a]), shingle_set(texts[b])
        assert abs(jaccard - len(one & other) / len(one | other)) < 1e-12 and jaccard >= 0.75


def test_copies_among_pages_of_one_template_are_found(spark):
    rng = random.Random(6)
    template = [f"t{i}" for i in range(150)]
    pages = [template + [f"p{rng.randrange(10**6)}" for _ in range(50)] for _ in range(62)]
    pages[61] = pages[60][:190] + ["changed"] * 10
    pages += [pages[61], pages[60][:195] + ["other"] * 5]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id bigint, text string")
    for block_rows in (1000, 7):
        got = sorted((r["doc_id"], r["copy_of"]) for r in fingerprints.find_copies(docs, block_rows=block_rows).collect())
        assert got == [(61, 60), (62, 61), (63, 60), (63, 61)]


def test_no_rows_no_copies(spark):
    assert fingerprints.find_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
