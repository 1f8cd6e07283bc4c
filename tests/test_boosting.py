"""Boosted trees with penalties against direct sums over their rows, and the jobs that use them."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagewise.operators import boosting, encoding
from wagewise.settings import BoostingParams, FeatureSpec

SPEC = FeatureSpec(label="y", numeric=("a", "b"), categorical=("c",), collapsed=())
SMALL = BoostingParams(trees=12, max_depth=3, step_size=0.3, row_sample=1.0, column_sample=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    a, b, c = rng.integers(0, 40, 900), rng.normal(size=900), rng.choice(["x", "y.z", "o'k"], 900)
    y = 3.0 * a + 50 * (b > 0.3) + 80 * (c == "x") + rng.normal(size=900)
    return spark.createDataFrame(
        [(i, int(p), float(q), str(r), float(s)) for i, (p, q, r, s) in enumerate(zip(a, b, c, y))],
        "record_id bigint, a int, b double, c string, y double").repartition(5).cache()


def fitted(rows, params):
    enc = boosting.fit_encoding(rows, SPEC)
    return boosting.boost(boosting.encoded(rows, enc, "y"), enc, params=params)


def test_leaves_hold_the_sums_of_their_rows(spark, rows, scratch):
    params = replace(SMALL, gamma=0.1, l1=2.0, l2=5.0)
    trees, r2 = fitted(rows, params)
    by_tree = {}
    for tree, leaf, n, residual_sum, value in boosting.leaves(trees):
        by_tree.setdefault(tree, []).append((n, residual_sum, value))
        assert n >= 3
        assert value == pytest.approx(0.3 * np.sign(residual_sum) * max(abs(residual_sum) - 2, 0) / (n + 5))
    assert len(by_tree) == 12 and all(sum(n for n, _, _ in leaves) == 900 for leaves in by_tree.values())
    # The residuals of each tree are what the trees before it left over.
    left = 0.0
    for leaves in by_tree.values():
        assert sum(r for _, r, _ in leaves) == pytest.approx(left, abs=1e-6)
        left -= sum(n * value for n, _, value in leaves)
    boosting.save_trees(spark, trees, f"{scratch}/model")
    scored = boosting.predicted(rows, trees, keep=("record_id", "y")).toPandas()
    again = boosting.predicted(rows, boosting.load_trees(spark, f"{scratch}/model")).toPandas()
    assert (scored.set_index("record_id")["predicted"] == again.set_index("record_id")["predicted"]).all()
    assert r2[0, 0] == pytest.approx(1 - ((scored.y - scored.predicted) ** 2).sum() / ((scored.y - scored.y.mean()) ** 2).sum())
    assert r2[0, 0] > 0.9
    assert sum(share for _, _, share in boosting.importances(trees)) == pytest.approx(1)


def test_penalties_shrink_and_join_leaves(rows):
    def size(**penalties):
        found = boosting.leaves(fitted(rows, replace(SMALL, trees=1, **penalties))[0])
        return len(found), sum(n * abs(value) for _, _, n, _, value in found)

    plain = size()
    assert size(l2=100.0)[1] < size(l2=10.0)[1] < plain[1]
    assert size(l1=500.0)[1] < plain[1]
    assert size(gamma=1e9) == (1, pytest.approx(0, abs=1e-6))
    assert 1 < size(gamma=80_000.0)[0] < plain[0]


def test_models_grown_together_equal_those_grown_alone(rows):
    enc = boosting.fit_encoding(rows, SPEC)
    both = rows.withColumn("model", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("fit", F.col("record_id") % 3 != F.col("model"))
    _, together = boosting.boost(boosting.encoded(both, enc, "y"), enc, 2, SMALL)
    for model in (0, 1):
        one = rows.withColumn("fit", F.col("record_id") % 3 != model)
        assert boosting.boost(boosting.encoded(one, enc, "y"), enc, 1, SMALL)[1][0] == pytest.approx(together[model])


def test_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "record_id bigint, a int, b double, c string, y double")
    trees, r2 = fitted(empty, SMALL)
    assert boosting.leaves(trees) == [] and np.isnan(r2).all()


def test_a_pass_goes_over_distinct_inputs(rows):
    enc = boosting.fit_encoding(rows, SPEC)
    placed = boosting.placed(rows.unionByName(rows.withColumn("record_id", F.col("record_id") + 900)), enc)
    blocks = boosting.encoded(placed, enc, "y").rdd.mapPartitions(boosting.opened).collect()
    assert sum(len(b["label"]) for b in blocks) == 1800
    inputs = np.hstack([b["codes"] for b in blocks])
    assert inputs.shape[1] == len(np.unique(inputs, axis=1).T) <= 900
    assert sum(b["label"].sum() for b in blocks) == pytest.approx(2 * rows.agg(F.sum("y")).first()[0])


def test_a_pass_gives_two_levels(spark, rows, monkeypatch):
    def grown(group):
        spark.sparkContext.setJobGroup(group, group)
        trees, r2 = fitted(rows, replace(SMALL, max_depth=4, row_sample=0.8, column_sample=0.8))
        spark.sparkContext.setJobGroup(None, None)
        return trees, r2, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    trees, r2, jobs = grown("two levels a pass")
    monkeypatch.setattr(boosting, "PAIR_SUMS", 0)
    single, single_r2, single_jobs = grown("one level a pass")
    assert single_jobs - jobs >= SMALL.trees
    assert r2 == pytest.approx(single_r2, nan_ok=True)
    # Splits into the same two sides may have them swapped, so leaves are compared by their rows.
    leaves, expected = (sorted((tree, n, total) for tree, _, n, total, _ in boosting.leaves(t)) for t in (trees, single))
    assert np.array(leaves) == pytest.approx(np.array(expected), abs=1e-6)


def test_rows_reach_the_leaves_that_their_codes_lead_to():
    rng, sizes = np.random.default_rng(3), [9, 9, 5, 5]
    encoding = boosting.Encoding({"a": [*range(8)], "b": [*range(8)]}, {"c": list("wxyz"), "d": list("wxyz")})
    codes = np.array([rng.integers(0, n, 200) for n in sizes], np.uint16)
    model = rng.integers(0, 2, 200)
    trees = boosting.Trees(encoding, np.array([1.0, 2.0]))
    for depth in range(4):  # the first tree is a single leaf
        feature = np.full((2, 15), -1)
        feature[:, : 2**depth - 1] = rng.integers(-1, 4, (2, 2**depth - 1))
        trees.feature.append(feature)
        trees.code.append(np.where(feature < 2, rng.integers(0, 9, (2, 15)), rng.integers(0, 5, (2, 15))))
        trees.value.append(rng.random((2, 15)))

    def expected(row: int) -> float:
        m, total = model[row], trees.start[model[row]]
        for feature, code, value in zip(trees.feature, trees.code, trees.value, strict=True):
            at = 0
            while (f := feature[m, at]) >= 0:
                left = codes[f, row] <= code[m, at] if f < 2 else codes[f, row] == code[m, at]
                at = 2 * at + (1 if left else 2)
            total += value[m, at]
        return total

    assert trees.predict(codes, model).tolist() == [expected(row) for row in range(200)]
