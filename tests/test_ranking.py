"""Running totals and the range grid, checked against brute force."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagewise.operators.ranking import order_bucket, running_totals

values = st.one_of(
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
    st.sampled_from([0.0, -0.0, 1e-300, -1e-300, 5e-324, 0.5, 0.51, 1.0, 2.0, 499999.99]),
)


def test_order_bucket_never_decreases(spark):
    xs = sorted({0.0, 5e-324, 1e-310, 1e-5, 0.01, 0.99, 1.0, 1.0000001, 3.0, 4.0, 1e15, 1.7e308,
                 -5e-324, -1.0, -1.0000001, -2.0, -1e15, -1.7e308, 0.0625, 0.0624999})
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = [r["b"] for r in df.select(order_bucket(F.col("v")).alias("b"), "v").orderBy("v").collect()]
    assert got == sorted(got)


@settings(max_examples=15, deadline=None)
@given(st.lists(values, min_size=1, max_size=60, unique=True), st.booleans())
def test_running_totals_match_brute_force(spark, xs, descending):
    xs = list({0.0 if x == 0 else x for x in xs})
    rows = [(x, i % 3 + 1) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "v double, w bigint")
    got = {r["v"]: r["w_cum"] for r in running_totals(df, "v", ["w"], descending=descending).collect()}
    ordered = sorted(rows, key=lambda r: r[0], reverse=descending)
    acc = 0
    for v, w in ordered:
        acc += w
        assert got[v] == acc, (v, descending)


def test_running_totals_per_group(spark):
    rows = [("a", float(i), 1) for i in range(50)] + [("b", float(-i), 2) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, v double, w bigint")
    got = {(r["g"], r["v"]): r["w_cum"] for r in running_totals(df, "v", ["w"], groups=["g"]).collect()}
    assert got[("a", 49.0)] == 50 and got[("a", 0.0)] == 1
    assert got[("b", 0.0)] == 60 and got[("b", -29.0)] == 2
    assert math.isclose(sum(1 for k in got if k[0] == "b"), 30)
