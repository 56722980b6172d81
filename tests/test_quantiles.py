"""Distributed exact quantiles agree with NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from hypothesis import given, settings, strategies as st

from attrition.operators import quantiles as Q


def test_exact_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(50, 20, 30000), [1e9, -1e9], np.full(5000, 3.25)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = Q.exact_quantiles(df, ["x"], [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])["x"]
    want = np.quantile(values, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_long_order_statistic(spark):
    df = spark.range(0, 100000).selectExpr("xxhash64(id) AS h")
    values = sorted(r[0] for r in df.collect())
    _, stats = Q.order_statistics(df, {"h": [0, 12345, 99999]})
    assert [stats[("h", r)] for r in (0, 12345, 99999)] == [values[0], values[12345], values[99999]]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50).map(float), st.none()), min_size=0, max_size=40))
def test_small_inputs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = Q.exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    present = [v for v in values if v is not None]
    if not present:
        assert got == [None, None]
    else:
        assert np.allclose(got, np.quantile(present, [0.25, 0.75]))


def test_approx_within_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = Q.approx_quantiles(df, ["x"], [0.25, 0.75], 0.05)["x"]
    s = sorted(values)
    for p, v in zip([0.25, 0.75], got):
        lo = np.searchsorted(s, v, "left")
        hi = np.searchsorted(s, v, "right")
        assert lo - 0.05 * len(s) <= p * len(s) <= hi + 0.05 * len(s)


def test_infinities_do_not_stall_the_search(spark):
    values = F.when(F.col("id") == 0, float("inf")).when(F.col("id") == 1, float("-inf")).otherwise(F.col("id").cast("double"))
    got = Q.exact_quantiles(spark.range(60_002).select(values.alias("x")), ["x"], [0.25, 0.5, 0.75])["x"]
    # Sorted: -inf, 2, 3, ..., 60001, inf.
    assert got == [15001.25, 30001.5, 45001.75]
