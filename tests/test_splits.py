"""Splits and samples: exact sizes, bounds, and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from attrition.operators import split


def frame(spark, n, parts):
    rows = [(f"k{i % 7}", i % 3) for i in range(n)]  # repeated rows on purpose
    return spark.createDataFrame(rows, "k string, v int").repartition(parts)


def test_exact_split_size(spark):
    for n in (11, 1000):
        out = split.split_exact(frame(spark, n, 3), 0.2, 42)
        assert out.count() == n
        assert out.where(F.col("split") == "test").count() == math.ceil(0.2 * n)


def test_exact_split_stable_under_repartition(spark):
    a = split.split_exact(frame(spark, 500, 1), 0.2, 42)
    b = split.split_exact(frame(spark, 500, 7), 0.2, 42)
    key = lambda df: sorted(tuple(r) for r in df.groupBy("k", "v", "split").count().collect())
    assert key(a) == key(b)


def test_sample_repeatable_and_bounded(spark, sf001):
    from attrition.sources import tables

    raw = tables.extract(spark, sf001)
    n = raw.count()
    a = split.sample_rows(raw, 0.1, 42)
    b = split.sample_rows(raw.repartition(5), 0.1, 42)
    ka = sorted(map(tuple, a.collect()), key=repr)
    assert ka == sorted(map(tuple, b.collect()), key=repr)
    assert abs(len(ka) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert a.exceptAll(raw).count() == 0


def test_random_split_bounds(spark, sf001):
    from attrition.plans import features

    out = features.split_random(spark, sf001)
    n = out.count()
    test = out.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_hash_split_formula(spark):
    df = spark.createDataFrame([("CU-1",), ("CU-2",)], "c string")
    import hashlib

    got = [r[0] for r in df.select(split.hash_split("c")).collect()]
    want = ["test" if int(hashlib.md5(f"42:{c}".encode()).hexdigest()[:8], 16) % 100 >= 80 else "train" for c in ("CU-1", "CU-2")]
    assert got == want
