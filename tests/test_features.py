"""Feature jobs and stages on small rows with gaps, unseen values and single-valued columns."""

from __future__ import annotations

import math
from statistics import fmean, pstdev, stdev

import pytest
from pyspark.sql import functions as F

from attrition.operators import features as Fe
from attrition.operators import split
from attrition.plans import features
from attrition.plans.features import PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC

NAN = float("nan")


@pytest.fixture(scope="module")
def silver_rows(spark, sf0001):
    return features.silver(spark, sf0001).withColumn("split", split.hash_split("customerid")).collect()


def blocks(rows, fit_on) -> list[list[float]]:
    """One-hot blocks of the production columns, worked out in plain Python."""
    vocabularies = [(c, sorted({r[c] for r in fit_on} - {None}, key=str.encode)) for c in PRODUCTION_CATEGORICAL]
    return [[float(r[c] == v) for c, values in vocabularies for v in values] for r in rows]


def known(values) -> list[float]:
    return [float(v) for v in values if v is not None and not math.isnan(v)]


def same(got, expected) -> bool:
    def key(row):
        return tuple(x if not isinstance(x, list) else tuple("gap" if v is None else "nan" if v != v else round(v, 6) + 0.0 for v in x) for x in row)

    return sorted(map(key, got), key=str) == sorted(map(key, expected), key=str)


def test_assembled_features(spark, sf0001, silver_rows):
    expected = [
        (r.customerid, b + [None if r[c] is None else float(r[c]) for c in PRODUCTION_NUMERIC])
        for r, b in zip(silver_rows, blocks(silver_rows, silver_rows), strict=True)
    ]
    assert same(features.assemble_features(spark, sf0001).collect(), expected)


def test_unit_variance(spark, sf0001, silver_rows):
    assembled = [b + [r[c] for c in PRODUCTION_NUMERIC] for r, b in zip(silver_rows, blocks(silver_rows, silver_rows), strict=True)]
    spread = [stdev(known(slot)) for slot in zip(*assembled, strict=True)]
    scaled = [[None if v is None else v / s if s else 0.0 for v, s in zip(row, spread, strict=True)] for row in assembled]
    expected = [(r.customerid, x) for r, x in zip(silver_rows, scaled, strict=True)]
    assert same(features.scale_unit_variance(spark, sf0001).collect(), expected)


def test_preprocessing_is_fitted_on_training_rows(spark, sf0001, silver_rows):
    train = [r for r in silver_rows if r.split == "train"]
    fitted = [(fmean(known(r[c] for r in train)), pstdev(known(r[c] for r in train))) for c in PRODUCTION_NUMERIC]
    expected = []
    for r, b in zip(silver_rows, blocks(silver_rows, train), strict=True):
        numbers = [None if r[c] is None else (r[c] - m) / s for c, (m, s) in zip(PRODUCTION_NUMERIC, fitted, strict=True)]
        expected.append((r.customerid, r.split, r.churn, b + numbers))
    assert same(features.preprocess_features(spark, sf0001).collect(), expected)


def test_one_hot_jobs(spark, sf0001):
    indexed = features.one_hot_indexed(spark, sf0001)
    order = {r["value"]: r["index"] for r in features.string_index(spark, sf0001).where("column_name = 'contract' and value is not null").collect()}
    for r in indexed.distinct().collect():
        assert r.contract_vec == [float(order.get(r.contract) == i) for i in range(len(order))]
    rows = features.one_hot_sorted(spark, sf0001).collect()
    values = sorted({r.paymentmethod for r in rows if r.split == "train"} - {None}, key=str.encode)
    assert all(r.payment_vec == [float(r.paymentmethod == v) for v in values] for r in rows)


def test_scaler_fills_gaps_with_the_mean(spark):
    rows = spark.createDataFrame([(1, 5.0, None), (2, NAN, None), (None, 5.0, None)], "a int, b double, c double")
    for centre, expected in ((True, [(-1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0)]), (False, [(1.0, 5.0, 0.0), (1.5, 5.0, 0.0), (2.0, 5.0, 0.0)])):
        scaler = Fe.NumberScaler(inputCols=["a", "b", "c"], outputCols=["x", "y", "z"], centre=centre, fill=True)
        assert sorted(map(tuple, scaler.fit(rows).transform(rows).select("x", "y", "z").collect())) == expected


def test_feature_presets(spark, sf0001):
    rows = features.feature_selection(spark, sf0001).collect()
    production = [r.column_name for r in sorted(rows, key=lambda r: r.position) if r.preset == "production"]
    assert sorted(production) == sorted(PRODUCTION_CATEGORICAL + PRODUCTION_NUMERIC)
    assert {r.role for r in rows if r.column_name == "monthlycharges"} == {"numeric"}
    assert not {r.column_name for r in rows} & {"customerid", "churn"}


def test_exact_split_releases_what_it_kept(spark):
    rows = spark.range(101).select(F.lit("same").alias("a"), (F.col("id") % 3).alias("b"))
    assert split.split_exact(rows, 0.2).where("split = 'test'").count() == 21
    assert not spark.sparkContext._jsc.getPersistentRDDs()
