"""Row rules on small hand-made inputs, odd values included."""

from __future__ import annotations

import math
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators import clean, outliers
from attrition.sources import tables
from tests.compare import assert_same


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2.0)], "` Total Charges ` int, MonthlyCharges double")
    assert clean.normalize_column_names(df).columns == ["total_charges", "monthlycharges"]


def test_normalize_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, A_B int")
    with pytest.raises(ValueError):
        clean.normalize_column_names(df)


def test_parse_decimal(spark):
    texts = [" ", "", "abc", None, "29.85", " 1e3 ", "1,204.50", "12O4.5", "NaN", "Infinity", "-.5", "+7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_decimal("t")).collect()]
    assert got == [None, None, None, None, 29.85, 1000.0, None, None, None, None, -0.5, 7.0]
    filled = [r[0] for r in df.select(C.parse_decimal_filled("t")).collect()]
    assert filled[:5] == [0.0, 0.0, 0.0, 0.0, 29.85]


def test_label_and_flag(spark):
    df = spark.createDataFrame([("Yes", 1), ("No", 0), ("yes", 2), (None, None), ("Yes ", 1)], "c string, s int")
    rows = df.select(C.encode_label("c"), C.decode_flag("s")).collect()
    assert [tuple(r) for r in rows] == [(1, "Yes"), (0, "No"), (0, "No"), (0, "No"), (0, "Yes")]


def test_clean_strings_idempotent(spark):
    df = spark.createDataFrame([(" a ", 1.0), ("", float("nan")), (None, None), ("b  c", 2.0)], "s string, x double")
    once = clean.clean_string_values(df)
    twice = clean.clean_string_values(once)
    assert_same([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])
    got = [r[0] for r in once.collect()]
    assert got == ["a", None, None, "b  c"]
    assert math.isnan(once.collect()[1][1])


def test_fences_and_capping(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,), (float("nan"),)], "x double")
    fence = outliers.fit_fences(df, ["x"], "exact")["x"]
    assert (fence.lower, fence.upper) == (-1.0, 7.0)
    counts = outliers.outlier_counts(df, {"x": fence}).collect()[0]
    assert (counts["outliers_before"], counts["outliers_after"]) == (1, 0)
    capped = [r[0] for r in df.select(outliers.clamp("x", fence.lower, fence.upper)).collect()]
    assert capped[:5] == [1.0, 2.0, 3.0, 4.0, 7.0]
    assert capped[5] is None and math.isnan(capped[6])


def test_fences_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    fence = outliers.fit_fences(df, ["x"], "exact")["x"]
    assert fence.lower is None and fence.upper is None
    assert [r[0] for r in df.select(outliers.clamp("x", fence.lower, fence.upper)).collect()][0] is None


def test_silver_rows_keep_columns(spark):
    raw = spark.createDataFrame([("CU-1", 1, " ", "Yes"), ("CU-2", 0, "12.5", "No ")], "customerID string, SeniorCitizen int, TotalCharges string, Churn string")
    out = clean.silver_rows(raw).collect()
    assert [tuple(r) for r in out] == [("CU-1", "Yes", 0.0, 1), ("CU-2", "No", 12.5, 0)]


def test_standardizing_leaves_one_spelling_and_is_stable(spark, sf0001):
    raw = tables.extract(spark, sf0001)
    once = clean.standardize(raw)
    assert once.columns == raw.columns
    assert sorted(map(str, once.collect())) == sorted(map(str, clean.standardize(once).collect()))
    for column in ("gender", "Churn", "Contract", "InternetService"):
        values = {r[0] for r in once.select(column).distinct().collect()} - {None}
        assert values <= set(clean.SPELLINGS), (column, values)
    # made-up rows: the same customer typed in four ways, and one that really differs
    first = raw.where("Churn = 'Yes'").limit(1)
    typed = [
        first,
        first.withColumn("customerID", F.concat(F.lit("  "), F.lower("customerID"))),
        first.withColumn("Churn", F.lit(" y ")),
        first.withColumn("Churn", F.lit("YES")),
        first.withColumn("Churn", F.lit("perhaps")),
    ]
    rows = clean.standardize(reduce(DataFrame.unionByName, typed)).select("Churn").collect()
    assert sorted(r[0] for r in rows) == ["Yes", "perhaps"]
