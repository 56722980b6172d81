"""Joins on a customer that holds a large share of the rows, and scans of landed CSV."""

from __future__ import annotations

from pyspark.sql import functions as F

from attrition.operators.joins import common_keys, join_lookup
from attrition.plans import cleaning, dashboard
from attrition.sources import tables
from tests.compare import assert_same, spark_rows


def test_rows_of_a_common_key_stay_spread(spark):
    key = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 100 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 6000, 1, 8).select(key.alias("k"), "id")
    lookup = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    lookup = lookup.unionByName(spark.createDataFrame([("big", -1)], "k string, v long"))
    common = common_keys(rows, "k")
    assert common == ["big"]
    joined = join_lookup(rows, lookup, "k", common)
    assert_same(spark_rows(joined), spark_rows(rows.join(lookup, "k")))
    tasks = joined.where("k = 'big'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(t["count"] for t in tasks) <= 251
    assert join_lookup(rows.limit(0), lookup, "k", common_keys(rows.limit(0), "k")).count() == 0


def test_enriched_predictions_keep_every_known_line(spark, sf0001):
    known = tables.extract(spark, sf0001).select(F.col("customerID").alias("customerid")).distinct()
    lines = tables.predictions(spark, sf0001).distinct().join(known, "customerid", "left_semi")
    columns = ["run_id", "customerid", "churn", "probability", "churn_prediction"]
    assert_same(spark_rows(dashboard.enriched_predictions(spark, sf0001).select(columns)), spark_rows(lines.select(columns)))


def test_csv_scans_keep_text_and_find_types(spark, sf0001):
    raw = tables.extract(spark, sf0001)
    text = cleaning.scan_csv_strings(spark, sf0001)
    assert {kind for _, kind in text.dtypes} == {"string"}
    columns = ["customerID", "Contract", "TotalCharges", "Churn"]
    assert_same(spark_rows(text.select(columns)), spark_rows(raw.select(columns)))
    typed = cleaning.scan_csv_inferred(spark, sf0001)
    kinds = dict(typed.dtypes)
    assert typed.columns == raw.columns
    assert (kinds["SeniorCitizen"], kinds["tenure"], kinds["MonthlyCharges"]) == ("int", "int", "double")
    assert_same(spark_rows(typed.select("tenure", "MonthlyCharges")), spark_rows(raw.select("tenure", "MonthlyCharges")))
