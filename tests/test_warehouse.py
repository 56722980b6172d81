"""Published tables and the bronze CSV round trip."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from attrition.plans import cleaning
from attrition.sources import tables, warehouse


def data_files(spark, name: str) -> set[str]:
    folder = Path(urlparse(warehouse.location(spark, name)).path)
    return {str(p) for p in folder.rglob("part-*")}


def test_a_rerun_leaves_one_copy_on_disk(spark):
    assert warehouse.publish(spark.range(3), "test_rerun").count() == 3
    first = data_files(spark, "test_rerun")
    assert warehouse.publish(spark.range(5), "test_rerun").count() == 5
    assert first and not first & data_files(spark, "test_rerun")
    changed = warehouse.publish(spark.range(2).withColumn("more", F.lit("x")), "test_rerun")
    assert (changed.columns, changed.count()) == (["id", "more"], 2)


def test_a_stopped_run_is_replaced_by_the_next(spark):
    warehouse.publish(spark.range(3), "test_stopped")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish(broken, "test_stopped")
    assert warehouse.publish(spark.range(5), "test_stopped").count() == 5
    assert spark.read.parquet(warehouse.location(spark, "test_stopped")).count() == 5


def test_outliers_are_counted_while_silver_is_written(spark, sf001):
    silver = cleaning.silver_clean_exact(spark, sf001)
    report = spark.table(warehouse.qualified(spark, "customers_exact_outliers")).first()
    plain = cleaning.charge_values(tables.extract(spark, sf001)).select("totalcharges")
    outside = plain.where((F.col("totalcharges") < report.lower_fence) | (F.col("totalcharges") > report.upper_fence))
    assert report.outliers_before == outside.count() > 0
    assert silver.count() == plain.count()


def test_lake_root_does_not_depend_on_the_application(spark):
    own = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert tables.lake_root(spark) == f"{os.path.dirname(own)}/lake"
