"""Data-quality profiling jobs over the raw export and the update exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators import profile
from attrition.operators.quantiles import approx_quantiles
from attrition.sources import tables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact duplicate rows of the export."""
    return profile.duplicate_check(tables.extract(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and unreadable values per export column."""
    return profile.missing_profile(tables.extract(spark, data_dir), number_columns=["TotalCharges"])


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max per export column."""
    return profile.describe_columns(tables.extract(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every text column (but the key and charges), with rows."""
    raw = tables.extract(spark, data_dir)
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string" and f.name not in ("customerID", "TotalCharges")]
    return profile.distinct_values(raw, cols)


def churn_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each raw churn label text, most frequent first."""
    return profile.value_counts(tables.extract(spark, data_dir), "Churn")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric silver columns."""
    raw = tables.extract(spark, data_dir)
    numeric = raw.select(
        F.col("tenure"),
        F.col("MonthlyCharges").alias("monthlycharges"),
        C.parse_decimal_filled("TotalCharges").alias("totalcharges"),
        C.encode_label("Churn").alias("churn"),
    )
    return profile.correlation_matrix(numeric, ["tenure", "monthlycharges", "totalcharges", "churn"])


def charge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of capped monthly charges, automatic width."""
    values, _ = profile.capped_values(tables.extract(spark, data_dir), "MonthlyCharges")
    return profile.histogram(values, spark)


def charge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of capped monthly charges on 200 points."""
    values, _ = profile.capped_values(tables.extract(spark, data_dir), "MonthlyCharges")
    return profile.kernel_density(values, spark, 200)


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of monthly and filled total charges."""
    raw = tables.extract(spark, data_dir)
    values = raw.select(
        F.col("MonthlyCharges").alias("monthlycharges"),
        C.parse_decimal_filled("TotalCharges").alias("totalcharges"),
    )
    return profile.box_stats(values, ["monthlycharges", "totalcharges"])


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the export, in order."""
    return profile.schema_profile(tables.extract(spark, data_dir), spark)


def missing_charges_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenure value: rows, rows with unreadable total charges, and share."""
    raw = tables.extract(spark, data_dir)
    out = profile.missingness_by(raw, "tenure", C.parse_decimal("TotalCharges").isNull())
    return out.select("tenure", "rows", F.col("missing").alias("missing_charges"), (F.col("missing") / F.col("rows")).alias("share"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 raw rows ordered by every column."""
    return profile.preview(tables.extract(spark, data_dir), 20)


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of monthly charges from one sketch pass, 1% rank error."""
    raw = tables.extract(spark, data_dir)
    q = approx_quantiles(raw.select("MonthlyCharges"), ["MonthlyCharges"], DECILES, 0.01)["MonthlyCharges"]
    return spark.createDataFrame(list(zip(DECILES, q)), "p double, value double")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct customer ids per update month."""
    upd = tables.updates(spark, data_dir)
    return upd.groupBy("extract_date").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("customerID", 0.01).cast("long").alias("approx_customers"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, validity and uniqueness checks with failed and total rows."""
    return profile.quality_report(tables.extract(spark, data_dir), "customerID", ["TotalCharges"])
