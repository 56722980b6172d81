"""Feature jobs: presets, splits, category indexes, one-hot blocks, scaling."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import clean, features as Fe, split, smote as S
from attrition.sources import tables, warehouse

# Production categorical columns in slot order, then the numeric columns.
PRODUCTION_CATEGORICAL = ["contract", "internetservice", "onlinesecurity", "paperlessbilling", "paymentmethod", "seniorcitizen", "techsupport"]
PRODUCTION_NUMERIC = ["tenure", "monthlycharges"]
PRESETS = ["production", "spark_notebook", "all"]


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows (row rules only, no capping)."""
    return clean.silver_rows(tables.extract(spark, data_dir))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen categorical and numeric columns of the silver schema per preset."""
    schema = silver(spark, data_dir).schema
    return spark.createDataFrame(Fe.feature_selection_rows(schema, PRESETS), "preset string, column_name string, role string, position int")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row to train or test, about 80/20, repeatably."""
    out = split.split_random(silver(spark, data_dir), 0.2, seed=42)
    return out.select("customerid", "split")


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) random test rows, the rest train."""
    out = split.split_exact(silver(spark, data_dir), 0.2, seed=42)
    return out.select("customerid", "split")


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of contract, internet service and payment method values."""
    raw = tables.extract(spark, data_dir)
    return Fe.value_index(raw, {"contract": "Contract", "internetservice": "InternetService", "paymentmethod": "PaymentMethod"})


def one_hot_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract one-hot by frequency index; NULL and unseen give zeros."""
    rows = tables.extract(spark, data_dir).select(F.col("customerID").alias("customerid"), F.col("Contract").alias("contract"))
    fitted = Pipeline(stages=Fe.one_hot_stages(["contract"], "frequencyDesc")).fit(rows)
    return fitted.transform(rows).select("customerid", "contract", vector_to_array("contract_hot").alias("contract_vec"))


def one_hot_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method one-hot in sorted order, fitted on training rows only."""
    raw = tables.extract(spark, data_dir).withColumn("split", split.hash_split("customerID"))
    rows = raw.select(F.col("customerID").alias("customerid"), "split", F.col("PaymentMethod").alias("paymentmethod"))
    fitted = Pipeline(stages=Fe.one_hot_stages(["paymentmethod"])).fit(rows.where(F.col("split") == "train"))
    encoded = fitted.transform(rows)
    return encoded.select("customerid", "split", "paymentmethod", vector_to_array("paymentmethod_hot").alias("payment_vec"))


def production_slots(fit_on: DataFrame, rows: DataFrame, centre: bool) -> tuple[DataFrame, PipelineModel]:
    """``rows`` with the production features as an array ``features``, encoders fitted on ``fit_on``."""
    fitted = Fe.encoder(PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC, centre=centre).fit(fit_on)
    return fitted.transform(rows).withColumn("features", Fe.slots(PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC)), fitted


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production features in one array: one-hot blocks, then tenure and charges.

    The slot names are published next to the features.
    """
    rows = silver(spark, data_dir)
    assembled, fitted = production_slots(rows, rows, centre=False)
    names = [(i, name) for i, (name, _) in enumerate(Fe.slot_sources(fitted))]
    warehouse.publish(spark.createDataFrame(names, "slot int, slot_name string"), "assembled_slot_names")
    return assembled.select("customerid", "features")


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled slots divided by their sample standard deviation, no centring.

    Spark ML's scaler takes the one-hot blocks, which have no gaps. The numbers
    skip theirs.
    """
    rows = silver(spark, data_dir)
    assembled, _ = production_slots(rows, rows, centre=False)
    blocks = [f"{c}_hot" for c in PRODUCTION_CATEGORICAL]
    scaler = Pipeline(stages=[VectorAssembler(inputCols=blocks, outputCol="blocks"), StandardScaler(inputCol="blocks", outputCol="scaled")])
    numbers = [F.col(f"{c}_number") for c in PRODUCTION_NUMERIC]
    spread = assembled.agg(*[F.stddev_samp(F.nanvl(x, F.lit(None))) for x in numbers]).first()
    scaled = [x / s if s else x * 0.0 for x, s in zip(numbers, spread, strict=True)]
    out = scaler.fit(assembled).transform(assembled)
    return out.select("customerid", F.concat(vector_to_array("scaled"), F.array(*scaled)).alias("features"))


def zscore_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure and monthly charges standardized with population sd."""
    raw = tables.extract(spark, data_dir)
    z = Fe.zscore(raw, {"tenure_z": "tenure", "monthly_z": "MonthlyCharges"})
    return raw.select(F.col("customerID").alias("customerid"), z["tenure_z"].alias("tenure_z"), z["monthly_z"].alias("monthly_z"))


def preprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with hash split and production features fitted on train."""
    rows = silver(spark, data_dir).withColumn("split", split.hash_split("customerid"))
    out, _ = production_slots(rows.where(F.col("split") == "train"), rows, centre=True)
    return out.select("customerid", "split", "churn", "features")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production preprocessing fitted on training rows, applied to all rows."""
    return preprocessed(spark, data_dir)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows balanced with synthetic minority rows (5 neighbours)."""
    train = preprocessed(spark, data_dir).where(F.col("split") == "train").drop("split")
    return S.smote(train, "churn", "features", k=5, seed=42)
