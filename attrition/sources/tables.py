"""Readers for the input tables and the place where jobs keep their outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 columns of the CRM customer export, in export order.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.IntegerType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("PhoneService", T.StringType()),
        T.StructField("MultipleLines", T.StringType()),
        T.StructField("InternetService", T.StringType()),
        T.StructField("OnlineSecurity", T.StringType()),
        T.StructField("OnlineBackup", T.StringType()),
        T.StructField("DeviceProtection", T.StringType()),
        T.StructField("TechSupport", T.StringType()),
        T.StructField("StreamingTV", T.StringType()),
        T.StructField("StreamingMovies", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("PaperlessBilling", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
    ]
)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]

# Landing columns that the monthly update exports add after the 21 above.
LANDING_FIELDS = [
    T.StructField("extract_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
]
UPDATES_SCHEMA = T.StructType(EXPORT_SCHEMA.fields + LANDING_FIELDS)
UPDATE_COLUMNS = [f.name for f in UPDATES_SCHEMA.fields]

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("churn_prediction", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)
PREDICTION_COLUMNS = [f.name for f in PREDICTIONS_SCHEMA.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_extract")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_updates")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_predictions")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their outputs there. When the session has no
    checkpoint folder (a bare local session) one is set under the session's
    warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def keep(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below ``checkpoint_root`` and read back.

    Cuts lineage as a checkpoint does, in a small part of its disk space: columns
    are compressed, and later steps read only those that they need.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/kept/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lake_root(spark: SparkSession) -> str:
    """Root of the bronze, silver and gold folders, the same for every application.

    ``spark.attrition.lake`` names it; otherwise it lies beside the
    applications' own checkpoint folders, which a cluster keeps on shared storage.
    """
    configured = spark.conf.get("spark.attrition.lake", None)
    if configured:
        return configured.rstrip("/")
    return os.path.dirname(checkpoint_root(spark).rstrip("/")) + "/lake"
