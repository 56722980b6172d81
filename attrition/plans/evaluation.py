"""Evaluation of published model runs from their prediction rows.

Published tables may hold exact repeated rows; every job counts each
distinct row once. All metrics come from per-run confusion counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.columns import encode_label
from attrition.operators import metrics
from attrition.operators.gold import distinct_predictions
from attrition.sources import tables

THRESHOLDS = [0.5, 0.4, 0.3, 0.25]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_predictions(tables.predictions(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_preds(spark, data_dir), "run_id", "churn", "churn_prediction")


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, published rows with an unknown customer, a wrong label or a decision that its threshold doesn't give.

    Rows are counted per run, customer and label before they meet the export, so
    an account with many rows loads no task.
    """
    runs = tables.model_runs(spark, data_dir).select("run_id", "threshold").distinct()
    rows = _preds(spark, data_dir).join(F.broadcast(runs), "run_id", "left")
    decision = F.when(F.col("probability") >= F.col("threshold"), 1).otherwise(0)
    rows = rows.groupBy("run_id", "customerid", "churn").agg(
        F.count("*").alias("n"), F.count_if(F.col("churn_prediction") != decision).alias("wrong_decision")
    )
    label = encode_label("Churn")
    exact = tables.extract(spark, data_dir).groupBy(F.col("customerID").alias("customerid"))
    exact = exact.agg(F.min(label).alias("least"), F.max(label).alias("most"))
    key = F.lower(F.trim("customerid"))
    loose = exact.groupBy(key.alias("key")).agg(F.min("least").alias("least"), F.max("most").alias("most"))
    found = rows.join(exact.select("customerid", F.lit(True).alias("matched")), "customerid", "left")
    found = found.withColumn("key", key).join(loose, "key", "left")
    wrong_label = ~F.col("churn").eqNullSafe(F.col("least")) & ~F.col("churn").eqNullSafe(F.col("most"))
    counts = {
        "rows": F.lit(True),
        "unmatched": F.col("matched").isNull(),
        "unknown": F.col("most").isNull(),
        "wrong_label": F.col("most").isNotNull() & wrong_label,
    }
    totals = found.groupBy("run_id").agg(
        *[F.sum(F.when(x, F.col("n")).otherwise(0)).alias(name) for name, x in counts.items()], F.sum("wrong_decision").alias("wrong_decision")
    )
    register = runs.select("run_id", F.lit(True).alias("known_run")).distinct()
    audited = totals.join(register, "run_id", "full").withColumn("known_run", F.coalesce("known_run", F.lit(False)))
    return audited.select(
        "run_id",
        "known_run",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.when(F.col("known_run"), F.coalesce("wrong_decision", F.lit(0))).alias("wrong_decision"),
    )


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """Each distinct prediction row re-decided at a threshold (>= counts as churn)."""
    return _preds(spark, data_dir).select(
        "customerid", "run_id", "churn", "probability", (F.col("probability") >= F.lit(threshold)).cast("int").alias("decision")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run, ties as half."""
    return metrics.roc_auc_exact(_preds(spark, data_dir), "run_id", "churn", "probability")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per run from bounded score bins."""
    return metrics.roc_auc_binned(_preds(spark, data_dir), "run_id", "churn", "probability")


def precision_recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per run for label 1 and label 0."""
    return metrics.precision_recall_by_label(_cells(spark, data_dir), "run_id")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 over both classes per run."""
    return metrics.weighted_f1(_cells(spark, data_dir), "run_id")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy per run."""
    cells = _cells(spark, data_dir)
    return cells.select(
        "run_id", "rows", (F.col("tp") + F.col("tn")).alias("correct"),
        ((F.col("tp") + F.col("tn")) / F.col("rows")).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per run, all four cells present."""
    return metrics.confusion_long(_cells(spark, data_dir), "run_id")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per run."""
    return metrics.classification_report(_cells(spark, data_dir), "run_id")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and churn-class metrics at four thresholds."""
    cells = metrics.threshold_cells(_preds(spark, data_dir), "run_id", "churn", "probability", THRESHOLDS)
    m = metrics.with_class_metrics(cells)
    return m.select(
        "run_id", "threshold", "tp", "fp", "fn", "tn", "accuracy",
        F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1_1").alias("f1"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs side by side: AUC, accuracy, churn precision and recall, AUC rank."""
    preds = _preds(spark, data_dir)
    cells = metrics.with_class_metrics(metrics.confusion_counts(preds, "run_id", "churn", "churn_prediction"))
    auc = metrics.roc_auc_exact(preds, "run_id", "churn", "probability").select("run_id", "auc")
    runs = tables.model_runs(spark, data_dir).select("run_id", "model_name", "threshold")
    # one row per run on every side; the join is between small tables
    joined = runs.join(cells, "run_id").join(auc, "run_id")
    return joined.select(
        "run_id", "model_name", "threshold", "rows", "auc", "accuracy",
        F.col("p1").alias("precision"), F.col("r1").alias("recall"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("auc"))).cast("int").alias("rank"),
    )
