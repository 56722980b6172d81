"""Gold tables behind the churn dashboard.

Churn rates are counted over every export row, repeats included, with the
label encoded as 1 only for exactly 'Yes'. Attribute values are grouped as
stored, so stray spellings stay visible as their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators import gold, joins, metrics
from attrition.sources import tables, warehouse

BREAKDOWN = {
    "gender": "gender",
    "seniorcitizen": "CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END",
    "contract": "Contract",
    "internetservice": "InternetService",
    "paymentmethod": "PaymentMethod",
}
DRIVERS = {
    "internetservice": "InternetService",
    "onlinesecurity": "OnlineSecurity",
    "techsupport": "TechSupport",
    "contract": "Contract",
    "paymentmethod": "PaymentMethod",
    "paperlessbilling": "PaperlessBilling",
}
SEGMENT = ["Contract", "InternetService", "PaymentMethod"]
PRODUCTION_MODEL = "gbt_smote"


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.extract(spark, data_dir).withColumn("churn", C.encode_label("Churn"))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churn rate over all export rows."""
    return gold.churn_rate(labelled(spark, data_dir))


def churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by gender, senior flag, contract, internet service and payment."""
    return gold.attribute_rates(labelled(spark, data_dir), BREAKDOWN)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service and account values ranked by churn lift over the overall rate."""
    return gold.churn_drivers(labelled(spark, data_dir), DRIVERS)


def churn_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by contract for senior customers on fiber internet."""
    rows = labelled(spark, data_dir).where((F.col("SeniorCitizen") == 1) & (F.col("InternetService") == "Fiber"))
    return gold.grouped_rates(rows, ["Contract"]).select(
        F.col("Contract").alias("contract"), "customers", "churners", "churn_rate"
    )


def high_risk_segments(spark: SparkSession, data_dir: str, min_rows: int = 30, k: int = 10) -> DataFrame:
    """The ten contract / internet / payment combinations with the highest churn rate."""
    top = gold.top_segments(labelled(spark, data_dir), SEGMENT, min_rows, k)
    return top.select(
        "rank", F.col("Contract").alias("contract"), F.col("InternetService").alias("internetservice"),
        F.col("PaymentMethod").alias("paymentmethod"), "customers", "churners", "churn_rate",
    )


def churn_by_charge_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by monthly-charge band, with missing and invalid bands."""
    return gold.rate_bands(labelled(spark, data_dir), gold.monthly_charge_band(), "band")


def tenure_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and average monthly charge by tenure band."""
    return gold.rate_bands(
        labelled(spark, data_dir),
        gold.tenure_band(),
        "tenure_band",
        extra={"avg_monthly": F.avg(C.present_number("MonthlyCharges"))},
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (classes * n_c) for the churn label."""
    counts = labelled(spark, data_dir).groupBy("churn").agg(F.count("*").alias("rows"))
    # one row per class: the totals over it are tiny
    from pyspark.sql import Window

    whole = Window.partitionBy()
    return counts.select(
        "churn", "rows",
        (F.sum("rows").over(whole) / (F.count("*").over(whole) * F.col("rows"))).alias("weight"),
    )


ADD_ON_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]


def service_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by the number of add-on services a customer takes.

    A service counts when its text is exactly 'Yes'; customers without
    internet count 0 services. Shows whether bundles keep customers.
    """
    rows = labelled(spark, data_dir)
    taken = sum((F.col(c) == "Yes").cast("int").eqNullSafe(1).cast("int") for c in ADD_ON_SERVICES)
    return rows.groupBy(taken.alias("services")).agg(
        F.count("*").alias("customers"), F.sum("churn").cast("long").alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


# ---- published predictions -------------------------------------------


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.distinct_predictions(tables.predictions(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and confusion cells of each production run."""
    runs = tables.model_runs(spark, data_dir).where(F.col("model_name") == PRODUCTION_MODEL).select("run_id", "trained_at")
    published = tables.predictions(spark, data_dir).join(runs, "run_id", "left_semi")
    cells = metrics.confusion_counts(gold.distinct_predictions(published), "run_id", "churn", "churn_prediction")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return runs.join(cells, "run_id").select(
        "run_id", "trained_at", "tp", "fp", "fn", "tn",
        F.when(tp + fn == 0, None).otherwise(tp / (tp + fn)).alias("recall"),
        F.when(tp + fp == 0, None).otherwise(tp / (tp + fp)).alias("precision"),
        ((tp + fp) / F.col("rows")).alias("predicted_rate"),
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision per run by the customer's contract type.

    A customer takes the least non-NULL contract of its export rows.
    Predictions are counted per run and customer before the join, so a
    customer with very many lines brings one row per run to it.
    """
    extract = tables.extract(spark, data_dir)
    contract = extract.groupBy(F.col("customerID").alias("customerid")).agg(F.min("Contract").alias("contract"))
    per_customer = _preds(spark, data_dir).groupBy("run_id", "customerid").agg(
        F.count("*").alias("rows"),
        F.count_if((F.col("churn") == 1) & (F.col("churn_prediction") == 1)).alias("tp"),
        F.count_if((F.col("churn") == 1) & (F.col("churn_prediction") == 0)).alias("fn"),
        F.count_if((F.col("churn") == 0) & (F.col("churn_prediction") == 1)).alias("fp"),
    )
    joined = per_customer.join(contract, "customerid", "left")
    cells = joined.groupBy("run_id", "contract").agg(*[F.sum(c).alias(c) for c in ("rows", "tp", "fn", "fp")])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return cells.select(
        "run_id", "contract", "rows", "tp", "fn", "fp",
        F.when(tp + fn == 0, None).otherwise(tp / (tp + fn)).alias("recall"),
        F.when(tp + fp == 0, None).otherwise(tp / (tp + fp)).alias("precision"),
    )


def at_risk_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 not-yet-churned customers most likely to leave, latest production run."""
    run = gold.latest_run(tables.model_runs(spark, data_dir), PRODUCTION_MODEL)
    return gold.at_risk_customers(tables.predictions(spark, data_dir), run, k)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: rows, repeated rows, positive rate and scoring span."""
    preds = tables.predictions(spark, data_dir)
    per_row = preds.groupBy(*preds.columns).agg(F.count("*").alias("copies"))
    per_run = per_row.groupBy("run_id").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.avg((F.col("churn_prediction") == 1).cast("double")).alias("positive_rate"),
        F.min("scored_at").alias("first_scored"),
        F.max("scored_at").alias("last_scored"),
    )
    runs = tables.model_runs(spark, data_dir).select("run_id", "model_name", "threshold")
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "model_name", "threshold",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        "positive_rate", "first_scored", "last_scored",
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, churners and mean probability per run in ten score bins."""
    return gold.score_bins(_preds(spark, data_dir), "run_id", 10)


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and score decile: mean probability against the observed churn
    rate, and the run's expected calibration error (row-weighted mean gap)."""
    bins = gold.score_bins(_preds(spark, data_dir), "run_id", 10).where(F.col("rows") > 0)
    gap = F.abs(F.col("mean_probability") - F.col("churners") / F.col("rows"))
    from pyspark.sql import Window

    per_run = Window.partitionBy("run_id")
    return bins.select(
        "run_id", "bin", "rows", "mean_probability",
        (F.col("churners") / F.col("rows")).alias("churn_rate"),
        (F.sum(gap * F.col("rows")).over(per_run) / F.sum("rows").over(per_run)).alias("calibration_error"),
    )


def enriched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prediction rows with the scored customer's contract, internet,
    payment, tenure and monthly charges (one extract row per customer)."""
    attrs = gold.one_row_per_customer(
        tables.extract(spark, data_dir), "customerID", ["Contract", "InternetService", "PaymentMethod", "tenure", "MonthlyCharges"]
    )
    common = joins.common_keys(tables.predictions(spark, data_dir), "customerid")
    return joins.join_lookup(_preds(spark, data_dir), attrs, "customerid", common).select(
        "run_id", "customerid", "churn", "probability", "churn_prediction",
        "contract", "internetservice", "paymentmethod", "tenure", "monthlycharges",
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's warehouse tables and list what was written.

    Each table is written as a new version of its warehouse folder; the
    result names every table with its row count and folder.
    """
    built = {
        "churn_rate": churn_rate(spark, data_dir),
        "churn_breakdown": churn_breakdown(spark, data_dir),
        "model_scorecard": model_scorecard(spark, data_dir),
        "high_risk_segments": high_risk_segments(spark, data_dir),
        "at_risk_customers": at_risk_customers(spark, data_dir),
    }
    written = []
    for name, df in built.items():
        table = warehouse.publish(df, f"dashboard_{name}")
        written.append((name, table.count(), warehouse.location(spark, f"dashboard_{name}")))
    return spark.createDataFrame(written, "table_name string, rows long, path string")
