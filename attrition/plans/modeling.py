"""Model training, scoring and model-study jobs.

Two feature sets are used. The notebook set one-hot encodes most text
columns and adds the double columns, every slot scaled to unit variance.
The production set one-hot encodes seven service and account columns and
adds standardized tenure and monthly charges. Encoders and scalers are
always fitted on training rows only; missing numerics are imputed with the
training mean (0.0 after standardizing).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.columns import encode_label, hash_bucket
from attrition.operators import features as Fe
from attrition.operators import explain, metrics, models, outliers, split
from attrition.operators.clean import silver_rows
from attrition.plans.cleaning import CHARGE_COLUMNS, clean_to_silver, publish_silver
from attrition.plans.features import PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC
from attrition.plans.history import merge_customer_updates
from attrition.sources import files, tables, warehouse

PRODUCTION_THRESHOLD = 0.4
STUDY_THRESHOLDS = [0.5, 0.4, 0.3, 0.25]


# ---- notebook feature set ------------------------------------------------


def notebook_steps(train: DataFrame) -> PipelineModel:
    categorical, numeric = Fe.select_features(train.drop("split").schema, "spark_notebook")
    return Fe.feature_pipeline(categorical, numeric, unit_variance=True).fit(train)


def hash_split_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(tables.extract(spark, data_dir)).withColumn("split", split.hash_split("customerid"))


def _fit_notebook(spark: SparkSession, data_dir: str, spec: models.ModelSpec) -> tuple[DataFrame, PipelineModel]:
    """The hold-out rows and the model fitted on the others."""
    rows = hash_split_silver(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    steps = notebook_steps(train)
    encoded = models.in_small_parts(steps.transform(train).select("churn", "features"))
    return rows.where(F.col("split") == "test"), models.joined(steps, models.fit(encoded, spec))


def logistic_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression; hold-out churn probabilities."""
    test, model = _fit_notebook(spark, data_dir, models.LOGISTIC_PLAIN)
    return models.score(model, test, ["customerid", "churn"])


def forest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees, depth 5; hold-out churn probabilities."""
    test, model = _fit_notebook(spark, data_dir, models.FOREST_SMALL)
    return models.score(model, test, ["customerid", "churn"])


def _slot_frame(spark: SparkSession, model: PipelineModel, values: list[float], name: str) -> DataFrame:
    rows = [(slot, column, float(v)) for (slot, column), v in zip(Fe.slot_sources(model), values, strict=True)]
    return spark.createDataFrame(rows, f"slot_name string, column_name string, {name} double")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weight of every feature slot of the logistic model, ranked."""
    _, model = _fit_notebook(spark, data_dir, models.LOGISTIC_PLAIN)
    frame = _slot_frame(spark, model, model.stages[-1].coefficients.toArray().tolist(), "coefficient")
    rank = F.row_number().over(Window.orderBy(F.desc("coefficient"), "slot_name")).cast("int")
    return frame.select("slot_name", "coefficient", rank.alias("rank"))


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every slot of the random forest, and per column."""
    _, model = _fit_notebook(spark, data_dir, models.FOREST_SMALL)
    frame = _slot_frame(spark, model, model.stages[-1].featureImportances.toArray().tolist(), "importance")
    return frame.withColumn("column_importance", F.sum("importance").over(Window.partitionBy("column_name")))


def compare_spark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and a small forest on one random hold-out."""
    rows = tables.keep(split.split_random(silver_for_training(spark, data_dir), 0.2, seed=42))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    steps = notebook_steps(train)
    scored = []
    for name, spec in (("logistic", models.LOGISTIC_PLAIN), ("forest", models.FOREST_SMALL)):
        model = models.joined(steps, models.fit(steps.transform(train), spec))
        scored.append(models.score(model, test, ["churn"]).withColumn("model", F.lit(name)))
    both = scored[0].unionByName(scored[1])
    return metrics.hold_out_metrics(both, "model", "churn", "probability", "prediction").drop("accuracy")


# ---- production feature set ----------------------------------------------


def production_steps(train: DataFrame) -> PipelineModel:
    return Fe.feature_pipeline(PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC).fit(train)


def _production_hold_out(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Encoded training rows, hold-out rows and the feature steps."""
    rows = hash_split_silver(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    steps = production_steps(train)
    return steps.transform(train), rows.where(F.col("split") == "test"), steps


def weighted_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of 100 deep trees; hold-out probabilities."""
    train, test, steps = _production_hold_out(spark, data_dir)
    counts = {r["churn"]: r["n"] for r in train.groupBy("churn").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(0.0)
    for c, nc in counts.items():
        weight = F.when(F.col("churn") == c, F.lit(n / (len(counts) * nc))).otherwise(weight)
    # the order of the kept rows, and so what trees draw, depends on all their columns
    rows = tables.keep(models.spread(train.select("churn", "features", weight.alias("class_weight"))))
    weighted = models.for_forest(rows, rows).withColumn("weight", F.col("weight") * weight)
    model = models.fit(weighted, models.FOREST_DEEP, weight="weight")
    return models.score(models.joined(steps, model), test, ["customerid", "churn"])


def smote_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE-balanced random forest of 100 deep trees; hold-out probabilities."""
    train, test, steps = _production_hold_out(spark, data_dir)
    model = models.fit(models.for_forest(models.balanced(train), train), models.FOREST_DEEP, weight="weight")
    return models.score(models.joined(steps, model), test, ["customerid", "churn"])


def smote_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE-balanced L2 logistic regression (C = 1); hold-out probabilities."""
    encoded, test, steps = _production_hold_out(spark, data_dir)
    train = models.balanced(encoded)
    model = models.fit(train, models.l2_logistic(train.count(), 1.0))
    return models.score(models.joined(steps, model), test, ["customerid", "churn"])


# ---- the production job ----------------------------------------------------


def silver_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows (total charges capped to sketch fences), materialized once:
    fences, the exact split and the encoders each scan them again."""
    capped, _, _ = clean_to_silver(tables.extract(spark, data_dir), "approx", 0.05)
    return tables.keep(models.spread(capped))


def recapped(silver: DataFrame) -> DataFrame:
    """Silver with total charges, monthly charges and tenure capped again to
    exact fences over all silver rows (the three become doubles)."""
    fences = outliers.fit_fences(silver, CHARGE_COLUMNS, "exact")
    return outliers.winsorize(silver, fences)


def model_rows(rows: DataFrame, *others: str) -> DataFrame:
    """What the production model reads, with ids and ``others``, kept for the steps that scan it again."""
    return tables.keep(rows.select("customerid", *PRODUCTION_CATEGORICAL, *PRODUCTION_NUMERIC, *others))


def fit_production(train: DataFrame, label: str = "churn", spec: models.ModelSpec = models.BOOSTED) -> PipelineModel:
    """The production model: feature steps fitted on ``train``, boosted trees on its balanced features."""
    steps = production_steps(train)
    encoded = steps.transform(train).select(F.col(label).alias("churn"), "features")
    return models.joined(steps, models.fit(models.balanced_for_boosting(encoded), spec, weight="weight"))


def decided(scored: DataFrame, name: str, dtype: str) -> DataFrame:
    """1 in ``name`` where the churn probability reaches the production threshold."""
    return scored.withColumn(name, models.at_threshold("probability", PRODUCTION_THRESHOLD).cast(dtype))


def train_and_score_silver(silver: DataFrame) -> DataFrame:
    """Hold out exactly 20% of ``silver``, fit the production model on the
    rest and return (customerid, churn, churn_prediction) for the hold-out."""
    rows = model_rows(split.split_exact(recapped(silver), 0.2, seed=42), "churn", "split")
    model = fit_production(rows.where(F.col("split") == "train"))
    scored = models.score(model, rows.where(F.col("split") == "test"), ["customerid", "churn"])
    return decided(scored, "churn_prediction", "long").select("customerid", "churn", "churn_prediction")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model on 80% of silver; publish hold-out predictions."""
    capped = silver_for_training(spark, data_dir)
    preds = train_and_score_silver(capped)
    return warehouse.publish(preds, "churn_predictions")


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model on all silver rows and score every row."""
    rows = model_rows(recapped(silver_for_training(spark, data_dir)), "churn")
    scored = decided(models.score(fit_production(rows), rows, ["customerid", "churn"]), "prediction", "int")
    return warehouse.publish(scored, "customer_scores")


def explain_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn score with what each attribute adds to it and the main reasons to leave, for retention work.

    Scores are those of ``score_all_customers``.
    """
    rows = model_rows(recapped(silver_for_training(spark, data_dir)), "churn")
    return explain.explain_scores(fit_production(rows), rows, ["customerid", "churn"], PRODUCTION_CATEGORICAL + PRODUCTION_NUMERIC)


def production_model(spark: SparkSession, data_dir: str, path: str) -> PipelineModel:
    """The production model saved at ``path``; fitted on all silver export rows and saved there if there is none.

    The marker beside the model is written last, so a half-saved model is never loaded.
    """
    marker = f"{path}-saved"
    try:
        spark.read.text(marker)
    except AnalysisException:
        model = fit_production(model_rows(recapped(silver_for_training(spark, data_dir)), "churn"))
        model.write().overwrite().save(path)
        spark.range(1).select(F.lit("saved").alias("value")).write.mode("overwrite").text(marker)
    return PipelineModel.load(path)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly updates into silver, retrain on the merged customers and publish hold-out predictions."""
    customers = merge_customer_updates(spark, data_dir)
    return warehouse.publish(train_and_score_silver(customers), "churn_predictions")


def later_leavers(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Active customers of the export as silver rows, with ``left_later`` from later exports.

    ``left_later`` is NULL for customers that no later export mentions. Ids with
    several distinct rows are left out, as an outcome can't be tied to one of them.
    """
    names = extract.columns
    single = extract.distinct().groupBy("customerID").agg(F.count("*").alias("n"), F.any_value(F.struct(*names)).alias("row"))
    active = single.where("n = 1").select("row.*").where(~F.col("Churn").eqNullSafe("Yes"))
    outcomes = updates.groupBy("customerID").agg(F.max(encode_label("Churn")).alias("left_later"))
    return silver_rows(active.join(outcomes, "customerID", "left"))


def predict_future_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer's chance of leaving later, learned from what later exports say of the others.

    Later exports give outcomes only; the features are those of the export.
    """
    # fences scan the joined rows several times
    rows = tables.keep(later_leavers(tables.extract(spark, data_dir), tables.updates(spark, data_dir)))
    rows = model_rows(recapped(rows).withColumn("holdout", split.hash_split("customerid") == "test"), "left_later", "holdout")
    model = fit_production(rows.where("not holdout and left_later is not null"), "left_later")
    return models.score(model, rows, ["customerid", "left_later", "holdout"]).drop("prediction")


def smote_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled forest, boosted trees and logistic regression, each swept
    over decision thresholds on one exact-size hold-out."""
    capped = silver_for_training(spark, data_dir)
    rows = model_rows(split.split_exact(recapped(capped), 0.2, seed=42), "churn", "split")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    steps = production_steps(train)
    encoded = steps.transform(train)
    balanced = models.balanced(encoded)
    alike = models.alike_as_one(models.as_arrays(balanced), models.as_arrays(encoded))
    fitted = {
        "forest": models.fit(models.for_forest(balanced, encoded), models.FOREST_DEEP, weight="weight"),
        "boosted": models.fit(alike, models.BOOSTED, weight="weight"),
        "logistic": models.fit(balanced, models.l2_logistic(balanced.count(), 1.0)),
    }
    scored = []
    for name, classifier in fitted.items():
        model = models.joined(steps, classifier)
        scored.append(models.score(model, test, ["churn"]).withColumn("model", F.lit(name)))
    allm = scored[0].unionByName(scored[1]).unionByName(scored[2])
    cells = metrics.with_class_metrics(metrics.threshold_cells(allm, "model", "churn", "probability", STUDY_THRESHOLDS))
    return cells.select(
        "model", "threshold", "accuracy",
        F.col("p1").alias("precision_churn"), F.col("r1").alias("recall_churn"), F.col("f1_1").alias("f1_churn"),
        F.col("p0").alias("precision_stay"), F.col("r0").alias("recall_stay"), F.col("f1_0").alias("f1_stay"),
    )


def tune_threshold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the threshold on a validation split, then report the test split."""
    capped = silver_for_training(spark, data_dir)
    b = hash_bucket("customerid")
    rows = recapped(capped).withColumn("part", F.when(b < 60, "train").when(b < 80, "validation").otherwise("test"))
    rows = model_rows(rows, "churn", "part")
    model = fit_production(rows.where(F.col("part") == "train"))
    scored = models.score(model, rows.where(F.col("part") != "train"), ["churn", "part"])
    cells = metrics.with_class_metrics(metrics.threshold_cells(scored, "part", "churn", "probability", STUDY_THRESHOLDS))
    cells = cells.checkpoint()
    val = cells.where(F.col("part") == "validation").orderBy(F.desc("f1_1"), F.desc("threshold")).first()
    chosen = val["threshold"]
    return cells.where((F.col("part") == "test") & (F.col("threshold") == F.lit(chosen))).select(
        "threshold", "accuracy", F.col("p1").alias("precision_churn"), F.col("r1").alias("recall_churn"), F.col("f1_1").alias("f1_churn")
    )


def medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze landing, silver cleaning and model scoring, each reading only
    what the previous step wrote. A rerun replaces every layer."""
    bronze = files.land_csv(tables.extract(spark, data_dir), "bronze_churn_extract")
    capped, fence, counted = clean_to_silver(bronze, "approx", 0.05)
    silver = publish_silver(spark, capped, fence, counted, "customers")
    return warehouse.publish(train_and_score_silver(silver), "churn_predictions")
