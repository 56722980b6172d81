"""Model jobs meet their quality floors on the sf0.01 tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from attrition.operators import features, metrics, models
from attrition.plans import modeling
from attrition.plans.features import PRODUCTION_CATEGORICAL, PRODUCTION_NUMERIC
from attrition.sources import tables


def auc_and_recall(df, prediction: str = "prediction"):
    g = df.withColumn("g", F.lit(1))
    auc = metrics.roc_auc_exact(g, "g", "churn", "probability").collect()[0]["auc"] if "probability" in df.columns else None
    cells = metrics.with_class_metrics(metrics.confusion_counts(g, "g", "churn", prediction)).collect()[0]
    return auc, cells["r1"], cells["accuracy"]


def test_logistic_model_floor(spark, sf001):
    out = modeling.logistic_churn_model(spark, sf001)
    auc, _, _ = auc_and_recall(out)
    assert auc >= 0.75
    assert out.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_coefficients_named_by_slot(spark, sf001):
    coef = {r["slot_name"]: r["coefficient"] for r in modeling.logistic_coefficients(spark, sf001).collect()}
    assert coef["contract=Monthly"] > coef["contract=Two year"]
    assert "customerid" not in {k.split("=")[0] for k in coef}


def test_forest_importances(spark, sf001):
    rows = modeling.forest_importances(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert min(r["importance"] for r in rows) >= 0
    per_column = sorted({(r["column_importance"], r["column_name"]) for r in rows}, reverse=True)
    assert "contract" in [c for _, c in per_column[:3]]


def test_learners_hold_few_rows_in_one_task(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "PART_ROWS", 300)
    seen = []
    monkeypatch.setattr(models, "fit", lambda train, spec, fit=models.fit: seen.append(train.rdd.glom().map(len).collect()) or fit(train, spec))
    modeling.forest_importances(spark, sf0001)
    assert len(seen[0]) > 3 and max(seen[0]) <= 310


def test_forest_and_logistic_compared_on_one_hold_out(spark, sf0001):
    rows = modeling.compare_spark_models(spark, sf0001).collect()
    assert sorted(r["model"] for r in rows) == ["forest", "logistic"]
    assert all(0.0 <= v <= 1.0 for r in rows for v in r[1:])


@pytest.mark.parametrize("job", [modeling.weighted_forest_model, modeling.smote_forest_model, modeling.smote_threshold_study])
def test_forests_score_after_an_observed_write(spark, sf0001, tmp_path, monkeypatch, job):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).write.parquet(str(tmp_path / "observed"))
    monkeypatch.setattr(models, "FOREST_DEEP", models.ModelSpec("forest", models.FOREST_DEEP.params | {"numTrees": 3}))
    assert job(spark, sf0001).count() > 0


def test_boosting_reads_alike_rows_once(spark):
    # made-up features: two flags and a charge that hardly repeats
    rows = spark.range(20_000).select(
        (F.col("id") % 3 == 0).cast("int").alias("churn"),
        F.array((F.col("id") % 2).cast("double"), (F.col("id") % 5 == 0).cast("double"), F.sqrt("id")).alias("features"),
    )
    groups = models.alike_as_one(rows, rows).collect()
    assert sum(g.weight for g in groups) == 20_000
    assert len(groups) == len({(g.churn, tuple(g.features)) for g in groups}) <= 2 * 2 * 2 * models.BINS
    charges = sorted({g.features[2] for g in groups})
    below = rows.where(F.col("features")[2] < (charges[9] + charges[10]) / 2).count()
    assert sum(g.weight for g in groups if g.features[2] <= charges[9]) == below


def test_deep_forests_draw_from_few_entries(spark, monkeypatch):
    # made-up features: a flag and a charge that hardly repeats; few rows have a flag of 1
    rows = spark.range(20_000).select(
        (F.col("id") % 3 == 0).cast("int").alias("churn"),
        array_to_vector(F.array((F.col("id") % 1000 == 0).cast("double"), F.sqrt("id"))).alias("features"),
    )
    assert models.for_forest(rows, rows).where("weight = 1").count() == 20_000
    monkeypatch.setattr(models, "PART_ROWS", 1000)
    entries = models.for_forest(rows, rows).collect()
    assert len(entries) <= 1000 + 2 * 2 * models.BINS
    assert abs(sum(e.weight for e in entries) - 20_000) < 1e-6
    assert max(e.weight for e in entries) <= 20
    assert sum(e.weight for e in entries if e.features[0] == 1) == 20


def test_oversampled_forest_trains_on_alike_rows_as_one(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "PART_ROWS", 300)
    monkeypatch.setattr(models, "FOREST_DEEP", models.ModelSpec("forest", models.FOREST_DEEP.params | {"numTrees": 3}))
    seen = []
    monkeypatch.setattr(models, "fit", lambda train, *a, fit=models.fit, **k: seen.append(train.agg(F.count("*"), F.sum("weight")).first()) or fit(train, *a, **k))
    assert modeling.smote_forest_model(spark, sf0001).count() > 0
    assert seen[0][0] < seen[0][1]


def test_rows_kept_for_training_take_little_disk(spark):
    # made-up customers
    texts = [F.concat(F.lit(f"{name} "), F.hash(F.col("id"), F.lit(name)) % 3).alias(name) for name in PRODUCTION_CATEGORICAL]
    numbers = [(F.hash(F.col("id"), F.lit(name)) % 70).cast("double").alias(name) for name in PRODUCTION_NUMERIC]
    rows = spark.range(200_000).select(F.col("id").cast("string").alias("customerid"), *texts, *numbers)
    folder = Path(tables.checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    assert modeling.model_rows(rows).count() == 200_000
    assert sum(f.stat().st_size for f in set(folder.rglob("part-*")) - before) < 200_000 * 20


def test_train_and_score_floors(spark, sf001):
    out = modeling.train_and_score(spark, sf001)
    n = spark.read.parquet(f"{sf001}/churn_extract.parquet").count()
    assert out.count() == -(-n // 5)
    _, recall, accuracy = auc_and_recall(out, "churn_prediction")
    assert recall >= 0.70 and accuracy >= 0.60


def test_a_loaded_model_scores_as_the_fitted_one(spark, sf0001, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    rows = modeling.hash_split_silver(spark, sf0001)
    first = models.score(modeling.production_model(spark, sf0001, path), rows, ["customerid"])
    monkeypatch.setattr(modeling, "fit_production", None)  # from here on the model can only be loaded
    second = models.score(modeling.production_model(spark, sf0001, path), rows, ["customerid"])
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.where("probability between 0 and 1").count() == rows.count()


def test_a_column_with_many_values_trains(spark, tmp_path):
    # made-up customers: one in three leaves, and those in towns with even numbers more often
    rows = spark.range(40_000).select(
        F.concat(F.lit("town "), F.col("id") % 20_000).alias("town"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 50).cast("double").alias("tenure"),
        ((F.col("id") % 2 == 0) & (F.col("id") % 3 > 0)).cast("int").alias("churn"),
    )
    steps = features.feature_pipeline(["town"], ["tenure"], unit_variance=True).fit(rows)
    model = models.joined(steps, models.fit(steps.transform(rows), models.ModelSpec("logistic", {"maxIter": 5, "regParam": 0.01})))
    model.write().save(str(tmp_path / "towns"))
    scored = models.score(PipelineModel.load(str(tmp_path / "towns")), rows, ["churn"])
    assert len(features.slot_sources(model)) == 20_001
    means = {r.churn: r.p for r in scored.groupBy("churn").agg(F.avg("probability").alias("p")).collect()}
    assert means[1] > means[0] + 0.1
