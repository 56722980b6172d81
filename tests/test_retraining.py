"""Early warning and the monthly run: outcomes stay out of the features, and quality floors hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from attrition.operators import metrics
from attrition.plans import modeling
from attrition.sources import tables, warehouse


def test_later_outcomes_are_tied_to_single_active_rows(spark, sf0001):
    raw, updates = tables.extract(spark, sf0001), tables.updates(spark, sf0001)
    rows = {r.customerid: r for r in modeling.later_leavers(raw, updates).collect()}
    seen, gone = {}, {}
    for r in raw.distinct().collect():
        seen.setdefault(r.customerID, []).append(r)
    for r in updates.collect():
        gone[r.customerID] = max(gone.get(r.customerID, 0), int(r.Churn == "Yes"))
    expected = {i: gone.get(i) for i, found in seen.items() if len(found) == 1 and found[0].Churn != "Yes"}
    assert {i: r.left_later for i, r in rows.items()} == expected
    assert all(r.tenure == seen[i][0].tenure for i, r in rows.items())


def test_future_leavers_floor(spark, sf001):
    out = modeling.predict_future_leavers(spark, sf001)
    known = out.where("holdout and left_later is not null").withColumn("g", F.lit(1))
    row = metrics.roc_auc_exact(known, "g", "left_later", "probability").first()
    assert row.auc >= (0.70 if row.positives >= 100 else 0.60)
    assert out.select("customerid").distinct().count() == out.count()


def test_monthly_refresh_floors_and_rerun(spark, sf001):
    out = modeling.monthly_refresh(spark, sf001)
    customers = spark.table(warehouse.qualified(spark, "silver_customers_current"))
    n = customers.count()
    assert out.count() == out.select("customerid").distinct().count() == -(-n // 5)
    cells = metrics.confusion_counts(out.withColumn("g", F.lit(1)), "g", "churn", "churn_prediction")
    row = metrics.with_class_metrics(cells).first()
    assert row.r1 >= 0.70 and row.accuracy >= 0.60
    assert out.join(customers.select("customerid", "churn"), ["customerid", "churn"]).count() == out.count()


def test_later_outcomes_are_joined_once(spark, sf0001, monkeypatch):
    joined = []
    monkeypatch.setattr(modeling, "recapped", lambda rows: joined.append(rows) or rows)
    monkeypatch.setattr(modeling, "fit_production", lambda *_: None)
    monkeypatch.setattr(modeling.models, "score", lambda model, rows, keep: rows)
    modeling.predict_future_leavers(spark, sf0001)
    assert not [f for f in joined[0].inputFiles() if f.startswith(f"file://{sf0001}")]
