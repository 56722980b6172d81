"""Explanations of churn scores: their sums, what raises them, and the reasons named."""

from __future__ import annotations

from pyspark.sql import functions as F
from attrition.plans import modeling


def test_contributions_add_up_to_the_score(spark, sf0001):
    out = modeling.explain_churn_scores(spark, sf0001).checkpoint()
    columns = ["contract", "internetservice", "onlinesecurity", "paperlessbilling", "paymentmethod", "seniorcitizen", "techsupport", "tenure", "monthlycharges"]
    total = F.aggregate("contributions", F.col("base"), lambda a, b: a + b)
    off = F.abs(total - F.ln(F.col("probability") / (1 - F.col("probability"))))
    row = out.agg(F.max(off).alias("off"), F.count_distinct("base").alias("bases"), F.count("*").alias("n")).first()
    assert row.off < 1e-6 and row.bases == 1
    rows = modeling.hash_split_silver(spark, sf0001)
    assert row.n == rows.count()
    for r in out.limit(500).collect():
        ranked = sorted((-x, name) for x, name in zip(r.contributions, columns, strict=True) if x > 0)
        assert r.reasons == [name for _, name in ranked[:3]]
    single = rows.groupBy("customerid").agg(F.count("*").alias("n"), F.first("contract").alias("contract"), F.first("tenure").alias("tenure"))
    known = out.join(single.where("n = 1"), "customerid")
    means = {r.contract: r.x for r in known.groupBy("contract").agg(F.avg(F.col("contributions")[0]).alias("x")).collect()}
    assert means["Monthly"] > means["Two year"]
    tenure = F.col("contributions")[7]
    new, old = known.agg(F.avg(F.when(F.col("tenure") < 12, tenure)), F.avg(F.when(F.col("tenure") >= 48, tenure))).first()
    assert new > old
