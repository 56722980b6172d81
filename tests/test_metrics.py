"""Metrics on fixed scores against brute-force Python versions."""

from __future__ import annotations

import itertools
import random

from attrition.operators import metrics


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_exact_auc_matches_pairs(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(3):
        for _ in range(400):
            y = rnd.random() < 0.3
            p = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), rnd.choice([1, 2, 6]))
            rows.append((g, int(y), p))
    rows.append((3, 1, 0.5))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, y int, p double")
    got = {r["g"]: r["auc"] for r in metrics.roc_auc_exact(df, "g", "y", "p", bins=16).collect()}
    for g in range(4):
        want = brute_auc([(y, p) for gg, y, p in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12
    binned = {r["g"]: r["auc_approx"] for r in metrics.roc_auc_binned(df, "g", "y", "p").collect()}
    for g in range(3):
        assert abs(binned[g] - got[g]) <= 0.01


def test_no_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0, 0), (1, 1, 0), (1, 0, 0)], "g int, y int, pred int")
    cells = metrics.confusion_counts(df, "g", "y", "pred")
    long = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_long(cells, "g").collect()}
    assert long == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    report = {r["entry"]: r for r in metrics.classification_report(cells, "g").collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["f1"] == 0.0
    assert abs(report["accuracy"]["precision"] - 2 / 3) < 1e-12


def test_threshold_sweep_recall_monotone(spark):
    rnd = random.Random(5)
    rows = [(1, int(rnd.random() < 0.4), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, y int, p double")
    cells = metrics.with_class_metrics(metrics.threshold_cells(df, "g", "y", "p", [0.5, 0.4, 0.3, 0.25])).collect()
    recall = {r["threshold"]: r["r1"] for r in cells}
    assert recall[0.5] <= recall[0.4] <= recall[0.3] <= recall[0.25]
