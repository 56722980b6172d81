"""Classifier evaluation over any (group, label, probability, prediction) table.

Every metric is computed from per-group confusion counts, which are one
aggregate with map-side combine; thresholds are swept in the same pass. The
exact area under the ROC curve needs ranks, which are obtained without a
window over a whole group: scores are first combined per distinct value,
then placed into equal-width score bins whose totals give the rank offsets,
so each window only orders the distinct scores of one bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUC_BINS = 4096


def _ratio(num: Column, den: Column, zero_as: float | None = 0.0) -> Column:
    """num / den, with ``zero_as`` (0 or NULL) when den is 0."""
    fallback = F.lit(zero_as).cast("double") if zero_as is not None else F.lit(None).cast("double")
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_counts(df: DataFrame, group: str, label: str, predicted: Column | str) -> DataFrame:
    """Per group: tp, fp, fn, tn and rows (all four cells, zero when empty)."""
    pred = F.col(predicted) if isinstance(predicted, str) else predicted
    y = F.col(label)
    return df.groupBy(group).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count("*").alias("rows"),
    )


def confusion_long(cells: DataFrame, group: str) -> DataFrame:
    """One row per (group, actual, predicted)."""
    return cells.selectExpr(
        group,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, rows)",
    ).select(group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def with_class_metrics(cells: DataFrame) -> DataFrame:
    """Add precision, recall and F1 for both classes (0/0 as 0) and accuracy."""
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    out = cells.withColumns(
        {
            "p1": _ratio(tp, tp + fp),
            "r1": _ratio(tp, tp + fn),
            "p0": _ratio(tn, tn + fn),
            "r0": _ratio(tn, tn + fp),
            "accuracy": _ratio(tp + tn, rows),
        }
    )
    return out.withColumns({"f1_1": _f1(F.col("p1"), F.col("r1")), "f1_0": _f1(F.col("p0"), F.col("r0"))})


def precision_recall_by_label(cells: DataFrame, group: str) -> DataFrame:
    m = with_class_metrics(cells)
    return m.selectExpr(group, "stack(2, 0, p0, r0, 1, p1, r1) as (label, precision, recall)").select(
        group, F.col("label").cast("int"), "precision", "recall"
    )


def weighted_f1(cells: DataFrame, group: str) -> DataFrame:
    m = with_class_metrics(cells)
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    return m.select(group, _ratio(F.col("f1_1") * s1 + F.col("f1_0") * s0, F.col("rows")).alias("weighted_f1"))


def classification_report(cells: DataFrame, group: str) -> DataFrame:
    """Per class, macro and support-weighted means, and accuracy, per group."""
    m = with_class_metrics(cells).withColumns({"s1": F.col("tp") + F.col("fn"), "s0": F.col("tn") + F.col("fp")})
    w = "CAST(rows AS DOUBLE)"
    return m.selectExpr(
        group,
        "stack(5,"
        " '0', p0, r0, f1_0, s0,"
        " '1', p1, r1, f1_1, s1,"
        " 'accuracy', accuracy, accuracy, accuracy, rows,"
        " 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows,"
        f" 'weighted avg', CASE WHEN rows = 0 THEN 0D ELSE (p0 * s0 + p1 * s1) / {w} END,"
        f" CASE WHEN rows = 0 THEN 0D ELSE (r0 * s0 + r1 * s1) / {w} END,"
        f" CASE WHEN rows = 0 THEN 0D ELSE (f1_0 * s0 + f1_1 * s1) / {w} END, rows"
        ") as (entry, precision, recall, f1, support)",
    ).select(group, "entry", "precision", "recall", "f1", F.col("support").cast("long"))


def threshold_cells(df: DataFrame, group: str, label: str, probability: str, thresholds: list[float]) -> DataFrame:
    """Confusion counts per (group, threshold), predicting 1 when p >= t.

    All thresholds are counted in one aggregate and unpivoted afterwards.
    """
    y, p = F.col(label), F.col(probability)
    aggs = [F.count("*").alias("rows")]
    entries = []
    for i, t in enumerate(thresholds):
        hit = p >= F.lit(t)
        aggs += [
            F.count_if((y == 1) & hit).alias(f"tp{i}"),
            F.count_if((y == 0) & hit).alias(f"fp{i}"),
            F.count_if((y == 1) & ~hit).alias(f"fn{i}"),
            F.count_if((y == 0) & ~hit).alias(f"tn{i}"),
        ]
        entries.append(f"CAST({t!r} AS DOUBLE), tp{i}, fp{i}, fn{i}, tn{i}")
    return df.groupBy(group).agg(*aggs).selectExpr(
        group, "rows", f"stack({len(thresholds)}, {', '.join(entries)}) as (threshold, tp, fp, fn, tn)"
    )


def roc_auc_exact(df: DataFrame, group: str, label: str, score: str, bins: int = AUC_BINS) -> DataFrame:
    """Exact area under the ROC curve per group, ties counted as half.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2),
    divided by positives * negatives; NULL when either is 0. Scores are
    assumed to lie in [0, 1] for binning; others fall into the end bins,
    which keeps the result exact, only less balanced.
    """
    y = F.col(label)
    per_score = df.groupBy(group, F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    b = F.least(F.greatest(F.floor(F.col("s") * F.lit(bins)).cast("int"), F.lit(0)), F.lit(bins - 1))
    per_score = per_score.withColumn("b", b)
    per_bin = per_score.groupBy(group, "b").agg(F.sum("neg").alias("bneg"))
    # bins per group are bounded by ``bins``, so this window is small
    prior = per_bin.withColumn(
        "neg_before_bin",
        F.coalesce(F.sum("bneg").over(Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(group, "b", "neg_before_bin")
    within = Window.partitionBy(group, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(prior, [group, "b"]).withColumn(
        "neg_below", F.col("neg_before_bin") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    )
    return ranked.groupBy(group).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("pairs"),
    ).select(
        group,
        "positives",
        "negatives",
        F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .alias("auc"),
    )


def roc_auc_binned(df: DataFrame, group: str, label: str, score: str, bins: int = AUC_BINS) -> DataFrame:
    """Area under the ROC curve from ``bins`` equal-width score bins.

    Pairs inside one bin count as half, so the error is at most half the
    share of (positive, negative) pairs that share a bin.
    """
    y = F.col(label)
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)).cast("int"), F.lit(0)), F.lit(bins - 1))
    per_bin = df.groupBy(group, b.alias("b")).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        per_bin.withColumn("neg_below", below)
        .groupBy(group)
        .agg(
            F.sum("pos").alias("P"),
            F.sum("neg").alias("N"),
            F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("pairs"),
        )
        .select(group, F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")).otherwise(F.col("pairs") / (F.col("P") * F.col("N"))).alias("auc_approx"))
    )


def hold_out_metrics(scored: DataFrame, group: str, label: str, probability: str, prediction: str) -> DataFrame:
    """AUC, class precision/recall, weighted F1 and accuracy per group."""
    cells = with_class_metrics(confusion_counts(scored, group, label, prediction))
    auc = roc_auc_exact(scored, group, label, probability).select(group, "auc")
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    return cells.join(auc, group).select(
        group,
        F.col("auc").alias("area_under_roc"),
        F.col("p1").alias("precision_churn"),
        F.col("r1").alias("recall_churn"),
        F.col("p0").alias("precision_stay"),
        F.col("r0").alias("recall_stay"),
        _ratio(F.col("f1_1") * s1 + F.col("f1_0") * s0, F.col("rows")).alias("weighted_f1"),
        F.col("accuracy"),
    )
