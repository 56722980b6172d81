"""Dashboard tables: churn rates, breakdowns, segments, drivers and scorecards.

Breakdowns over several attributes unpivot the attributes first and then
aggregate once, so one scan and one shuffle serve every attribute. Segment
and driver rankings work on the grouped result, whose size is the number of
attribute values, not the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions import columns as C


def churn_rate(df: DataFrame, churn: str = "churn") -> DataFrame:
    return df.agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum(churn), F.lit(0)).cast("long").alias("churners"),
    ).select("customers", "churners", F.try_divide(F.col("churners").cast("double"), F.col("customers")).alias("churn_rate"))


def attribute_rates(df: DataFrame, attributes: dict[str, str], churn: str = "churn") -> DataFrame:
    """(attribute, value, customers, churners, churn_rate) for several attributes.

    ``attributes`` maps the reported attribute name to a column or SQL
    expression. Values are grouped exactly as stored; NULL is its own value.
    """
    entries = ", ".join(f"'{name}', CAST({expr} AS STRING)" for name, expr in attributes.items())
    long = df.selectExpr(f"stack({len(attributes)}, {entries}) as (attribute, value)", f"`{churn}` as churn")
    return long.groupBy("attribute", "value").agg(
        F.count("*").alias("customers"), F.sum("churn").cast("long").alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


def churn_drivers(df: DataFrame, attributes: dict[str, str], churn: str = "churn") -> DataFrame:
    """Attribute values ranked by lift of their churn rate over the overall rate.

    The overall rate is recovered from any one attribute's groups (they
    partition all rows), so no second pass or cross join is needed.
    """
    rates = attribute_rates(df, attributes, churn)
    per_attr = Window.partitionBy("attribute")
    overall = F.sum("churners").over(per_attr) / F.sum("customers").over(per_attr)
    lifted = rates.withColumn("overall", overall).withColumn(
        "lift", F.when(F.col("overall") == 0, F.lit(None).cast("double")).otherwise(F.col("churn_rate") / F.col("overall"))
    )
    return lifted.withColumn("rank", F.rank().over(Window.partitionBy("attribute").orderBy(F.desc_nulls_last("lift"))).cast("int")).select(
        "attribute", "value", "customers", "churn_rate", "lift", "rank"
    )


def grouped_rates(df: DataFrame, by: list[str], churn: str = "churn") -> DataFrame:
    return df.groupBy(*by).agg(
        F.count("*").alias("customers"), F.sum(churn).cast("long").alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


def top_segments(df: DataFrame, by: list[str], min_rows: int, k: int, churn: str = "churn") -> DataFrame:
    """The ``k`` groups with the highest churn rate among groups of ``min_rows``+.

    Ties go to the larger group, then to the values in ascending order with
    NULL first. ``orderBy(...).limit(k)`` runs as a per-partition top-k.
    """
    order = [F.desc("churn_rate"), F.desc("customers")] + [F.asc_nulls_first(c) for c in by]
    top = grouped_rates(df, by, churn).where(F.col("customers") >= min_rows).orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so numbering them in one partition is cheap
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *by, "customers", "churners", "churn_rate"
    )


def rate_bands(df: DataFrame, band: F.Column, name: str, churn: str = "churn", extra: dict | None = None) -> DataFrame:
    aggs = [F.count("*").alias("customers"), F.sum(churn).cast("long").alias("churned")]
    for alias, expr in (extra or {}).items():
        aggs.append(expr.alias(alias))
    out = df.groupBy(band.alias(name)).agg(*aggs).withColumn("churn_rate", F.col("churned") / F.col("customers"))
    return out.select(name, "customers", "churned", "churn_rate", *(extra or {}).keys())


def monthly_charge_band(c: str = "MonthlyCharges") -> F.Column:
    x = F.col(c)
    return (
        F.when(x.isNull() | F.isnan(x), "missing")
        .when(x < 0, "invalid")
        .when(x < 35, "0-35")
        .when(x < 70, "35-70")
        .when(x < 105, "70-105")
        .when(x < 140, "105-140")
        .otherwise("140+")
    )


def tenure_band(c: str = "tenure") -> F.Column:
    x = F.col(c)
    return (
        F.when(x.isNull() | (x < 0), "unknown")
        .when(x == 0, "0")
        .when(x <= 12, "1-12")
        .when(x <= 24, "13-24")
        .when(x <= 48, "25-48")
        .otherwise("49+")
    )


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Published rows with exact repeats counted once (map-side combined)."""
    return preds.distinct()


def latest_run(runs: DataFrame, model_name: str) -> DataFrame:
    """The run of ``model_name`` with the greatest ``trained_at`` (one row)."""
    return runs.where(F.col("model_name") == model_name).agg(
        F.max_by("run_id", F.struct("trained_at", "run_id")).alias("run_id")
    )


def at_risk_customers(preds: DataFrame, run: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` not-yet-churned customers with the highest probability."""
    rows = distinct_predictions(preds.where(F.col("churn") == 0).join(F.broadcast(run), "run_id"))
    per_customer = rows.groupBy("customerid").agg(
        F.max("probability").alias("probability"), F.count("*").alias("lines")
    )
    order = [F.desc("probability"), F.asc("customerid")]
    top = per_customer.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customerid", "probability", "lines"
    )


def score_bins(preds: DataFrame, group: str = "run_id", bins: int = 10) -> DataFrame:
    """Rows, churners and mean probability per equal-width bin, empty bins included.

    All bins come out of one aggregate per group and an unpivot, so an empty
    bin needs no join against a grid.
    """
    p = F.col("probability")
    b = F.when(p >= 1, F.lit(bins - 1)).otherwise(F.floor(p * bins).cast("int"))
    aggs = []
    entries = []
    for i in range(bins):
        inside = b == i
        aggs += [
            F.count_if(inside).alias(f"n{i}"),
            F.count_if(inside & (F.col("churn") == 1)).alias(f"c{i}"),
            F.avg(F.when(inside, p)).alias(f"m{i}"),
        ]
        entries.append(f"{i}, n{i}, c{i}, m{i}")
    return preds.groupBy(group).agg(*aggs).selectExpr(
        group, f"stack({bins}, {', '.join(entries)}) as (bin, rows, churners, mean_probability)"
    ).select(group, F.col("bin").cast("int"), F.col("rows").cast("long"), F.col("churners").cast("long"), "mean_probability")


def one_row_per_customer(extract: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One set of attribute values per customer id, all taken from one row.

    The smallest struct of the values is kept; it is an ordinary aggregate,
    combined map-side, so a customer id with very many rows stays cheap.
    """
    packed = F.min(F.struct(*[F.col(c) for c in columns])).alias("v")
    return extract.groupBy(F.col(key).alias("customerid")).agg(packed).select("customerid", *[F.col(f"v.{c}").alias(c.lower()) for c in columns])


def senior_flag(c: str = "SeniorCitizen") -> F.Column:
    return C.decode_flag(c)
