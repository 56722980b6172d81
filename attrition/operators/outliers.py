"""Interquartile fences, outlier counts and capping (winsorizing).

Fences are ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``. Fitting them is a few
aggregate passes whose results (two numbers per column) are the only thing
that reaches the driver; applying them is a projection with literal bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.quantiles import approx_quantiles, exact_quantiles

WHISKER = 1.5


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - WHISKER * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + WHISKER * (self.q3 - self.q1)


def fit_fences(df: DataFrame, columns: list[str], method: str = "exact", relative_error: float = 0.05) -> dict[str, Fence]:
    """Fences per column from exact interpolated or sketch quartiles."""
    if method == "exact":
        q = exact_quantiles(df, columns, [0.25, 0.75])
    elif method == "approx":
        q = approx_quantiles(df, columns, [0.25, 0.75], relative_error)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return {c: Fence(q[c][0], q[c][1]) for c in columns}


def fences_frame(spark: SparkSession, fences: dict[str, Fence]) -> DataFrame:
    rows = [(c, f.q1, f.q3, f.lower, f.upper) for c, f in fences.items()]
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, lower_fence double, upper_fence double")


def clamp(c: str | Column, lower: float | None, upper: float | None) -> Column:
    """Values below ``lower`` become it, above ``upper`` become it.

    NULL stays NULL and NaN stays NaN (Spark orders NaN above every number,
    so it is kept explicitly). The result is a double.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    if lower is None or upper is None:
        return x
    return (
        F.when(x.isNull() | F.isnan(x), x)
        .when(x < F.lit(float(lower)), F.lit(float(lower)))
        .when(x > F.lit(float(upper)), F.lit(float(upper)))
        .otherwise(x)
    )


def is_outside(c: str | Column, fence: Fence) -> Column:
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    if fence.lower is None:
        return F.lit(False)
    return ~F.isnan(x) & ((x < F.lit(fence.lower)) | (x > F.lit(fence.upper)))


def winsorize(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Clamp each fenced column in place; no row is dropped."""
    return df.withColumns({c: clamp(c, f.lower, f.upper) for c, f in fences.items()})


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Outliers per column before and after capping, in one aggregate."""
    capped = {c: clamp(c, f.lower, f.upper) for c, f in fences.items()}
    aggs = []
    for c, f in fences.items():
        aggs.append(F.count_if(is_outside(c, f)).alias(f"b_{c}"))
        aggs.append(F.count_if(F.coalesce(is_outside(capped[c], f), F.lit(False))).alias(f"a_{c}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {_lit(f.lower)}, {_lit(f.upper)}, b_{c}, a_{c}" for c, f in fences.items())
    return row.selectExpr(
        f"stack({len(fences)}, {stack}) as (column_name, lower_fence, upper_fence, outliers_before, outliers_after)"
    )


def _lit(v: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"
