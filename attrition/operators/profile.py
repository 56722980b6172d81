"""Data-quality profiling of a raw export.

Each profile is one aggregate over the whole table (partial aggregation on
every partition, one small final merge) followed by a reshape of its single
row; there is no loop of jobs per column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions import columns as C
from attrition.operators.outliers import Fence, clamp
from attrition.operators.quantiles import exact_quantiles

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def _is_string(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _stack(row: DataFrame, n: int, entries: list[str], names: str) -> DataFrame:
    return row.selectExpr(f"stack({n}, {', '.join(entries)}) as ({names})")


def _missing(df: DataFrame, c: str):
    x = F.col(c)
    return (x.isNull() | F.isnan(x)) if _is_float(df, c) else x.isNull()


def missing_profile(df: DataFrame, number_columns: list[str] | None = None) -> DataFrame:
    """Per column: NULL (or NaN) values, blank texts, and unreadable numbers.

    ``number_columns`` are text columns that should hold decimal numbers.
    """
    number_columns = number_columns or []
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_missing(df, c)).alias(f"m{i}"))
        aggs.append((F.count_if(C.is_blank(c)) if _is_string(df, c) else F.lit(0).cast("long")).alias(f"b{i}"))
        unreadable = F.col(c).isNotNull() & ~C.is_blank(c) & ~C.is_decimal_text(c)
        aggs.append((F.count_if(unreadable) if c in number_columns else F.lit(0).cast("long")).alias(f"u{i}"))
    entries = [f"'{c}', m{i}, b{i}, u{i}" for i, c in enumerate(df.columns)]
    return _stack(df.agg(*aggs), len(df.columns), entries, "column_name, missing, blank, unreadable")


def describe_columns(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max per column.

    Numbers skip NULL and NaN. Text columns get lexical min and max, and a
    mean and stddev over the values that read as decimal numbers.
    """
    aggs = []
    entries = []
    for i, c in enumerate(df.columns):
        x = F.col(c)
        aggs.append(F.count(x).alias(f"n{i}"))
        if _is_string(df, c):
            v = C.parse_decimal(c)
            aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"), F.min(x).alias(f"mint{i}"), F.max(x).alias(f"maxt{i}")]
            entries.append(f"'{c}', n{i}, mean{i}, sd{i}, mint{i}, maxt{i}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
        else:
            v = C.present_number(c)
            aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"minn{i}"), F.max(v).alias(f"maxn{i}")]
            entries.append(f"'{c}', n{i}, mean{i}, sd{i}, CAST(NULL AS STRING), CAST(NULL AS STRING), minn{i}, maxn{i}")
    return _stack(
        df.agg(*aggs),
        len(df.columns),
        entries,
        "column_name, count, mean, stddev, min_text, max_text, min_number, max_number",
    )


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows) for every value of every listed text column.

    One unpivot and one aggregate for all columns: a single shuffle, with
    map-side combine, however many columns there are.
    """
    entries = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {entries}) as (column_name, value)")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of each value, most frequent first (NULL its own value)."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    # the grouped result has one row per distinct value, so a total over it is small
    total = F.sum("rows").over(_whole())
    return counts.select("value", "rows", (F.col("rows") / total).alias("share")).orderBy(
        F.desc("rows"), F.asc_nulls_last("value")
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def duplicate_check(df: DataFrame) -> DataFrame:
    """rows, distinct rows and exact duplicate rows, from one aggregate pass."""
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    return grouped.agg(F.sum("n").cast("long").alias("rows"), F.count("*").cast("long").alias("distinct_rows")).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def key_conflicts(df: DataFrame, key: str = "customerID") -> DataFrame:
    """Normalized keys (trimmed, upper-cased) that appear on several rows.

    Rows are first reduced to distinct rows with their copy counts, so a key
    that holds a third of the table is combined on each partition before the
    shuffle.
    """
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    norm = F.upper(F.trim(F.col(key)))
    out = distinct.groupBy(norm.alias("norm_id")).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("*").cast("long").alias("distinct_rows"),
        F.count_distinct(key).cast("long").alias("spellings"),
    )
    return out.where(F.col("rows") > 1)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    NULL when fewer than two complete rows or a column is constant on them.
    """
    vals = {c: C.present_number(c) for c in columns}
    aggs = []
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = vals[a].isNotNull() & vals[b].isNotNull()
            xa, xb = F.when(both, vals[a]), F.when(both, vals[b])
            cov = F.covar_samp(xa, xb)
            den = F.stddev_samp(xa) * F.stddev_samp(xb)
            r = F.when(F.count(xa) >= 2, F.try_divide(cov, F.when(den > 0, den)))
            aggs.append(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias(f"r{i}_{j}"))
    row = df.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"r{min(i, j)}_{max(i, j)}"
            entries.append(f"'{a}', '{b}', {name}")
    n = len(entries)
    return _stack(row, n, entries, "column_name_a, column_name_b, correlation").toDF("column_a", "column_b", "correlation")


def capped_values(df: DataFrame, column: str) -> tuple[DataFrame, Fence]:
    """Present values of a column clamped to its exact interquartile fences."""
    present = df.select(C.present_number(column).alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(present, ["v"], [0.25, 0.75])["v"]
    fence = Fence(q[0], q[1])
    return present.select(clamp("v", fence.lower, fence.upper).alias("v")), fence


def histogram(values: DataFrame, spark: SparkSession) -> DataFrame:
    """Equal-width histogram of column ``v`` with an automatic bin width.

    Width is the smaller of Sturges' ``range / (log2(m) + 1)`` and
    Freedman-Diaconis' ``2 * IQR * m^(-1/3)`` (Sturges alone when IQR is 0);
    bins are ``[lower, upper)`` with the last also holding the maximum.
    Empty bins are reported with 0 rows.
    """
    stats = values.agg(F.count("v").alias("m"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    m, lo, hi = int(stats["m"]), stats["lo"], stats["hi"]
    schema = "bin int, lower double, upper double, rows long"
    if m == 0:
        return spark.createDataFrame([], schema)
    if hi == lo:
        k, width = 1, 0.0
    else:
        q = exact_quantiles(values, ["v"], [0.25, 0.75])["v"]
        iqr = q[1] - q[0]
        sturges = (hi - lo) / (math.log2(m) + 1)
        width = sturges if iqr == 0 else min(sturges, 2 * iqr * m ** (-1.0 / 3.0))
        k = max(1, math.ceil((hi - lo) / width))
        width = (hi - lo) / k
    if k == 1:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(k))
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias("rows"))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == k, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def kernel_density(values: DataFrame, spark: SparkSession, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``v`` on an even grid over [min, max].

    Bandwidth is Scott's rule ``s * m^(-1/5)``. Values are first combined into
    (value, copies); the density at every grid point is then one sum in a
    single aggregate, so no value is paired with another row.
    """
    weighted = values.groupBy("v").agg(F.count("*").alias("w"))
    stats = values.agg(F.count("v").alias("m"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.stddev_samp("v").alias("s")).collect()[0]
    m, lo, hi, s = int(stats["m"]), stats["lo"], stats["hi"], stats["s"]
    schema = "j int, x double, density double"
    if m == 0 or s is None or s == 0:
        grid = [(j, (lo if lo is not None else 0.0) + (j * ((hi - lo) / (points - 1)) if m else 0.0), None) for j in range(points)]
        return spark.createDataFrame(grid, schema)
    h = s * m ** (-0.2)
    xs = [lo + j * (hi - lo) / (points - 1) for j in range(points)]
    norm = 1.0 / (m * h * math.sqrt(2 * math.pi))
    sums = weighted.agg(
        *[F.sum(F.col("w") * F.exp(-0.5 * F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2))).alias(f"d{j}") for j, x in enumerate(xs)]
    )
    entries = [f"{j}, CAST({x!r} AS DOUBLE), d{j} * {norm!r}" for j, x in enumerate(xs)]
    return _stack(sums, points, entries, "j, x, density").select(F.col("j").cast("int"), "x", "density")


def box_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, whiskers at the last values inside the fences, and outliers."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    entries = []
    for i, c in enumerate(columns):
        v = C.present_number(c)
        q1, med, q3 = q[c]
        if q1 is None:
            entries.append(f"'{c}', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), 0L, 0L")
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        aggs += [
            F.min(F.when(v >= F.lit(lo), v)).alias(f"wl{i}"),
            F.max(F.when(v <= F.lit(hi), v)).alias(f"wh{i}"),
            F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"),
            F.count(v).alias(f"n{i}"),
        ]
        entries.append(f"'{c}', CAST({q1!r} AS DOUBLE), CAST({med!r} AS DOUBLE), CAST({q3!r} AS DOUBLE), wl{i}, wh{i}, o{i}, n{i}")
    row = df.agg(*aggs) if aggs else df.limit(1)
    return _stack(row, len(columns), entries, "column_name, q1, median, q3, whisker_low, whisker_high, outliers, values")


def schema_profile(df: DataFrame, spark: SparkSession) -> DataFrame:
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def missingness_by(df: DataFrame, by: str, missing) -> DataFrame:
    """Rows and rows with a missing value, per value of another column."""
    return df.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.count_if(missing).alias("missing"),
    )


def quality_report(df: DataFrame, key: str, number_columns: list[str]) -> DataFrame:
    """Completeness, validity and uniqueness as (check, column_name, failed, total).

    One aggregate gives every per-column count; duplicate rows and keys come
    from two grouped aggregates with map-side combine.
    """
    aggs = [F.count("*").alias("total")]
    entries = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_missing(df, c)).alias(f"m{i}"))
        entries.append(f"'missing', '{c}', m{i}")
    for i, c in enumerate(df.columns):
        if _is_string(df, c):
            aggs.append(F.count_if(C.is_blank(c)).alias(f"b{i}"))
            entries.append(f"'blank', '{c}', b{i}")
    for i, c in enumerate(df.columns):
        if c in number_columns:
            bad = F.col(c).isNotNull() & ~C.is_blank(c) & ~C.is_decimal_text(c)
            aggs.append(F.count_if(bad).alias(f"u{i}"))
            entries.append(f"'invalid_number', '{c}', u{i}")
    per_column = df.agg(*aggs).selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (check, column_name, failed)", "total"
    )
    dup = duplicate_check(df).select(
        F.lit("duplicate_rows").alias("check"), F.lit("*").alias("column_name"),
        F.col("duplicate_rows").alias("failed"), F.col("rows").alias("total"),
    )
    keys = df.groupBy(key).agg(F.count("*").alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("failed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
    )
    keyed = keys.select(F.lit("duplicate_keys").alias("check"), F.lit(key).alias("column_name"), "failed", "total")
    return per_column.select("check", "column_name", F.col("failed").cast("long"), F.col("total").cast("long")).unionByName(dup).unionByName(keyed)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows ordered by every column ascending, NULL first.

    ``orderBy(...).limit(n)`` plans as a top-k per partition, not a full sort.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)
