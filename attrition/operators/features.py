"""Feature selection, category indexing, one-hot blocks, scaling, assembling.

Feature steps are Spark ML stages: an indexer and one-hot encoder for text
columns, ``NumberScaler`` for numeric ones, and an assembler. Together with a
classifier they form one pipeline that can be saved and loaded. One-hot blocks
stay sparse vectors, so a column may have as many values as its indexer can
hold; ``slots`` shows the features as a plain array where a table needs one.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column choices of the three feature presets, over silver column names.
PRODUCTION_EXCLUDED_STRINGS = [
    "customerid", "gender", "partner", "dependents", "phoneservice", "multiplelines",
    "onlinebackup", "deviceprotection", "streamingtv", "streamingmovies",
]
PRODUCTION_EXCLUDED_NUMBERS = ["churn", "totalcharges"]
NOTEBOOK_EXCLUDED_STRINGS = ["customerid", "streamingmovies", "deviceprotection", "streamingtv", "paymentmethod"]
ALL_EXCLUDED_STRINGS = ["customerid"]
ALL_EXCLUDED_NUMBERS = ["churn"]


def select_features(schema: T.StructType, preset: str) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns of a silver schema for a preset."""
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType))]
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if preset == "production":
        return [c for c in strings if c not in PRODUCTION_EXCLUDED_STRINGS], [c for c in numbers if c not in PRODUCTION_EXCLUDED_NUMBERS]
    if preset == "spark_notebook":
        return [c for c in strings if c not in NOTEBOOK_EXCLUDED_STRINGS], doubles
    if preset == "all":
        return [c for c in strings if c not in ALL_EXCLUDED_STRINGS], [c for c in numbers if c not in ALL_EXCLUDED_NUMBERS]
    raise ValueError(f"unknown preset {preset!r}")


def feature_selection_rows(schema: T.StructType, presets: list[str]) -> list[tuple]:
    position = {f.name: i + 1 for i, f in enumerate(schema.fields)}
    rows = []
    for p in presets:
        cats, nums = select_features(schema, p)
        rows += [(p, c, "categorical", position[c]) for c in cats]
        rows += [(p, c, "numeric", position[c]) for c in nums]
    return rows


def value_index(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Frequency index per column: most rows first, ties by value; NULL gets k.

    ``columns`` maps the reported name to the source column. One unpivot and
    one aggregate for all columns; the window then runs over each column's
    distinct values only.
    """
    entries = ", ".join(f"'{name}', `{src}`" for name, src in columns.items())
    long = df.selectExpr(f"stack({len(columns)}, {entries}) as (column_name, value)")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("present"), F.desc("rows"), F.asc("value"))
    k = F.sum(F.col("present").cast("int")).over(Window.partitionBy("column_name"))
    ranked = counts.withColumn("present", F.col("value").isNotNull()).withColumn("pos", F.row_number().over(w) - 1)
    return ranked.select(
        "column_name", "value", F.when(F.col("present"), F.col("pos")).otherwise(k).cast("int").alias("index"), "rows"
    )


class _ScalerParams(HasInputCols, HasOutputCols):
    centre = Param(Params._dummy(), "centre", "subtract the mean and divide by the population deviation", TypeConverters.toBoolean)
    fill = Param(Params._dummy(), "fill", "put the mean in place of NULL and NaN", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(centre=True, fill=False)


class NumberScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Numeric columns as doubles, standardized if ``centre``, gaps filled with the mean if ``fill``.

    Means and deviations skip NULL and NaN. A column whose values are all equal
    becomes 0.0 when centred. A column without any value counts as 0 throughout.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, centre=True, fill=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> NumberScalerModel:
        aggregates = []
        for c in self.getInputCols():
            value = F.nanvl(F.col(c).cast("double"), F.lit(None))
            aggregates += [F.avg(value), F.stddev_pop(value)]
        row = [x or 0.0 for x in df.agg(*aggregates).first()] if aggregates else []
        return self._copyValues(NumberScalerModel(means=row[::2], deviations=row[1::2]))


class NumberScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ``NumberScaler``."""

    means = Param(Params._dummy(), "means", "mean of each column", TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "population standard deviation of each column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, means=None, deviations=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled = {}
        fitted = zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault("means"), self.getOrDefault("deviations"), strict=True)
        for source, out, mean, deviation in fitted:
            x = F.col(source).cast("double")
            if self.getOrDefault("fill"):
                x = F.coalesce(F.nanvl(x, F.lit(None)), F.lit(mean))
            if self.getOrDefault("centre"):
                x = (x - mean) / deviation if deviation else x * 0.0
            scaled[out] = x
        return df.withColumns(scaled)


def one_hot_stages(columns: list[str], order: str = "alphabetAsc") -> list:
    """Sparse one-hot blocks ``<column>_hot``, slots in ``order``; NULL and unseen values give zeros.

    The indexer puts those in a slot of their own behind the others, which the encoder drops.
    """
    if not columns:
        return []
    indexed = [f"{c}_index" for c in columns]
    return [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep", stringOrderType=order),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_hot" for c in columns]),
    ]


def encoder(categorical: list[str], numeric: list[str], centre: bool = False, fill: bool = False) -> Pipeline:
    """One-hot blocks ``<column>_hot`` and numbers ``<column>_number``."""
    numbers = NumberScaler(inputCols=numeric, outputCols=[f"{c}_number" for c in numeric], centre=centre, fill=fill)
    return Pipeline(stages=[*one_hot_stages(categorical), numbers])


def feature_pipeline(categorical: list[str], numeric: list[str], unit_variance: bool = False) -> Pipeline:
    """A ``features`` vector for learners: one-hot blocks in order, then the numbers, without gaps.

    The numbers are standardized; with ``unit_variance`` every slot is instead
    divided by its sample standard deviation, and nothing is subtracted.
    """
    inputs = [f"{c}_hot" for c in categorical] + [f"{c}_number" for c in numeric]
    stages = encoder(categorical, numeric, centre=not unit_variance, fill=True).getStages()
    if not unit_variance:
        return Pipeline(stages=[*stages, VectorAssembler(inputCols=inputs, outputCol="features")])
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=inputs, outputCol="assembled"), StandardScaler(inputCol="assembled", outputCol="features")])


def slot_sources(fitted: PipelineModel) -> list[tuple[str, str]]:
    """(slot name, source column) of every feature slot, in order: ``column=value`` or the numeric column."""
    slots = []
    for stage in fitted.stages:
        if isinstance(stage, StringIndexerModel):
            for column, labels in zip(stage.getInputCols(), stage.labelsArray, strict=True):
                slots += [(f"{column}={label}", column) for label in labels]
        elif isinstance(stage, NumberScalerModel):
            slots += [(c, c) for c in stage.getInputCols()]
    return slots


def slots(categorical: list[str], numeric: list[str]) -> Column:
    """The columns that ``encoder`` made as one array, in which a missing number stays missing."""
    return F.concat(*[vector_to_array(f"{c}_hot") for c in categorical], F.array(*[f"{c}_number" for c in numeric]))


def zscore(df: DataFrame, columns: dict[str, str]) -> dict[str, Column]:
    """(x - mean) / population sd per column; 0.0 when sd is 0, gaps kept."""
    aggs = []
    srcs = list(columns.values())
    for i, c in enumerate(srcs):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, (name, c) in enumerate(columns.items()):
        x = F.col(c).cast("double")
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if mean is None:
            out[name] = x
        elif not sd:
            out[name] = F.when(x.isNull() | F.isnan(x), x).otherwise(F.lit(0.0))
        else:
            out[name] = (x - F.lit(mean)) / F.lit(sd)
    return out
