"""Churn classifiers on Spark ML, fitted and applied without leaving Spark.

A fitted model is one pipeline from cleaned customer rows to a churn
probability: encoders, scaler and classifier, saved and loaded together.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import smote
from attrition.sources.tables import checkpoint_root, keep

# Spark's trees are limited to depth 30; "unbounded" trees use that limit.
DEEP = 30
# rows that a learner holds in one task
PART_ROWS = 100_000
# values of a slot that a tree learner tells apart, Spark's default for ``maxBins``
BINS = 32
# groups of alike rows in one partition; boosting runs hundreds of short steps over them
PART_GROUPS = 25_000


@dataclass
class ModelSpec:
    kind: str  # "logistic", "forest" or "boosted"
    params: dict

    def estimator(self, label: str, weight: str | None = None):
        common = {"featuresCol": "features", "labelCol": label}
        if weight:
            common["weightCol"] = weight
        if self.kind == "logistic":
            return LogisticRegression(**common, **self.params)
        if self.kind == "forest":
            return RandomForestClassifier(**common, **self.params)
        if self.kind == "boosted":
            return GBTClassifier(**common, **self.params)
        raise ValueError(f"unknown model kind {self.kind!r}")


LOGISTIC_PLAIN = ModelSpec("logistic", {"maxIter": 100, "regParam": 0.0})
FOREST_SMALL = ModelSpec("forest", {"numTrees": 20, "maxDepth": 5, "seed": 42})
# Deep trees grow many nodes per level; a larger node batch and cached node
# ids cut the number of passes over the data without changing the trees.
FOREST_DEEP = ModelSpec(
    "forest",
    {"numTrees": 100, "maxDepth": DEEP, "featureSubsetStrategy": "sqrt", "seed": 42, "maxMemoryInMB": 1024, "cacheNodeIds": True},
)
BOOSTED = ModelSpec("boosted", {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 42, "lossType": "logistic"})


def l2_logistic(rows: int, c: float = 1.0) -> ModelSpec:
    """L2 logistic regression with inverse strength C on the summed log-loss.

    Spark minimizes the mean log-loss plus ``regParam / 2 * |w|^2``; dividing
    the summed objective by ``C * n`` gives ``regParam = 1 / (C * n)``. The
    penalty applies to the raw coefficients, so standardization is off.
    """
    return ModelSpec("logistic", {"maxIter": 100, "regParam": 1.0 / (c * rows), "elasticNetParam": 0.0, "standardization": False})


def spread(df: DataFrame) -> DataFrame:
    """A scan's rows dealt over all cores, or ``df`` as it is where they are already."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def in_small_parts(df: DataFrame) -> DataFrame:
    """``df`` in partitions of about ``PART_ROWS`` rows, or as it is where those are no larger.

    Learners keep each partition in memory whole, and a scan's partitions may hold many rows.
    """
    parts = math.ceil(df.count() / PART_ROWS)
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df


def as_arrays(encoded: DataFrame) -> DataFrame:
    return encoded.select("churn", vector_to_array("features").alias("features"))


def balanced(encoded: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """(churn, features) with synthetic minority rows, ready for any learner."""
    out = smote.smote(as_arrays(encoded), "churn", "features", k, seed)
    return in_small_parts(keep(out.select("churn", array_to_vector("features").alias("features"))))


def slot_values(rows: DataFrame) -> list[np.ndarray]:
    """Up to ``BINS`` values of each slot of ``features`` arrays: its quantiles, with the least and the greatest value."""
    first = rows.select(F.size("features")).first()
    slots = {f"slot{i}": F.col("features")[i] for i in range(first[0] if first else 0)}
    values = dict.fromkeys(slots, np.array([0.0, 1.0]))
    if slots:
        flags = rows.agg(*[F.bool_and(slot.isin(0.0, 1.0)).alias(name) for name, slot in slots.items()]).first()
        others = [name for name in slots if not flags[name]]
        found = rows.select(*[slots[name].alias(name) for name in others]).approxQuantile(others, np.linspace(0, 1, BINS).tolist(), 0.002)
        values |= {name: np.unique(v) for name, v in zip(others, found, strict=True)}
    return list(values.values())


def alike_as_one(rows: DataFrame, real: DataFrame) -> DataFrame:
    """(churn, features, weight): rows that boosted trees can't tell apart as one, with their number as ``weight``.

    Every slot takes the nearest of the ``slot_values`` of ``real``. A tree splits halfway
    between two values, so rows and their rounded copies fall on the same side. The number of
    groups is bounded by the categories and ``BINS``, however many customers there are.
    """
    values = slot_values(real)
    halfway = [(v[1:] + v[:-1]) / 2 for v in values]

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(values))
            near = np.column_stack([v[np.searchsorted(h, slots[:, i])] for i, (v, h) in enumerate(zip(values, halfway, strict=True))])
            ends = np.arange(0, near.size + 1, len(values), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("churn"), pa.ListArray.from_arrays(ends, near.ravel())], names=["churn", "features"])

    pairs = rows.select("churn", "features")
    groups = pairs.mapInArrow(rounded, pairs.schema).groupBy("churn", "features").agg(F.count("*").cast("double").alias("weight"))
    groups = keep(groups.select("churn", array_to_vector("features").alias("features"), "weight"))
    return groups.repartition(max(1, math.ceil(groups.count() / PART_GROUPS)))


def balanced_for_boosting(encoded: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """The rows of ``balanced``, alike ones as one: (churn, features, weight)."""
    rows = as_arrays(encoded)
    return alike_as_one(smote.smote(rows, "churn", "features", k, seed), rows)


def for_forest(rows: DataFrame, real: DataFrame) -> DataFrame:
    """(churn, features, weight) for deep trees: ``rows``, or alike ones as few where there are more than ``PART_ROWS``.

    ``real`` gives the values that slots are rounded to. A forest draws rows anew for each tree, and an
    entry is drawn whole. So none stands for more than its share of ``PART_ROWS`` draws, and rare rows are still drawn singly.
    """
    count = rows.count()
    if count <= PART_ROWS:
        return rows.select("churn", "features", F.lit(1.0).alias("weight"))
    groups = alike_as_one(as_arrays(rows), as_arrays(real))
    entries = F.ceil(F.col("weight") / math.ceil(count / PART_ROWS)).cast("int")
    return groups.select("churn", "features", F.explode(F.array_repeat(F.col("weight") / entries, entries)).alias("weight"))


def fit(train: DataFrame, spec: ModelSpec, label: str = "churn", weight: str | None = None):
    """Fit a classifier on the ``features`` vectors of ``train``.

    A logistic model or forest just fitted holds on to its training table and through
    it to the session, which can't be sent to executors once it has observed a write.
    A forest's copy doesn't, nor does a logistic model read back from disk.
    """
    data = train.select("features", F.col(label).cast("double").alias(label), *([weight] if weight else []))
    model = spec.estimator(label, weight).fit(data)
    if spec.kind != "logistic":
        return model.copy()
    path = f"{checkpoint_root(train.sparkSession)}/models/{uuid.uuid4().hex}"
    model.write().save(path)
    return type(model).load(path)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 4) -> list:
    """``work`` on every item, some at a time, as a single fit leaves much of a cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        return [s.result() for s in started]


def joined(steps: PipelineModel, classifier) -> PipelineModel:
    """Feature steps and the classifier fitted on their output as one pipeline."""
    return PipelineModel([*steps.stages, classifier])


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the ``probability`` of churn = 1 and the more probable class as ``prediction``."""
    return model.transform(rows).select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def at_threshold(probability: str, threshold: float):
    """1 when probability >= threshold, else 0."""
    return (F.col(probability) >= F.lit(threshold)).cast("int")
