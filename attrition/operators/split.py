"""Repeatable train/test splits and samples that do not depend on partitioning.

``randomSplit`` and ``sample`` draw per partition, so the same seed gives
different rows when the input is split differently. Here each row's draw
is a hash of its own values, the seed and its copy number among identical
rows, so reruns and repartitioning give the same result and exact copies
are still drawn independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators.quantiles import order_statistics
from attrition.sources.tables import keep


def with_copy_number(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Number identical rows 1..c without a window over a hot group.

    Identical rows are combined into (row, copies) by an aggregate, then
    expanded again. Output rows equal the input rows, plus ``_copy``.
    """
    cols = columns or df.columns
    grouped = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    return grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))


def row_draw(columns: list[str], seed: int, tag: str = "row") -> Column:
    """Uniform [0, 1) draw of a row from its values and copy number."""
    return C.unit_uniform(*[F.col(c) for c in columns], F.col("_copy"), seed=seed, tag=tag)


def row_hash(columns: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], F.col("_copy"))


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row, each copy on its own, kept with ``fraction``."""
    cols = df.columns
    return with_copy_number(df).where(row_draw(cols, seed, "sample") < F.lit(fraction)).select(*cols)


def split_random(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' with probability ``test_fraction``, row by row."""
    cols = df.columns
    draw = row_draw(cols, seed, "split")
    return with_copy_number(df).withColumn(
        "split", F.when(draw < F.lit(test_fraction), "test").otherwise("train")
    ).drop("_copy")


def hash_split(key: str, seed: int = 42, test_from: int = 80) -> Column:
    """'test' when the key's md5 bucket (mod 100) is ``test_from`` or more."""
    return F.when(C.hash_bucket(key, seed) >= test_from, "test").otherwise("train")


def split_exact(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` with exactly ``ceil(test_fraction * n)`` test rows.

    Rows get a 64-bit hash; the test rows are those at or below the hash at
    rank ``ceil(test_fraction * n) - 1``, found by distributed selection (a
    few histogram passes), so no global sort or single-task rank is needed.
    """
    keyed = keep(with_copy_number(df).withColumn("_h", row_hash(df.columns, seed)))
    hashes = keyed.select("_h")  # scanned once per selection pass
    target = math.ceil(test_fraction * hashes.count() - 1e-9)
    if target > 0:
        _, stats = order_statistics(hashes, {"_h": [target - 1]})
        is_test = F.col("_h") <= F.lit(stats[("_h", target - 1)])
    else:
        is_test = F.lit(False)
    return keyed.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_copy", "_h")
