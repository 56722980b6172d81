"""Joins that keep a very common key from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it has more than this share of the rows, so fewer than 1,000 keys are.
COMMON_SHARE = 0.001


def common_keys(rows: DataFrame, key: str, share: float = COMMON_SHARE) -> list:
    """The keys that hold more than ``share`` of ``rows``; fewer than ``1 / share`` of them."""
    counts = rows.groupBy(key).agg(F.count("*").alias("rows")).where(F.col(key).isNotNull())
    return [r[key] for r in counts.where(F.col("rows") > share * rows.count()).select(key).collect()]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, common: list) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per key.

    Rows of the ``common`` keys stay where they are: the few lookup rows they
    need go to every task. All other rows are joined by a shuffle on the key.
    """
    if not common:
        return rows.join(lookup, key)
    is_common = F.coalesce(F.col(key).isin(common), F.lit(False))
    in_place = rows.where(is_common).join(F.broadcast(lookup.where(is_common)), key)
    return rows.where(~is_common).join(lookup.where(~is_common), key).unionByName(in_place)
