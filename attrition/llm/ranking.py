"""The first rows of each group, where a group may hold any share of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(rows: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, with their ``rank`` from 1.

    A group is first dealt out by a hash of its rows and cut down to ``n`` in each
    part, so the task that settles the ranks reads ``n`` rows a part at most.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    for keys in (["part", group], [group]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        dealt = dealt.withColumn("rank", place).where(F.col("rank") <= n)
    return dealt.drop("part")
