"""Streaming jobs end equal to their batch versions, also across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from attrition.operators.clean import silver_rows
from attrition.sources import tables, warehouse


def land(df, folder, group, order):
    firsts = df.groupBy(group).agg(F.min(order).alias("o")).orderBy("o", group).collect()
    for i, row in enumerate(firsts):
        df.where(F.col(group) == row[group]).coalesce(1).write.parquet(f"{folder}/{i:05d}")
    return len(firsts)


def test_a_replayed_batch_replaces_itself(spark):
    for batch_id, n in ((0, 3), (1, 2), (1, 2)):
        warehouse.publish_batch(spark.range(n), "test_batches", batch_id)
    assert sorted(tuple(r) for r in spark.table(warehouse.qualified(spark, "test_batches")).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
