"""Connected components of a link table, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.storage import save


def _relink(links: DataFrame, keep) -> DataFrame:
    """Link each node's neighbours, picked by ``keep``, to the smallest id among them and the node."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    joined = links.join(lowest, "node")
    return joined.where(keep).select(F.col("other").alias("a"), F.col("lowest").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest id it knows. Groups become stars within a number of rounds
    that grows with the logarithm of their size, whatever their shape. Links
    never leave the executors; only a count and a checksum reach the driver.
    """
    links = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = mark
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = _relink(both, F.col("other") > F.col("node")).distinct()
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _relink(down, F.lit(True)).unionByName(
            down.groupBy("node").agg(F.min("other").alias("b")).select(F.col("node").alias("a"), "b")
        )
        links = save(small.where("a <> b").distinct(), "links")
