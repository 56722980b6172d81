"""Published tables, which the session's catalog manages and Spark's own writers replace.

A rerun replaces a table's rows in place, so one copy stays on disk. A job that
stopped while writing leaves the table for the next run to fill: the overwrite
first clears whatever the stopped one left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.tables import lake_root

DATABASE = "attrition"


def qualified(spark: SparkSession, name: str) -> str:
    """The table's full name; its database is made where it is missing.

    A session without a metastore forgets its tables when it ends, so each such
    application keeps its own folder.
    """
    if not spark.catalog.databaseExists(DATABASE):
        folder = lake_root(spark)
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            folder += f"/{spark.sparkContext.applicationId}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{folder}'")
    return f"{DATABASE}.{name}"


def _layout(df: DataFrame) -> list[tuple]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _ready(df: DataFrame, table: str, fmt: str, options: dict[str, str], partition: list[str]) -> None:
    """Make ``table`` with the columns of ``df``, unless it has them."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table) or _layout(spark.table(table)) != _layout(df):
        writer = spark.createDataFrame([], df.schema).write.format(fmt).options(**options).mode("overwrite")
        (writer.partitionBy(*partition) if partition else writer).saveAsTable(table)


def publish(df: DataFrame, name: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace the rows of table ``name`` with ``df`` and return the table.

    ``df`` must not read the table that it replaces.
    """
    table = qualified(df.sparkSession, name)
    _ready(df, table, fmt, options or {}, [])
    df.write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


def publish_batch(batch: DataFrame, name: str, batch_id: int) -> None:
    """Add a micro-batch to table ``name``; a batch that is written again replaces itself.

    The table has a partition ``batch`` for each.
    """
    table = qualified(batch.sparkSession, name)
    rows = batch.withColumn("batch", F.lit(batch_id).cast("long"))
    _ready(rows, table, "parquet", {"partitionOverwriteMode": "dynamic"}, ["batch"])
    rows.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)


def location(spark: SparkSession, name: str) -> str:
    """The folder of table ``name``."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, name)}")
    return details.where("col_name = 'Location'").first()["data_type"]
