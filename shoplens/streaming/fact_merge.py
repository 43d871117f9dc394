"""Merging arriving order batches into the fact table by order number.

Each micro-batch of the order feed is reduced to one row per order id and
stored as its own version folder (``batch_id=<n>``, overwritten on replay).
The fact table is, per order id, the row of the newest batch: an unknown id
inserts and a known id replaces.  The stream's checkpoint records which
batches are merged, so a restart resumes after the last merged batch, and
replaying a batch rewrites the same version.  ``compact`` folds all versions
into one snapshot when the version count grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import money
from shoplens.schemas import ORDERS_SCHEMA
from shoplens.streaming.feed import latest_versions, write_batch_version


def start_fact_merge(orders_stream: DataFrame, versions_dir: str, checkpoint_dir: str, available_now: bool = True):
    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch.dropDuplicates(["order_id"]), batch_id, versions_dir)

    writer = (
        orders_stream.where(F.col("order_id").isNotNull())
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def merged_fact(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The merged fact: newest row per order id plus ``net_revenue``."""
    rows = latest_versions(spark, versions_dir, ["order_id"], ORDERS_SCHEMA)
    return rows.withColumn("net_revenue", money(F.col("revenue") - F.col("discount")))


def compact(spark: SparkSession, versions_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current merged rows as one snapshot and return it."""
    latest_versions(spark, versions_dir, ["order_id"], ORDERS_SCHEMA).write.mode("overwrite").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


INCREMENTAL_FACT_SQL = """
SELECT DISTINCT *, CAST(revenue - discount AS DECIMAL(18,2)) AS net_revenue FROM shop_orders
"""
