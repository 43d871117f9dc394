"""Returns matched to their orders while both arrive as streams.

An order and its return may come in either order and any time apart, so both are kept without a
time limit: stored as they come, in a folder per batch, not in the memory of the running stream.
Every batch stores the pairs that its own returns and orders complete.  Returns whose order has not
arrived show up too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import MONEY
from shoplens.streaming.feed import latest_versions, write_batch_version


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


RETURNS = _schema(return_id=T.LongType(), order_id=T.LongType(), return_date=T.DateType(), refund_amount=MONEY)
ORDERS = _schema(order_id=T.LongType(), order_date=T.DateType(), revenue=MONEY)
MATCHES = _schema(return_id=T.LongType(), order_date=T.DateType(), revenue=MONEY)


def add_changes(changes: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the returns and orders of one batch and the matches they make; running a batch again changes nothing."""

    def stored(name: str, schema: T.StructType) -> DataFrame:
        write_batch_version(changes.where(F.col("kind") == name).select(*schema.names), batch_id, f"{out_dir}/{name}")
        versions = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        rows = changes.sparkSession.read.schema(versions).parquet(f"{out_dir}/{name}").where(F.col("batch_id") <= batch_id)
        return rows.withColumnRenamed("batch_id", f"{name}_batch")

    pairs = stored("returns", RETURNS).join(stored("orders", ORDERS), "order_id")
    new = pairs.where(F.greatest("returns_batch", "orders_batch") == batch_id)
    write_batch_version(new.select(*MATCHES.names), batch_id, f"{out_dir}/matches")


def start_return_matches(returns: DataFrame, orders: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start storing the streams of ``returns`` and ``orders`` and their matches; returns the started queries."""
    changes = returns.select(F.lit("returns").alias("kind"), *RETURNS.names).unionByName(
        orders.select(F.lit("orders").alias("kind"), *ORDERS.names), allowMissingColumns=True)
    writer = changes.writeStream.option("checkpointLocation", f"{checkpoint_dir}/changes").foreachBatch(
        lambda batch, batch_id: add_changes(batch, batch_id, out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def return_matches_table(spark: SparkSession, out_dir: str, days: int = 30) -> DataFrame:
    """Every return so far with its order and a status.

    ``no_order`` without an order so far; ``too_early`` before the order's date; ``too_late`` more
    than ``days`` days after it; else ``matched``.
    """
    returns = latest_versions(spark, f"{out_dir}/returns", ["return_id"], RETURNS)
    matches = latest_versions(spark, f"{out_dir}/matches", ["return_id"], MATCHES)
    late = F.date_diff("return_date", "order_date")
    status = F.when(F.col("order_date").isNull(), "no_order").when(late < 0, "too_early").when(late > days, "too_late").otherwise("matched")
    return returns.join(matches, "return_id", "left").withColumn("status", status)


RETURN_MATCHES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, revenue FROM shop_orders)
SELECT return_id, r.order_id, return_date, refund_amount, order_date, revenue,
  CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN return_date < order_date THEN 'too_early'
       WHEN return_date - order_date > 30 THEN 'too_late' ELSE 'matched' END AS status
FROM order_returns r LEFT JOIN o ON r.order_id = o.order_id
"""
