"""Order rows and revenue per one-hour event-time window from the order stream.

Event time is ``order_timestamp``.  The state holds one row per one-hour
window, so it grows with the calendar (24 rows a day), never with the data
volume; no watermark is set and a row of any lateness still updates its
window, so nothing is dropped.  The query runs in update mode into an idempotent versioned
sink, so every window is current after each micro-batch and a restart from
the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import money, sum0
from shoplens.functions.calendar import instant_to_wall_clock, wall_clock_to_instant
from shoplens.schemas import MONEY
from shoplens.streaming.feed import latest_versions, write_batch_version

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("revenue", MONEY),
    ]
)


def start_hourly_orders(
    orders_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    events = orders_stream.where(F.col("order_timestamp").isNotNull()).withColumn(
        "event_time", wall_clock_to_instant("order_timestamp")
    )
    hourly = events.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("order_count"), money(sum0("revenue")).alias("revenue")
    ).select(instant_to_wall_clock("window.start").alias("window_start"), "order_count", "revenue")
    writer = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch_version(batch, batch_id, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def hourly_orders_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_versions(spark, out_dir, ["window_start"], HOURLY_SCHEMA)


HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', order_timestamp) AS window_start, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY 1
"""
