"""Daily KPI view kept current from the order stream.

Two stateful queries share the feed:

* additive figures (revenue, profit, units, rows) per order day, a streaming
  aggregate in update mode.  Its state is one row per calendar day, so late
  rows of any age simply update their own day;
* distinct buyers per day: (day, buyer) pairs are de-duplicated in state
  and counted per day in update mode.  The count is exact, and a hot buyer
  adds one pair per day however many rows it sends.

Each query checkpoints its offsets and state, and its sink stores every
micro-batch as an overwritable version, so a stop and restart loses and
double-counts nothing.  The view joins the newest version of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import money, sum0
from shoplens.schemas import MONEY
from shoplens.streaming.feed import latest_versions, write_batch_version

SUMS_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("revenue", MONEY),
        T.StructField("order_count", T.LongType()),
        T.StructField("profit", MONEY),
        T.StructField("quantity", T.LongType()),
    ]
)
BUYERS_SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType()), T.StructField("customer_count", T.LongType())]
)


def start_daily_kpis(
    orders_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the two queries; returns them.

    Every (day, buyer) pair stays in state, so rows of any lateness are
    counted exactly.
    """
    dated = orders_stream.where(F.col("order_date").isNotNull())
    sums = dated.groupBy("order_date").agg(
        money(sum0("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        money(sum0("profit")).alias("profit"),
        sum0("quantity").cast("bigint").alias("quantity"),
    )
    pairs = dated.where(F.col("customer_id").isNotNull()).select("order_date", "customer_id")
    pairs = pairs.dropDuplicates(["order_date", "customer_id"])
    buyers = pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("customer_count"))
    started = []
    for name, frame in (("sums", sums), ("buyers", buyers)):
        sink = f"{out_dir}/{name}"
        writer = (
            frame.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(lambda batch, batch_id, sink=sink: write_batch_version(batch, batch_id, sink))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start())
    return started


def daily_kpis_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily KPI view."""
    sums = latest_versions(spark, f"{out_dir}/sums", ["order_date"], SUMS_SCHEMA)
    buyers = latest_versions(spark, f"{out_dir}/buyers", ["order_date"], BUYERS_SCHEMA)
    return sums.join(buyers, "order_date", "left").select(
        "order_date",
        "revenue",
        "order_count",
        F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count"),
        "profit",
        "quantity",
    )
