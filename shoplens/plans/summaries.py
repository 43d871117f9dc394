"""Stored daily summaries of the orders, and trends answered from them alone.

A day's summary holds a theta sketch of its buyers and a KLL sketch of its order values.  Sketches
of several days merge, so any range of days is answered without reading an order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dedupe import dedupe_orders
from shoplens.sources.files import read_parquet_if_exists
from shoplens.streaming.feed import latest_versions, write_batch_version

# 2**13 buyers are kept per sketch: a standard error of about 1.1%
BUYERS_LOG = 13
# a rank error of about 0.4%
VALUES_K = 800
SUMMARY = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("digest", T.StringType()),
    T.StructField("buyers", T.BinaryType()), T.StructField("order_values", T.BinaryType()),
])


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary of each day."""
    return latest_versions(spark, folder, ["order_date"], SUMMARY)


def update_summaries(orders: DataFrame, folder: str) -> DataFrame:
    """Summarise the days that are new or have other rows than before; returns all stored summaries.

    Rows sent again change nothing.  Every update adds one folder with the changed days only.
    """
    spark = orders.sparkSession
    rows = orders.where("order_date IS NOT NULL").select("order_id", "order_date", "customer_id", "revenue")
    marks = F.sum(F.xxhash64("order_id", "customer_id", "revenue").cast("decimal(38,0)"))
    digests = rows.groupBy("order_date").agg(F.concat_ws("|", F.count(F.lit(1)), marks).alias("digest"))
    changed = digests.join(daily_summaries(spark, folder).select("order_date", "digest"), ["order_date", "digest"], "left_anti")
    summaries = dedupe_orders(rows.join(changed.select("order_date"), "order_date", "left_semi")).groupBy("order_date").agg(
        F.theta_sketch_agg("customer_id", BUYERS_LOG).alias("buyers"),
        F.kll_sketch_agg_double(F.col("revenue").cast("double"), VALUES_K).alias("order_values"),
    )
    stored = read_parquet_if_exists(spark, folder, T.StructType([*SUMMARY.fields, T.StructField("batch_id", T.LongType())]))
    last = stored.agg(F.max("batch_id")).first()[0] if stored is not None else None
    write_batch_version(summaries.join(changed, "order_date").select(*SUMMARY.names), 0 if last is None else last + 1, folder)
    return daily_summaries(spark, folder)


def active_buyers_trend(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day, estimates over the ``days`` days up to it.

    ``active_buyers`` bought in this window and ``kept_buyers`` also in the one before;
    ``median_revenue`` is the median order value.  The windows run over one row per day, so their
    work is bounded by the calendar.
    """
    bounds = F.sequence(F.min("order_date"), F.max("order_date"))
    spine = summaries.agg(F.explode(bounds).alias("order_date"))
    by_day = Window.orderBy(F.unix_date("order_date"))
    now, before = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)
    merged = spine.join(summaries, "order_date", "left").select(
        F.col("order_date").alias("day"),
        F.theta_union_agg("buyers", BUYERS_LOG).over(now).alias("now"),
        F.theta_union_agg("buyers", BUYERS_LOG).over(before).alias("before"),
        F.kll_merge_agg_double("order_values", VALUES_K).over(now).alias("order_values"),
    )
    some = F.kll_sketch_get_n_double("order_values") > 0
    return merged.select(
        "day",
        F.coalesce(F.theta_sketch_estimate("now"), F.lit(0)).cast("double").alias("active_buyers"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("double").alias("kept_buyers"),
        F.when(some, F.kll_sketch_get_quantile_double("order_values", F.lit(0.5))).alias("median_revenue"),
    )
