"""What comes before or after a row in its buyer's or visitor's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import pct
from shoplens.operators.dedupe import dedupe_orders


def with_neighbour(rows: DataFrame, key: str, day: str, order: list[str], value: Column, name: str, after: bool) -> DataFrame:
    """``rows`` with ``value`` of the next (``after``) or previous row of the same ``key`` in ``order``.

    A key's rows are sorted day by day, and only the outer row of each day meets the days around
    it, so a guest account with a large share of all rows is spread over its days.  ``value`` is
    never null and ``order`` begins with the time that ``day`` is the date of.
    """
    step, outer = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    days = rows.groupBy(key, day).agg(outer(value, F.struct(*order)).alias("_outer"))
    days = days.withColumn("_outer", step("_outer").over(Window.partitionBy(key).orderBy(day)))
    inside = step(value).over(Window.partitionBy(key, day).orderBy(*order))
    return rows.withColumn("_inside", inside).join(days, [key, day]).withColumn(name, F.coalesce("_inside", "_outer")).drop("_inside", "_outer")


def next_purchases(orders: DataFrame, days: int = 14) -> DataFrame:
    """How often each product's orders are followed by an order of which product within ``days`` days.

    Only a buyer's very next order counts as the follow-up; it may be for the same product.
    ``follow_up_pct`` is the share of all of the product's orders.
    """
    time = F.coalesce("order_timestamp", F.col("order_date").cast("timestamp_ntz"))
    known = orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    once = dedupe_orders(known.select("order_id", "customer_id", "product_id", time.alias("time"))).withColumn("day", F.to_date("time"))
    following = with_neighbour(once, "customer_id", "day", ["time", "order_id"], F.struct("time", "product_id"), "next", after=True)
    soon = F.col("next.time") <= F.col("time") + F.make_dt_interval(F.lit(days))
    pairs = following.where(soon).groupBy("product_id", F.col("next.product_id").alias("next_product_id")).agg(
        F.count(F.lit(1)).alias("follow_ups"), F.countDistinct("customer_id").alias("buyers"))
    totals = once.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return pairs.join(totals, "product_id").select("product_id", "next_product_id", "follow_ups", "buyers", pct("follow_ups", "orders").alias("follow_up_pct"))


NEXT_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, product_id, COALESCE(order_timestamp, CAST(order_date AS TIMESTAMP)) AS t
           FROM shop_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT *, LEAD(product_id) OVER w AS next_product_id, LEAD(t) OVER w AS next_t, COUNT(*) OVER (PARTITION BY product_id) AS orders
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY t, order_id))
SELECT product_id, next_product_id, COUNT(*) AS follow_ups, COUNT(DISTINCT customer_id) AS buyers,
  100.0::DOUBLE * COUNT(*) / MIN(orders) AS follow_up_pct
FROM n WHERE next_t <= t + INTERVAL 14 DAY GROUP BY 1, 2
"""


def visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Web events grouped into visits: a new one begins ``gap_minutes`` or more after a user's last event.

    Events without a user or time are left out; exact copies change nothing.
    """
    fine = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts", "event_id", (F.col("event_type") == "purchase").alias("purchase"))
    rows = fine.distinct().withColumn("day", F.to_date("ts"))
    rows = with_neighbour(rows, "user_id", "day", ["ts", "event_id", "purchase"], F.col("ts"), "before", after=False)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    rows = rows.withColumn("opens", F.when(F.col("before").isNull() | (F.col("ts") >= F.col("before") + gap), F.col("ts")))
    # the visit of a row is the last one opened: on the same day, else on an earlier one
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "day").agg(F.max("opens").alias("opened")).withColumn("opened", F.max("opened").over(earlier))
    same_day = F.max("opens").over(Window.partitionBy("user_id", "day").orderBy("ts"))
    placed = rows.withColumn("visit", same_day).join(days, ["user_id", "day"])
    return placed.groupBy("user_id", F.coalesce("visit", "opened").alias("visit_start")).agg(
        F.max("ts").alias("visit_end"), F.countDistinct("event_id").alias("event_count"),
        F.coalesce(F.bool_or("purchase"), F.lit(False)).alias("purchased"))


VISITS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM e),
v AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(DISTINCT event_id) AS event_count,
  COALESCE(bool_or(event_type = 'purchase'), false) AS purchased
FROM v GROUP BY user_id, visit
"""
