"""Table preparation: pricing order lines, calendar grids, exact-size samples
and return records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, round_money
from shoplens.operators.ranking import rank_with_running_total
from shoplens.operators.timepoint import parse_date


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and profit of each order line from catalogue prices.

    One row per (order row, product row) pair of equal product id.  The
    catalogue side is broadcast by the planner when its measured size allows;
    a skewed product is split by the adaptive skew-join handling otherwise.
    """
    prices = products.select("product_id", "selling_price", "cost_price").where(
        F.col("product_id").isNotNull()
    )
    q = F.col("quantity").cast("decimal(20,0)")
    revenue = money(F.col("selling_price") * q)
    cost = money(F.col("cost_price") * q)
    return (
        orders.select("order_id", "product_id", "quantity")
        .join(prices, "product_id")
        .select(
            "order_id",
            "product_id",
            "quantity",
            revenue.alias("priced_revenue"),
            cost.alias("priced_cost"),
            money(revenue - cost).alias("priced_profit"),
        )
    )


PRICE_ORDERS_SQL = """
SELECT o.order_id, o.product_id, o.quantity,
  CAST(p.selling_price * o.quantity AS DECIMAL(18,2)) AS priced_revenue,
  CAST(p.cost_price * o.quantity AS DECIMAL(18,2)) AS priced_cost,
  CAST(p.selling_price * o.quantity - p.cost_price * o.quantity AS DECIMAL(18,2)) AS priced_profit
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
"""


def date_grid(keys: DataFrame, start, end, step_days: int = 1, date_col: str = "grid_date") -> DataFrame:
    """Every (date, key row) pair of an inclusive date spine and the rows of
    ``keys`` (for example distinct channels or product ids).

    Each key row expands its own spine with ``sequence``, so no join is
    planned; the spine length is bounded by the calendar.
    """
    start_d, end_d = parse_date(start), parse_date(end)
    if step_days < 1:
        raise ValueError("step_days must be at least 1")
    if start_d > end_d:
        return keys.select(F.lit(None).cast("date").alias(date_col), *keys.columns).limit(0)
    spine = F.sequence(F.lit(start_d), F.lit(end_d), F.make_dt_interval(F.lit(step_days)))
    return keys.select(F.explode(spine).alias(date_col), *keys.columns)


def calendar_grid(
    marketing: DataFrame,
    start="2024-01-01",
    end="2025-12-31",
    step_days: int = 1,
) -> DataFrame:
    """Every (date, channel) pair of an inclusive date spine and the distinct
    channel texts of the marketing table (compared exactly)."""
    channels = marketing.select("channel").where(F.col("channel").isNotNull()).distinct()
    return date_grid(channels, start, end, step_days)


def calendar_grid_sql(start: str = "2024-01-01", end: str = "2025-12-31", step_days: int = 1) -> str:
    return f"""
SELECT CAST(d AS DATE) AS grid_date, c.channel
FROM (SELECT DISTINCT channel FROM marketing_spend WHERE channel IS NOT NULL) c,
     generate_series(DATE '{start}', DATE '{end}', INTERVAL {step_days} DAY) g(d)
"""


CALENDAR_GRID_SQL = calendar_grid_sql()


def sample_orders(orders: DataFrame, fraction: float = 0.05, cap: int | None = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(cap, floor(n * fraction))`` distinct orders, n the number of
    distinct order ids, chosen by the smallest seeded hash of the order id.

    The hash depends only on the seed and the id, so the sample does not
    depend on partitioning and any order can be chosen.  A capped sample is a
    top-k, one without a cap uses the bucketed global rank.
    """
    distinct = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.first("order_date").alias("order_date"), F.first("revenue").alias("revenue")
    )
    n = distinct.agg(F.count(F.lit(1))).scalar()
    size = F.floor(n * F.lit(float(fraction)))
    if cap is not None:
        size = F.least(size, F.lit(cap))
    keyed = distinct.withColumn("_h", F.xxhash64(F.lit(seed), F.col("order_id")))
    if cap is not None:
        top = keyed.orderBy("_h", "order_id").limit(cap)
        ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy("_h", "order_id")))
    else:
        ranked = rank_with_running_total(
            keyed.withColumn("_v", -F.col("_h").cast("decimal(20,0)")), "order_id", "_v", "_rank", None
        )
    return ranked.where(F.col("_rank") <= size).select("order_id", "order_date", "revenue")


def derive_returns(requests: DataFrame, orders: DataFrame, end_date="2025-12-31") -> DataFrame:
    """Return records from requests ``(order_id, lag_days, fee_rate)``.

    Each request meets its order (one row per distinct order id; unknown ids
    drop out): the return date is the order date plus the lag, requests dated
    after ``end_date`` are dropped, the refund is the order revenue and the
    fee is revenue times rate rounded to cents, halves to even.
    """
    end_d = parse_date(end_date) or dt.date(2025, 12, 31)
    distinct = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.first("order_date").alias("order_date"), F.first("revenue").alias("revenue")
    )
    return (
        requests.join(distinct, "order_id")
        .withColumn("return_date", F.date_add("order_date", F.col("lag_days").cast("int")))
        .where(F.col("return_date") <= F.lit(end_d))
        .select(
            F.col("order_id").alias("return_id"),
            "order_id",
            "return_date",
            F.col("revenue").alias("refund_amount"),
            money(round_money(F.col("revenue") * F.col("fee_rate").cast("decimal(10,4)"))).alias("restocking_fee"),
        )
    )
