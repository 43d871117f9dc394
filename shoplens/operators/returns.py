"""Return rates, reasons and open return windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, pct, shift_time, sum0


def return_rate_by_category(orders: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: distinct orders, distinct returned orders, the
    share returned, and refunds and fees of those returns.

    Orders are reduced to one row per order id (re-sent copies collapse) and
    returns to one row per order id before they meet, so a twice-returned
    order counts once in the rate while both refunds are summed.  Returns of
    unknown orders and orders of unknown products drop out.
    """
    order_rows = (
        orders.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.first("product_id").alias("product_id"))
    )
    returned = returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        sum0("refund_amount").alias("refunds"), sum0("restocking_fee").alias("fees")
    )
    per_product = (
        order_rows.join(returned, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("refunds").alias("returned"),
            F.sum("refunds").alias("refunds"),
            F.sum("fees").alias("fees"),
        )
    )
    dim = products.select("product_id", "category").where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
    return (
        per_product.join(dim, "product_id")
        .groupBy("category")
        .agg(
            sum0("orders").cast("bigint").alias("orders"),
            sum0("returned").cast("bigint").alias("returned_orders"),
            money(sum0("refunds")).alias("refund_total"),
            money(sum0("fees")).alias("fee_total"),
        )
        .withColumn("return_rate_pct", pct("returned_orders", "orders"))
    )


RETURN_RATE_BY_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_id FROM shop_orders WHERE product_id IS NOT NULL),
r AS (SELECT order_id, COALESCE(SUM(refund_amount), 0) AS refunds, COALESCE(SUM(restocking_fee), 0) AS fees
      FROM order_returns GROUP BY order_id),
j AS (SELECT p.category, o.order_id, r.order_id AS returned, r.refunds, r.fees
      FROM o JOIN shop_products p ON o.product_id = p.product_id LEFT JOIN r ON o.order_id = r.order_id
      WHERE p.category IS NOT NULL)
SELECT category, COUNT(*) AS orders, COUNT(returned) AS returned_orders,
  CAST(COALESCE(SUM(refunds), 0) AS DECIMAL(18,2)) AS refund_total,
  CAST(COALESCE(SUM(fees), 0) AS DECIMAL(18,2)) AS fee_total,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(returned) AS DOUBLE) / COUNT(*) * 100.0 ELSE 0.0 END AS return_rate_pct
FROM j GROUP BY category
"""



def returns_by_reason_normalized(returns: DataFrame) -> DataFrame:
    """Return rows, refunds, fees and share of all return rows per reason,
    with spelling variants folded together: the reason is lower-cased, its
    surrounding white space dropped and inner runs of spaces or other
    separators turned into one underscore ("Changed Mind" -> changed_mind).
    Null reasons form one row with a null reason."""
    reason = F.regexp_replace(F.lower(F.regexp_replace(F.col("reason"), r"^\s+|\s+$", "")), r"[^a-z0-9]+", "_")
    per_reason = returns.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("return_count"),
        money(sum0("refund_amount")).alias("refund_total"),
        money(sum0("restocking_fee")).alias("fee_total"),
    )
    total = returns.agg(F.count(F.lit(1))).scalar()
    return per_reason.withColumn("return_share_pct", pct("return_count", total))


RETURNS_BY_REASON_NORMALIZED_SQL = """
WITH r AS (
  SELECT regexp_replace(lower(trim(reason, ' \t\n\r')), '[^a-z0-9]+', '_', 'g') AS reason, refund_amount, restocking_fee
  FROM order_returns),
g AS (SELECT reason, COUNT(*) AS return_count,
             CAST(COALESCE(SUM(refund_amount), 0) AS DECIMAL(18,2)) AS refund_total,
             CAST(COALESCE(SUM(restocking_fee), 0) AS DECIMAL(18,2)) AS fee_total FROM r GROUP BY reason)
SELECT reason, return_count, refund_total, fee_total,
  CAST(return_count AS DOUBLE) / (SELECT COUNT(*) FROM order_returns) * 100.0 AS return_share_pct
FROM g
"""


def open_return_windows(
    orders: DataFrame, returns: DataFrame, as_of: str = "2025-12-31 00:00:00", days: int = 30, hours: int = 0
) -> DataFrame:
    """Orders placed by ``as_of`` whose return window is still open then, with
    the moment it closes.  Returned orders and orders without a time or an id
    are left out; an order that was sent twice counts once."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    placed = F.col("order_timestamp").cast("timestamp_ntz")
    return (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", placed.alias("order_timestamp"), shift_time(placed, days, hours).alias("closes_at"), "revenue")
        .where((F.col("order_timestamp") <= moment) & (F.col("closes_at") > moment))
        .dropDuplicates(["order_id"])
        .join(returns.select("order_id"), "order_id", "left_anti")
    )


OPEN_RETURN_WINDOWS_SQL = """
SELECT DISTINCT order_id, order_timestamp, order_timestamp + INTERVAL 30 DAY AS closes_at, revenue
FROM shop_orders
WHERE order_timestamp <= TIMESTAMP '2025-12-31 00:00:00'
  AND order_timestamp + INTERVAL 30 DAY > TIMESTAMP '2025-12-31 00:00:00'
  AND order_id NOT IN (SELECT order_id FROM order_returns WHERE order_id IS NOT NULL)
"""
