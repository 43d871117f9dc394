"""Date-sliced report queries: the header, the default range and the panels.

Each panel takes the orders already cut to a date range by
``slice_dates``; the range is a plain ``order_date`` predicate, so it reaches
the Parquet scan and skips row groups of a date-clustered fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    day_type,
    format_dollars,
    format_value,
    money_sum,
    month_start,
    pct,
    round_money,
    safe_ratio,
    year_month,
)
from shoplens.operators import aggregates as A
from shoplens.operators.ranking import top_k


def kpi_summary(orders: DataFrame) -> DataFrame:
    """One row: revenue, order rows, average order value, distinct buyers, profit, margin."""
    return orders.agg(
        money_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        money_sum("profit").alias("total_profit"),
    ).select(
        "total_revenue",
        "total_orders",
        safe_ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "unique_customers",
        "total_profit",
        pct("total_profit", "total_revenue").alias("profit_margin"),
    )


REPORT_KPI_SUMMARY_SQL = """
WITH a AS (
  SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS total_revenue, COUNT(*) AS total_orders,
    COUNT(DISTINCT customer_id) AS unique_customers,
    CAST(COALESCE(SUM(profit), 0) AS DECIMAL(18,2)) AS total_profit
  FROM shop_orders)
SELECT total_revenue, total_orders,
  CASE WHEN total_orders > 0 THEN CAST(total_revenue AS DOUBLE) / total_orders ELSE 0.0 END AS avg_order_value,
  unique_customers, total_profit,
  CASE WHEN total_revenue > 0 THEN CAST(total_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 100.0
       ELSE 0.0 END AS profit_margin
FROM a
"""


def kpi_cards(orders: DataFrame) -> DataFrame:
    """The report header as display text: revenue and profit in whole dollars,
    orders and buyers with thousands separators, average order value in
    dollars and cents, and the margin with one decimal and a percent sign."""
    k = kpi_summary(orders)
    return k.select(
        format_value("total_revenue", "dollars").alias("total_revenue"),
        format_value("total_orders", "count").alias("total_orders"),
        format_value("avg_order_value", "price").alias("avg_order_value"),
        format_value("unique_customers", "count").alias("unique_customers"),
        format_value("total_profit", "dollars").alias("total_profit"),
        format_value("profit_margin", "percent").alias("profit_margin"),
    )


REPORT_KPI_CARDS_SQL = """
WITH a AS (
  SELECT COALESCE(SUM(revenue), 0) AS r, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS b,
         COALESCE(SUM(profit), 0) AS p FROM shop_orders)
SELECT '$' || format('{:,}', CAST(round_even(r, 0) AS BIGINT)) AS total_revenue,
  format('{:,}', n) AS total_orders,
  '$' || CAST(CAST(round_even(CASE WHEN n > 0 THEN CAST(r AS DOUBLE) / n ELSE 0.0 END, 2) AS DECIMAL(38,2)) AS VARCHAR)
    AS avg_order_value,
  format('{:,}', b) AS unique_customers,
  '$' || format('{:,}', CAST(round_even(p, 0) AS BIGINT)) AS total_profit,
  CAST(CAST(round_even(CASE WHEN r > 0 THEN CAST(p AS DOUBLE) / CAST(r AS DOUBLE) * 100.0 ELSE 0.0 END, 1)
       AS DECIMAL(38,1)) AS VARCHAR) || '%' AS profit_margin
FROM a
"""


def date_bounds(orders: DataFrame) -> DataFrame:
    """Earliest and latest order date (both null when there are none)."""
    return orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


REPORT_DATE_BOUNDS_SQL = "SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date FROM shop_orders"


def revenue_by_day_type(orders: DataFrame) -> DataFrame:
    """Weekend against weekday revenue; rows without a date count as weekday."""
    kind = F.coalesce(day_type("order_date"), F.lit("Weekday"))
    return orders.groupBy(kind.alias("day_type")).agg(money_sum("revenue").alias("revenue"))


REPORT_REVENUE_BY_DAY_TYPE_SQL = """
SELECT CASE WHEN isodow(order_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders GROUP BY 1
"""


def monthly_summary(orders: DataFrame) -> DataFrame:
    """Per month: revenue and profit as whole-dollar text, order rows and distinct buyers."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("m"))
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            money_sum("profit").alias("profit"),
        )
        .select(
            year_month("m").alias("month"),
            format_dollars(round_money("revenue")).alias("revenue_text"),
            "orders",
            "unique_customers",
            format_dollars(round_money("profit")).alias("profit_text"),
        )
    )


def top_products(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most revenue, smaller name first on ties."""
    return top_k(A.revenue_by_product_name(orders, products), k, "revenue", "product_name")


REPORT_TOP_PRODUCTS_SQL = """
SELECT p.product_name, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE p.product_name IS NOT NULL
GROUP BY p.product_name ORDER BY revenue DESC, product_name ASC LIMIT 10
"""


def report_panels(orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """Every panel of the report over one date slice."""
    return {
        "kpi_summary": kpi_summary(orders),
        "daily_revenue": A.revenue_by_day(orders),
        "monthly_revenue": A.revenue_by_month(orders),
        "segment_revenue": A.revenue_by_segment(orders, customers),
        "region_revenue": A.revenue_by_region(orders, customers),
        "category_revenue": A.revenue_by_category(orders, products),
        "top_products": top_products(orders, products, k),
        "orders_by_hour": A.orders_by_hour(orders),
        "revenue_by_day_type": revenue_by_day_type(orders),
        "monthly_summary": monthly_summary(orders),
    }


REPORT_MONTHLY_SUMMARY_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS month, COALESCE(SUM(revenue), 0) AS revenue, COUNT(*) AS orders,
         COUNT(DISTINCT customer_id) AS unique_customers, COALESCE(SUM(profit), 0) AS profit
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, '$' || format('{:,}', CAST(round_even(revenue, 0) AS BIGINT)) AS revenue_text, orders,
       unique_customers, '$' || format('{:,}', CAST(round_even(profit, 0) AS BIGINT)) AS profit_text
FROM m
"""
