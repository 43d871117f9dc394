"""Grouped aggregates over orders and the other sources.

Rules shared by all of them: a null grouping key is left out of that
aggregate only (never filtered from a shared input); repeated rows count each
time; money sums skip nulls and are 0 when nothing is summed.

Orders are aggregated to the customer or product grain *before* they meet a
dimension table.  Summing per key and then joining gives exactly the sum over
all (order, dimension row) pairs, because every order row of a key pairs with
the same dimension rows.  The join input then shrinks from order-sized to
key-sized, and a hot key (a guest-checkout account with a large share of all
rows) collapses to a single row in the map-side partial aggregate instead of
skewing a join partition.  Spark broadcasts the dimension side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
falls back to a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    hour_of_day,
    mean,
    money_sum,
    month_start,
    year_month,
)


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return df.where(cond)


# ---------------------------------------------------------------- per key ---

def customer_activity(orders: DataFrame) -> DataFrame:
    """Per buyer: order rows and first and last order date."""
    return (
        _not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, COUNT(*) AS order_count, MIN(order_date) AS first_order,
       MAX(order_date) AS last_order
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Customer grain used before joins: revenue sum (null if all null),
    count of non-null revenue and row count."""
    return (
        _not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("revenue_n"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def product_revenue(orders: DataFrame) -> DataFrame:
    """Product grain used before joins: revenue and quantity sums (null if all
    null), count of non-null revenue and row count."""
    return (
        _not_null(orders, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("revenue_n"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def revenue_by_customer(orders: DataFrame) -> DataFrame:
    """Total revenue per buying customer (catalogue or not)."""
    return (
        _not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def revenue_by_product(orders: DataFrame) -> DataFrame:
    """Total revenue per ordered product (catalogue or not)."""
    return (
        _not_null(orders, "product_id")
        .groupBy("product_id")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT product_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
"""


# ------------------------------------------------------------ per period ---

def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Revenue per observed order day; days without rows get none."""
    return (
        _not_null(orders, "order_date")
        .groupBy("order_date")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_DAY_SQL = """
SELECT order_date, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month as yyyy-MM text."""
    return (
        _not_null(orders, "order_date")
        .groupBy(month_start("order_date").alias("m"))
        .agg(money_sum("revenue").alias("revenue"))
        .select(year_month("m").alias("year_month"), "revenue")
    )


REVENUE_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def revenue_by_month_of_year(orders: DataFrame) -> DataFrame:
    """Revenue per month number 1-12, pooled over all years."""
    return (
        _not_null(orders, "order_date")
        .groupBy(F.month("order_date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_MONTH_OF_YEAR_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Order rows per hour of day of ``order_timestamp``."""
    return (
        _not_null(orders, "order_timestamp")
        .groupBy(hour_of_day("order_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


ORDERS_BY_HOUR_SQL = """
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour, COUNT(*) AS order_count
FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY 1
"""


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact daily order rows with a HyperLogLog++ estimate of distinct buyers.

    The sketch is mergeable, so the estimate needs no shuffle of buyer ids;
    at ``rsd=0.01`` the relative error stays well inside 5%.  Repeated rows
    cannot change a distinct estimate.
    """
    return (
        _not_null(orders, "order_date")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        )
    )


# ---------------------------------------------------- joined dimensions ---

def _customers_of(orders: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    """Customer-grain revenue joined to every customer row of equal id."""
    dim = customers.select("customer_id", *cols).where(F.col("customer_id").isNotNull())
    return customer_revenue(orders).join(dim, "customer_id", "inner")


def _products_of(orders: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Product-grain revenue joined to every product row of equal id."""
    dim = products.select("product_id", *cols).where(F.col("product_id").isNotNull())
    return product_revenue(orders).join(dim, "product_id", "inner")


def revenue_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue over (order, customer row) pairs per exact segment text."""
    return (
        _not_null(_customers_of(orders, customers, "segment"), "segment")
        .groupBy("segment")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_SEGMENT_SQL = """
SELECT c.segment, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment
"""


def revenue_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue over (order, customer row) pairs per exact region text."""
    return (
        _not_null(_customers_of(orders, customers, "region"), "region")
        .groupBy("region")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_REGION_SQL = """
SELECT c.region, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.region IS NOT NULL GROUP BY c.region
"""


def aov_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean non-null order revenue over the pairs of each segment."""
    return (
        _not_null(_customers_of(orders, customers, "segment"), "segment")
        .groupBy("segment")
        .agg(
            F.try_divide(F.sum("revenue").cast("double"), F.sum("revenue_n")).alias("aov")
        )
    )


AOV_BY_SEGMENT_SQL = """
SELECT c.segment, AVG(CAST(o.revenue AS DOUBLE)) AS aov
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment
"""


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue over (order, product row) pairs per exact category text."""
    return (
        _not_null(_products_of(orders, products, "category"), "category")
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
    )


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE p.category IS NOT NULL GROUP BY p.category
"""


def revenue_by_product_name(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per exact product name; products sharing a name form one group."""
    return (
        _not_null(_products_of(orders, products, "product_name"), "product_name")
        .groupBy("product_name")
        .agg(money_sum("revenue").alias("revenue"))
    )


# ----------------------------------------------------------- other tables ---

def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Customer rows per signup month (yyyy-MM), buyers or not."""
    return (
        _not_null(customers, "signup_date")
        .groupBy(month_start("signup_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .select(year_month("m").alias("cohort_month"), "cohort_size")
    )


COHORT_SIZES_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size
FROM shop_customers WHERE signup_date IS NOT NULL GROUP BY 1
"""


def stock_by_product(stock: DataFrame) -> DataFrame:
    """Per stocked product: mean of its non-null stock levels (null if none)."""
    return (
        _not_null(stock, "product_id")
        .groupBy("product_id")
        .agg(mean("stock_level").alias("avg_stock"))
    )


def stock_value_by_product(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Mean stock, unit cost and the value of the mean stock at cost.

    Products absent from the catalogue keep their row with a null cost.
    """
    cost = products.select("product_id", "cost_price").where(F.col("product_id").isNotNull())
    return (
        stock_by_product(stock)
        .join(cost, "product_id", "left")
        .select(
            "product_id",
            "avg_stock",
            "cost_price",
            (F.col("avg_stock") * F.col("cost_price").cast("double")).alias("stock_value"),
        )
    )


STOCK_VALUE_BY_PRODUCT_SQL = """
WITH s AS (
  SELECT product_id, SUM(stock_level)::DOUBLE / NULLIF(COUNT(stock_level), 0) AS avg_stock
  FROM stock_levels WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT s.product_id, s.avg_stock, p.cost_price,
       s.avg_stock * CAST(p.cost_price AS DOUBLE) AS stock_value
FROM s LEFT JOIN shop_products p ON s.product_id = p.product_id
"""


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Return rows, refunds and restocking fees per exact reason text; null
    reasons form one row."""
    return returns.groupBy("reason").agg(
        F.count(F.lit(1)).alias("return_count"),
        money_sum("refund_amount").alias("refund_total"),
        money_sum("restocking_fee").alias("fee_total"),
    )


RETURNS_BY_REASON_SQL = """
SELECT reason, COUNT(*) AS return_count,
       CAST(COALESCE(SUM(refund_amount), 0) AS DECIMAL(18,2)) AS refund_total,
       CAST(COALESCE(SUM(restocking_fee), 0) AS DECIMAL(18,2)) AS fee_total
FROM order_returns GROUP BY reason
"""

