"""The five summary views (materialized as tables by the publish step).

Distinct buyers and mean revenue are not additive, so each view reads the
order rows (or the key grain), never another view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import hour_of_day, mean, money, money_sum, month_start, sum0, year_month
from shoplens.operators.aggregates import customer_revenue, product_revenue

VIEW_NAMES = ("daily_kpis", "monthly_kpis", "segment_performance", "category_performance", "hourly_trends")


def daily_kpis(orders: DataFrame, per_day: DataFrame | None = None) -> DataFrame:
    """Per order day: revenue, order rows, distinct buyers, profit and units.

    The single distinct count plans as a two-level aggregate on
    (order_date, customer_id): map-side partial aggregation collapses the
    rows of a hot buyer before the shuffle.

    With ``per_day`` (``order_date``, ``rows`` and the sums ``revenue``,
    ``profit`` and ``units``) only the distinct buyers are read from the
    orders, so no sums are carried along with every buyer of a day.
    """
    if per_day is not None:
        known = F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
        buyers = orders.where(known).select("order_date", "customer_id").distinct()
        counts = buyers.groupBy("order_date").agg(F.count(F.lit(1)).alias("customer_count"))
        zero = F.lit(0)
        return per_day.join(counts, "order_date", "left").select(
            "order_date",
            money(F.coalesce("revenue", zero)).alias("revenue"),
            F.col("rows").alias("order_count"),
            F.coalesce("customer_count", zero).cast("bigint").alias("customer_count"),
            money(F.coalesce("profit", zero)).alias("profit"),
            F.coalesce("units", zero).cast("bigint").alias("quantity"),
        )
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("customer_id").alias("customer_count"),
            money_sum("profit").alias("profit"),
            sum0("quantity").cast("bigint").alias("quantity"),
        )
    )


DAILY_KPIS_SQL = """
SELECT order_date,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS order_count,
  COUNT(DISTINCT customer_id) AS customer_count,
  CAST(COALESCE(SUM(profit), 0) AS DECIMAL(18,2)) AS profit,
  CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """Per calendar month (yyyy-MM): revenue, order rows and profit."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("m"))
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
            money_sum("profit").alias("profit"),
        )
        .select(year_month("m").alias("year_month"), "revenue", "order_count", "profit")
    )


MONTHLY_KPIS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS order_count,
  CAST(COALESCE(SUM(profit), 0) AS DECIMAL(18,2)) AS profit
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """``monthly_kpis`` from a ``daily_kpis`` table: revenue, rows and profit
    are additive, so summing the days of a month equals summing its orders."""
    return (
        daily.groupBy(month_start("order_date").alias("m"))
        .agg(
            money_sum("revenue").alias("revenue"),
            sum0("order_count").cast("bigint").alias("order_count"),
            money_sum("profit").alias("profit"),
        )
        .select(year_month("m").alias("year_month"), "revenue", "order_count", "profit")
    )


def segment_performance(orders: DataFrame, customers: DataFrame, per_customer: DataFrame | None = None) -> DataFrame:
    """Per exact (segment, region): revenue, distinct buyers and pairs.

    Orders are first reduced to one row per customer id (``customer_id``,
    ``revenue``, ``n``; pass ``per_customer`` when that grain is already at
    hand), then paired with the customer rows, so the join and the distinct
    count run on customer-sized data.
    """
    dim = customers.select("customer_id", "segment", "region").where(
        F.col("customer_id").isNotNull() & F.col("segment").isNotNull() & F.col("region").isNotNull()
    )
    grain = per_customer if per_customer is not None else customer_revenue(orders)
    return (
        grain.join(dim, "customer_id", "inner")
        .groupBy("segment", "region")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.countDistinct("customer_id").alias("customer_count"),
            sum0("n").cast("bigint").alias("order_count"),
        )
    )


SEGMENT_PERFORMANCE_SQL = """
SELECT c.segment, c.region,
  CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue,
  COUNT(DISTINCT o.customer_id) AS customer_count, COUNT(*) AS order_count
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.segment IS NOT NULL AND c.region IS NOT NULL
GROUP BY c.segment, c.region
"""


def category_performance(orders: DataFrame, products: DataFrame, per_product: DataFrame | None = None) -> DataFrame:
    """Per exact (category, subcategory): revenue, units and pairs, from the
    product grain (``product_id``, ``revenue``, ``quantity``, ``n``; pass
    ``per_product`` when it is already at hand)."""
    dim = products.select("product_id", "category", "subcategory").where(
        F.col("product_id").isNotNull() & F.col("category").isNotNull() & F.col("subcategory").isNotNull()
    )
    grain = per_product if per_product is not None else product_revenue(orders)
    return (
        grain.join(dim, "product_id", "inner")
        .groupBy("category", "subcategory")
        .agg(
            money_sum("revenue").alias("revenue"),
            sum0("quantity").cast("bigint").alias("quantity"),
            sum0("n").cast("bigint").alias("order_count"),
        )
    )


CATEGORY_PERFORMANCE_SQL = """
SELECT p.category, p.subcategory,
  CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(18,2)) AS revenue,
  CAST(COALESCE(SUM(o.quantity), 0) AS BIGINT) AS quantity, COUNT(*) AS order_count
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE p.category IS NOT NULL AND p.subcategory IS NOT NULL
GROUP BY p.category, p.subcategory
"""


def hourly_trends(orders: DataFrame, per_hour: DataFrame | None = None) -> DataFrame:
    """Per hour of day: mean non-null revenue and order rows.

    ``per_hour`` (``hour``, ``revenue`` sum, ``revenue_n``, ``rows``) gives the
    same view from an already computed hour grain.
    """
    if per_hour is not None:
        return per_hour.where(F.col("hour").isNotNull()).select(
            "hour",
            F.try_divide(F.col("revenue").cast("double"), F.col("revenue_n")).alias("avg_revenue"),
            F.col("rows").alias("order_count"),
        )
    return (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(hour_of_day("order_timestamp").alias("hour"))
        .agg(mean("revenue").alias("avg_revenue"), F.count(F.lit(1)).alias("order_count"))
    )


HOURLY_TRENDS_SQL = """
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour,
  AVG(CAST(revenue AS DOUBLE)) AS avg_revenue, COUNT(*) AS order_count
FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY 1
"""


def summary_views(orders: DataFrame, customers: DataFrame, products: DataFrame, grains=None) -> dict[str, DataFrame]:
    """The five views as lazy frames, keyed by view name.

    ``grains`` (an order-grain provider with ``day_grain``, ``customer_grain``,
    ``product_grain`` and ``hour_grain``) lets the daily, segment, category and
    hourly views reuse grains computed once for the measures instead of
    reading the orders again.
    """
    return {
        "daily_kpis": daily_kpis(orders, grains.day_grain() if grains is not None else None),
        "monthly_kpis": monthly_kpis(orders),
        "segment_performance": segment_performance(
            orders, customers, grains.customer_grain() if grains is not None else None
        ),
        "category_performance": category_performance(
            orders, products, grains.product_grain() if grains is not None else None
        ),
        "hourly_trends": hourly_trends(orders, grains.hour_grain() if grains is not None else None),
    }


def stringify_dates(view: DataFrame) -> DataFrame:
    """Dates as yyyy-MM-dd text for export; month columns are already yyyy-MM text."""
    cols = []
    for field in view.schema.fields:
        if field.dataType.typeName() == "date":
            cols.append(F.date_format(field.name, "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return view.select(*cols)




# Rows of each view, stated in SQL over the sources.
VIEW_ROW_COUNT_SQL = {
}


def row_count_sql(label: str, counts: dict[str, str], extra: str = "") -> str:
    """``(label, row_count)`` rows from a name -> counting query map."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label},{extra} ({sql}) AS row_count" for name, sql in counts.items()
    )


VIEW_ROW_COUNTS_SQL = row_count_sql("view_name", VIEW_ROW_COUNT_SQL)
