"""Time-series windows over observed days and months.

The series hold one row per calendar day or month that has orders, so their
length is bounded by the calendar (hundreds of rows per year of history),
not by the data volume.  Ordered windows over them may therefore run in one
partition.  Gaps are skipped, never filled: every window counts observed
periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money_sum, month_start, pct
from shoplens.operators.aggregates import revenue_by_day


def period_revenue(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per observed period: ``period`` is the day or first of month."""
    if grain not in ("month", "day"):
        raise ValueError("grain must be 'month' or 'day'")
    period = F.col("order_date") if grain == "day" else month_start("order_date")
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(period.alias("period"))
        .agg(money_sum("revenue").alias("revenue"))
    )


def number_newest_first(series: DataFrame, order_col: str = "period") -> DataFrame:
    """Add ``k`` = 1 for the newest period."""
    return series.withColumn("k", F.row_number().over(Window.orderBy(F.col(order_col).desc())))


def rolling_revenue(orders: DataFrame, n: int = 30) -> DataFrame:
    """Daily totals with the mean of each day's total and the ``n - 1``
    preceding observed days; null until ``n`` days exist."""
    w = Window.orderBy("order_date").rowsBetween(1 - n, 0)
    daily = revenue_by_day(orders)
    return daily.select(
        "order_date",
        "revenue",
        F.when(
            F.count(F.lit(1)).over(w) == n,
            F.sum("revenue").over(w).cast("double") / F.lit(float(n)),
        ).alias(f"rolling_{n}"),
    )


ROLLING_REVENUE_30D_SQL = """
WITH d AS (
  SELECT order_date, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, revenue,
  CASE WHEN COUNT(*) OVER w = 30 THEN CAST(SUM(revenue) OVER w AS DOUBLE) / 30.0 END AS rolling_30
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def period_growth(orders: DataFrame, grain: str = "month", n: int = 12) -> DataFrame:
    """Newest ``n`` observed periods against the ``n`` before, as one row."""
    ranked = number_newest_first(period_revenue(orders, grain))
    k = F.col("k")
    return ranked.agg(
        F.count(F.lit(1)).alias("periods"),
        money_sum(F.when(k <= n, F.col("revenue"))).alias("current_revenue"),
        money_sum(F.when((k > n) & (k <= 2 * n), F.col("revenue"))).alias("previous_revenue"),
    ).select(
        "periods",
        "current_revenue",
        "previous_revenue",
        F.when(
            F.col("periods") >= 2 * n,
            pct(F.col("current_revenue") - F.col("previous_revenue"), "previous_revenue"),
        )
        .otherwise(F.lit(0.0))
        .alias("growth_pct"),
    )


REVENUE_PERIOD_GROWTH_SQL = """
WITH p AS (
  SELECT date_trunc('month', order_date) AS period, SUM(revenue) AS revenue
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
k AS (SELECT revenue, ROW_NUMBER() OVER (ORDER BY period DESC) AS k FROM p),
a AS (
  SELECT COUNT(*) AS periods,
    CAST(COALESCE(SUM(CASE WHEN k <= 12 THEN revenue END), 0) AS DECIMAL(18,2)) AS cur,
    CAST(COALESCE(SUM(CASE WHEN k > 12 AND k <= 24 THEN revenue END), 0) AS DECIMAL(18,2)) AS prev
  FROM k)
SELECT periods, cur AS current_revenue, prev AS previous_revenue,
  CASE WHEN periods >= 24 AND prev > 0
       THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100.0 ELSE 0.0 END AS growth_pct
FROM a
"""


def trailing_mean(orders: DataFrame, n: int = 30) -> DataFrame:
    """Number of observed days and the mean of the ``n`` newest daily totals
    (0 when fewer than ``n`` days exist)."""
    ranked = number_newest_first(period_revenue(orders, "day"))
    return ranked.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("k") <= n, F.col("revenue"))).alias("_top"),
    ).select(
        "days",
        F.when(F.col("days") >= n, F.col("_top").cast("double") / F.lit(float(n)))
        .otherwise(F.lit(0.0))
        .alias("trailing_mean"),
    )


TRAILING_REVENUE_MEAN_SQL = """
WITH d AS (
  SELECT order_date, SUM(revenue) AS revenue
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_date),
k AS (SELECT revenue, ROW_NUMBER() OVER (ORDER BY order_date DESC) AS k FROM d)
SELECT COUNT(*) AS days,
  CASE WHEN COUNT(*) >= 30
       THEN CAST(SUM(CASE WHEN k <= 30 THEN revenue END) AS DOUBLE) / 30.0 ELSE 0.0 END
       AS trailing_mean
FROM k
"""
