"""Row filters over orders.  Each keeps rows unchanged, repeats included, and
states its condition on ``order_date`` so that Parquet row groups can be
skipped by their statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import day_of_week
from shoplens.operators.timepoint import cutoff_date, day_of_year, parse_as_of, parse_date


# Month partition column of a written fact (yyyy-MM text), when present.
MONTH_PARTITION = "order_month"


def slice_dates(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= order_date <= end``; no filter unless both are given.

    On a fact written with its ``order_month`` partition column the same
    range is also stated on that column, so whole months are pruned before
    any file is opened.
    """
    start, end = parse_date(start), parse_date(end)
    if start is None or end is None:
        return orders
    cond = F.col("order_date").between(F.lit(start), F.lit(end))
    if MONTH_PARTITION in orders.columns:
        months = F.col(MONTH_PARTITION).between(F.lit(start.strftime("%Y-%m")), F.lit(end.strftime("%Y-%m")))
        cond = months & cond
    return orders.where(cond)


def recent_orders(orders: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Rows dated (as midnight) on or after ``as_of - days``; later rows count too."""
    return orders.where(F.col("order_date") >= F.lit(cutoff_date(as_of, days)))


def ytd_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """Rows in the calendar year of ``as_of``, including dates after it."""
    year = parse_as_of(as_of).year
    return orders.where(
        F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    )


def pytd_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """Rows of the previous year whose day-of-year number is at most that of ``as_of``.

    Day numbers, not calendar dates, are compared, so around leap years the
    window shifts by one day.
    """
    ts = parse_as_of(as_of)
    year = ts.year - 1
    return orders.where(
        F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
        & (F.dayofyear("order_date") <= day_of_year(ts))
    )


def weekend_orders(orders: DataFrame) -> DataFrame:
    """Rows whose ``order_date`` is a Saturday or Sunday."""
    return orders.where(day_of_week("order_date") >= 5)


# The filters stated in SQL with as_of at 2025-12-31 00:00:00.
RECENT_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_date >= DATE '2025-12-01'"
YTD_ORDERS_SQL = "SELECT * FROM shop_orders WHERE year(order_date) = 2025"
PYTD_ORDERS_SQL = "SELECT * FROM shop_orders WHERE year(order_date) = 2024 AND dayofyear(order_date) <= 365"
WEEKEND_ORDERS_SQL = "SELECT * FROM shop_orders WHERE isodow(order_date) >= 6"
