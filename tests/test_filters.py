"""Point-in-time filters and report slices on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators.filters import pytd_orders, recent_orders, slice_dates, weekend_orders, ytd_orders
from shoplens.operators.customers import recent_customer_status
from shoplens.schemas import ORDERS_SCHEMA


@pytest.fixture()
def orders(spark):
    def row(i, d, customer=1, ts=None):
        return (i, d, ts, customer, 7, 1, Decimal("10.00"), Decimal("5.00"), Decimal("5.00"), Decimal("0.00"))

    days = [
        dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1),
        dt.date(2025, 3, 1), dt.date(2025, 12, 1), dt.date(2025, 12, 2), dt.date(2026, 1, 1), None,
    ]
    rows = [row(i, d, customer=i % 3) for i, d in enumerate(days)]
    rows.append(row(100, dt.date(2025, 12, 2), customer=1))
    rows.append(row(102, dt.date(2025, 12, 15), customer=5))
    # An order whose timestamp falls on the day after its order date.
    rows.append(row(101, dt.date(2025, 6, 7), customer=None, ts=dt.datetime(2025, 6, 8, 1, 0)))
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def ids(df):
    return sorted(r.order_id for r in df.collect())


def test_pytd_compares_day_numbers(orders):
    got = ids(pytd_orders(orders, "2025-03-01"))
    assert got == [0]


def test_ytd_includes_dates_after_as_of(orders):
    assert ids(ytd_orders(orders, "2025-03-01")) == [3, 4, 5, 6, 100, 101, 102]


def test_recent_orders_cutoff_moves_with_time_of_day(orders):
    assert ids(recent_orders(orders, "2025-12-31", 30)) == [5, 6, 7, 100, 102]
    assert ids(recent_orders(orders, "2025-12-31 12:00:00", 30)) == [6, 7, 100, 102]


def test_weekend_uses_order_date(orders):
    assert 101 in ids(weekend_orders(orders))
    assert ids(weekend_orders(orders)) == sorted(
        r.order_id for r in orders.collect() if r.order_date and r.order_date.weekday() >= 5
    )


def test_slice_needs_both_bounds(orders):
    assert ids(slice_dates(orders, "2025-01-01", "2025-03-01")) == [3, 4]
    assert ids(slice_dates(orders, "2025-01-01", None)) == ids(orders)


def test_recent_status_labels(orders):
    rows = {r.customer_id: r.status for r in recent_customer_status(orders, "2025-12-31", 30).collect()}
    assert rows == {0: "returning", 1: "returning", 2: "returning", 5: "new"}
    at_noon = {r.customer_id: r.status for r in recent_customer_status(orders, "2025-12-31 12:00:00", 30).collect()}
    assert at_noon == {0: "returning", 1: "returning", 5: "new"}
