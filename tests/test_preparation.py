"""Sampling, calendar grids, return derivation and profile merging on rows built here."""

import datetime as dt
from decimal import Decimal

from shoplens.operators.customers import customer_profile_merge
from shoplens.operators.prepare import calendar_grid, derive_returns, sample_orders
from shoplens.sources.tables import load_sources
from tests.conftest import data_dir


def test_sample_has_exact_size_and_ignores_partitioning(spark):
    orders = load_sources(spark, data_dir("odd")).orders
    n = orders.select("order_id").distinct().count()
    a = sample_orders(orders, 0.05, 5000, seed=3)
    b = sample_orders(orders.repartition(7), 0.05, 5000, seed=3)
    ids_a = sorted(r.order_id for r in a.collect())
    assert len(ids_a) == min(5000, int(n * 0.05))
    assert len(set(ids_a)) == len(ids_a)
    assert ids_a == sorted(r.order_id for r in b.collect())
    capped = sample_orders(orders, 0.5, 100, seed=3)
    assert capped.count() == 100
    other = sorted(r.order_id for r in sample_orders(orders, 0.05, 5000, seed=4).collect())
    assert other != ids_a


def test_unbounded_sample_uses_the_global_rank(spark):
    orders = load_sources(spark, data_dir("sf0.001")).orders
    n = orders.select("order_id").distinct().count()
    got = sample_orders(orders, 0.1, None, seed=1)
    assert got.count() == int(n * 0.1)
    assert got.select("order_id").distinct().count() == int(n * 0.1)


def test_calendar_grid_steps_and_bounds(spark):
    m = spark.createDataFrame([("Email",), ("EMAIL",), (None,), ("Email",)], "channel string")
    weekly = calendar_grid(m, "2024-01-01", "2024-01-20", 7).collect()
    assert sorted((r.grid_date, r.channel) for r in weekly) == sorted(
        (dt.date(2024, 1, d), c) for d in (1, 8, 15) for c in ("Email", "EMAIL")
    )
    assert calendar_grid(m, "2024-02-01", "2024-01-01").count() == 0


def test_derive_returns_drops_late_returns_and_rounds_fees(spark):
    orders = spark.createDataFrame(
        [(20, dt.date(2025, 12, 1), Decimal("10.05")), (20, dt.date(2025, 12, 1), Decimal("10.05")),
         (40, dt.date(2025, 12, 30), Decimal("99.99")), (60, dt.date(2025, 1, 1), None)],
        "order_id long, order_date date, revenue decimal(18,2)",
    )
    requests = spark.createDataFrame(
        [(20, 3, Decimal("0.05")), (40, 5, Decimal("0.1")), (60, 1, Decimal("0.1")), (80, 1, Decimal("0.1"))],
        "order_id long, lag_days int, fee_rate decimal(10,4)",
    )
    rows = {r.return_id: r for r in derive_returns(requests, orders, "2025-12-31").collect()}
    assert set(rows) == {20, 60}
    assert rows[20].return_date == dt.date(2025, 12, 4)
    assert rows[20].restocking_fee == Decimal("0.50")
    assert rows[60].refund_amount is None and rows[60].restocking_fee is None


def test_profile_merge_keeps_one_row_per_id(spark):
    # Made-up customer profiles for this test.
    rows = [
        (1, "Ann", " Gold", "North", dt.date(2024, 1, 1), "ANN@X.COM"),
        (1, "Ann", "GOLD", None, None, None),
        (2, "Bo", "bronze", "South", None, "bo@x.com"),
        (2, "Bo", "bronze", "South", None, "bo@x.com"),
        (3, "Cy", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, segment string, region string, signup_date date, email string")
    got = {r.customer_id: r for r in customer_profile_merge(df).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].segment == "Gold" and got[1].region == "North" and got[1].email == "ann@x.com"
    assert got[1].source_rows == 2 and got[2].segment == "Bronze"


def test_date_grid_over_products(spark):
    from shoplens.operators.prepare import date_grid

    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    rows = date_grid(products, "2024-01-01", "2024-01-15", 7, "snapshot_date").collect()
    assert sorted((r.snapshot_date.day, r.product_id) for r in rows) == [(1, 1), (1, 2), (8, 1), (8, 2), (15, 1), (15, 2)]


def test_both_sample_paths_choose_the_same_orders(spark):
    orders = load_sources(spark, data_dir("odd")).orders
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        top_k = sorted(r.order_id for r in sample_orders(orders, 0.05, 5000, seed=9).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "600")
        ranked = sorted(r.order_id for r in sample_orders(orders, 0.05, 5000, seed=9).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert top_k == ranked and len(top_k) > 0
