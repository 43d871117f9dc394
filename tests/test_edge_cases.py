"""Hand-worked edge cases of the measures and reports on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens import schemas as S
from shoplens.operators.series import rolling_revenue
from shoplens.plans import measures as M
from shoplens.plans.reports import top_products

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x))


class Tables:
    """Six small source tables; any not given is empty."""

    def __init__(self, spark, orders=(), customers=(), products=(), marketing=(), stock=(), returns=()):
        self.orders = spark.createDataFrame(list(orders), S.ORDERS_SCHEMA)
        self.customers = spark.createDataFrame(list(customers), S.CUSTOMERS_SCHEMA)
        self.products = spark.createDataFrame(list(products), S.PRODUCTS_SCHEMA)
        self.marketing = spark.createDataFrame(list(marketing), S.MARKETING_SCHEMA)
        self.stock = spark.createDataFrame(list(stock), S.STOCK_SCHEMA)
        self.returns = spark.createDataFrame(list(returns), S.RETURNS_SCHEMA)


def order(i, day, revenue=10, customer=1, product=1, quantity=1, cost=0, profit=0, discount=0, hour=12):
    ts = dt.datetime(day.year, day.month, day.day, hour)
    return (i, day, ts, customer, product, quantity, money(revenue), money(cost), money(profit), money(discount))


def measures(spark, tables, as_of="2025-12-31"):
    return M.all_measures(tables, as_of).collect()[0].asDict()


def test_new_buyer_cutoff_moves_with_time_of_day(spark):
    t = Tables(spark, orders=[order(1, D(2025, 12, 1))])
    assert measures(spark, t)["new_customers_last_30d"] == 1
    assert measures(spark, t, "2025-12-31 12:00:00")["new_customers_last_30d"] == 0


def test_churn_cutoff_moves_with_time_of_day(spark):
    t = Tables(spark, orders=[order(1, D(2025, 10, 2))])
    assert measures(spark, t)["churn_rate"] == 0
    assert measures(spark, t, "2025-12-31 12:00:00")["churn_rate"] == 100


def test_prior_year_to_date_compares_day_numbers(spark):
    t = Tables(spark, orders=[order(1, D(2024, 2, 29), 10), order(2, D(2024, 3, 1), 20), order(3, D(2025, 6, 1), 40)])
    m = measures(spark, t, "2025-03-01")
    assert m["revenue_pytd"] == Decimal("10.00") and m["revenue_ytd"] == Decimal("40.00")


def test_month_growth_skips_empty_months(spark):
    t = Tables(spark, orders=[order(1, D(2025, 1, 5), 100), order(2, D(2025, 3, 5), 150)])
    assert measures(spark, t)["revenue_mom_growth"] == pytest.approx(50.0)


def test_year_growth_needs_24_observed_months(spark):
    months = [D(2023 + (k // 12), k % 12 + 1, 1) for k in range(24)]
    rows = [order(k, d, 100 if k < 12 else 110) for k, d in enumerate(months)]
    assert measures(spark, Tables(spark, orders=rows))["revenue_yoy_growth"] == pytest.approx(10.0)
    assert measures(spark, Tables(spark, orders=rows[1:]))["revenue_yoy_growth"] == 0


def test_trailing_means_count_observed_days(spark):
    rows = [order(k, D(2025, 1, 1) + dt.timedelta(days=3 * k), k + 1) for k in range(7)]
    m = measures(spark, Tables(spark, orders=rows))
    assert m["rolling_7d_avg"] == pytest.approx(4.0) and m["rolling_30d_avg"] == 0


def test_moving_mean_needs_a_full_window(spark):
    rows = [order(k, D(2025, 1, 1) + dt.timedelta(days=k), k + 1) for k in range(30)]
    got = rolling_revenue(Tables(spark, orders=rows).orders, 30).orderBy("order_date").collect()
    assert [r.rolling_30 for r in got[:29]] == [None] * 29 and got[29].rolling_30 == pytest.approx(15.5)


@pytest.mark.parametrize(
    "revenues,pareto,top10,concentration",
    [([5], 0.0, 0, 0.0), ([80, 20], 50.0, 0, 0.0), (list(range(1, 20)), None, 19, 10.0)],
)
def test_pareto_and_top_decile(spark, revenues, pareto, top10, concentration):
    rows = [order(k, D(2025, 5, 1), r, product=k + 1) for k, r in enumerate(revenues)]
    m = measures(spark, Tables(spark, orders=rows))
    if pareto is not None:
        assert m["pareto_80_20_ratio"] == pytest.approx(pareto)
    assert m["top_10_percent_revenue"] == Decimal(top10) and m["revenue_concentration"] == pytest.approx(concentration)


def test_top_product_tie_takes_the_smaller_id(spark):
    rows = [order(1, D(2025, 5, 1), 50, product=2), order(2, D(2025, 5, 1), 50, product=1)]
    m = measures(spark, Tables(spark, orders=rows))
    assert m["top_product_id"] == 1 and m["pareto_80_20_ratio"] == pytest.approx(50.0)


def test_spend_without_orders(spark):
    m = measures(spark, Tables(spark, marketing=[(D(2025, 1, 1), "email", money(100), 1, 1, 1)]))
    assert m["marketing_roi"] == pytest.approx(-100.0) and m["customer_acquisition_cost"] == 0


def test_negative_revenue_only(spark):
    m = measures(spark, Tables(spark, orders=[order(1, D(2025, 5, 1), -10)]))
    assert m["gross_margin"] == 0 and m["avg_order_value"] == pytest.approx(-10.0) and m["seasonality_factor"] == 1


def test_null_buyer_counts_in_totals_only(spark):
    m = measures(spark, Tables(spark, orders=[order(1, D(2025, 5, 1), 10, customer=1), order(2, D(2025, 5, 1), 30, customer=None)]))
    assert m["total_revenue"] == Decimal("40.00") and m["unique_customers"] == 1
    assert m["customer_lifetime_value"] == pytest.approx(40.0)
    assert m["avg_purchase_frequency"] == pytest.approx(1.0)


def test_segment_shares_use_the_total_before_pairing(spark):
    premium = (1, "Ann", "Premium", "North", D(2024, 1, 1), "a@example.com")  # made-up customer
    rows = [order(1, D(2025, 5, 1), 60, customer=1), order(2, D(2025, 5, 1), 40, customer=99)]
    m = measures(spark, Tables(spark, orders=rows, customers=[premium]))
    assert m["premium_segment_revenue_pct"] == pytest.approx(60.0)
    assert m["gold_segment_revenue_pct"] == m["silver_segment_revenue_pct"] == m["bronze_segment_revenue_pct"] == 0
    twice = Tables(spark, orders=[order(1, D(2025, 5, 1), 100, customer=1)], customers=[premium, premium])
    assert measures(spark, twice)["premium_segment_revenue_pct"] == pytest.approx(200.0)


def test_stored_profit_is_kept_apart(spark):
    m = measures(spark, Tables(spark, orders=[order(1, D(2025, 5, 1), 100, cost=60, profit=35, discount=10)]))
    assert (m["net_revenue"], m["gross_profit"], m["total_profit"]) == (Decimal("90.00"), Decimal("40.00"), Decimal("35.00"))


def test_inventory_rules(spark):
    products = [(1, "Lamp", "Home", "Lights", money(2), money(5), 1.0)]
    stock = [(D(2025, 1, 1), 1, 0, 50, 25), (D(2025, 1, 8), 1, 10, 50, 25), (D(2025, 1, 15), 1, None, 50, 25),
             (D(2025, 1, 1), 9, 15, 50, 25)]
    rows = [order(1, D(2025, 5, 1), 10, quantity=20)]
    m = measures(spark, Tables(spark, orders=rows, products=products, stock=stock))
    assert m["avg_inventory_value"] == pytest.approx(10.0)
    assert m["stockout_rate"] == pytest.approx(25.0) and m["inventory_turnover"] == pytest.approx(2.0)


def test_return_rate_counts_rows(spark):
    rows = [order(k, D(2025, 5, 1)) for k in range(4)]
    returns = [(1, 0, D(2025, 5, 3), "damaged", money(10), money(0)), (2, 0, D(2025, 5, 4), "damaged", money(10), money(0))]
    assert measures(spark, Tables(spark, orders=rows, returns=returns))["return_rate"] == pytest.approx(50.0)


def test_top_products_group_by_name(spark):
    products = [(1, "Mug", "Home", "Kitchen", money(1), money(2), 0.1), (2, "Mug", "Home", "Kitchen", money(1), money(2), 0.1)]
    rows = [order(1, D(2025, 5, 1), 5, product=1), order(2, D(2025, 5, 1), 7, product=2)]
    got = top_products(Tables(spark, orders=rows, products=products).orders, spark.createDataFrame(products, S.PRODUCTS_SCHEMA)).collect()
    assert [(r.product_name, r.revenue) for r in got] == [("Mug", Decimal("12.00"))]
