"""The 62 measures against a plain pandas computation of their definitions,
and hand-worked edge cases."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest

from shoplens.plans import measures as M
from shoplens.sources.tables import load_sources
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 12, 31)


def _pct(a, b):
    return 100.0 * float(a) / float(b) if b > 0 else 0.0


def _ratio(a, b):
    return float(a) / float(b) if b > 0 else 0.0


def brute_force(folder: str, as_of: dt.datetime) -> dict:
    def read(name):
        return pd.read_parquet(f"{folder}/{name}.parquet")

    def dec(values):
        return sum((v for v in values if v is not None and not pd.isna(v)), Decimal(0))

    o, c, p = read("shop_orders"), read("shop_customers"), read("shop_products")
    mk, st, rt = read("marketing_spend"), read("stock_levels"), read("order_returns")
    m = {}
    T, C, D, P = dec(o.revenue), dec(o.cost), dec(o.discount), dec(o.profit)
    m.update(total_revenue=T, total_cost=C, total_discount=D, net_revenue=T - D, gross_profit=T - C,
             gross_margin=_pct(T - C, T), total_profit=P, profit_margin=_pct(P, T))
    rows, units = len(o), int(o.quantity.sum())
    buyers = o.dropna(subset=["customer_id"]).groupby("customer_id")
    n = buyers.size()
    first = buyers.order_date.min().map(pd.Timestamp)
    last = buyers.order_date.max().map(pd.Timestamp)
    B = len(n)
    prods = o.dropna(subset=["product_id"]).groupby("product_id").revenue.apply(dec)
    m.update(total_orders=rows, total_units_sold=units, avg_order_value=_ratio(T, rows),
             avg_unit_price=_ratio(T, units), avg_items_per_order=_ratio(units, rows),
             unique_customers=B, unique_products_sold=len(prods))
    S = dec(mk.spend)
    c30, c90 = pd.Timestamp(as_of - dt.timedelta(days=30)), pd.Timestamp(as_of - dt.timedelta(days=90))
    m.update(customer_lifetime_value=_ratio(T, B), repeat_purchase_rate=_pct((n > 1).sum(), B),
             avg_purchase_frequency=float(n.mean()) if B else 0.0, customer_acquisition_cost=_ratio(S, B),
             new_customers_last_30d=int((first >= c30).sum()),
             returning_customers_last_30d=int(((last >= c30) & (first < c30)).sum()),
             churn_rate=_pct((last < c90).sum(), B))
    od = o.dropna(subset=["order_date"]).copy()
    od["ts"] = pd.to_datetime(od.order_date)
    months = od.groupby(od.ts.dt.to_period("M")).revenue.apply(dec).sort_index()
    days = od.groupby("ts").revenue.apply(dec).sort_index()
    a12, b12 = sum(months.iloc[-12:], Decimal(0)), sum(months.iloc[-24:-12], Decimal(0))
    m["revenue_yoy_growth"] = _pct(a12 - b12, b12) if len(months) >= 24 else 0.0
    m["revenue_mom_growth"] = _pct(months.iloc[-1] - months.iloc[-2], months.iloc[-2]) if len(months) >= 2 else 0.0
    for k in (7, 30, 90):
        m[f"rolling_{k}d_avg"] = float(sum(days.iloc[-k:], Decimal(0))) / k if len(days) >= k else 0.0
    y = od.ts.dt.year
    ytd = od[y == as_of.year]
    pytd = od[(y == as_of.year - 1) & (od.ts.dt.dayofyear <= as_of.timetuple().tm_yday)]
    m.update(revenue_ytd=dec(ytd.revenue), orders_ytd=len(ytd), revenue_pytd=dec(pytd.revenue))
    ranked = sorted(prods.items(), key=lambda kv: (-kv[1], kv[0]))
    cum, pareto = Decimal(0), 0
    for _, v in ranked:
        cum += v
        pareto += cum <= T * Decimal("0.8")
    top10 = sum((v for _, v in ranked[: len(ranked) // 10]), Decimal(0))
    m.update(total_products_available=len(p), top_product_revenue=ranked[0][1] if ranked else Decimal(0),
             top_product_id=int(ranked[0][0]) if ranked else 0, pareto_80_20_ratio=_pct(pareto, len(ranked)),
             top_10_percent_revenue=top10, revenue_concentration=_pct(top10, T))
    op = o.merge(p, on="product_id")
    cats = op.dropna(subset=["category"]).groupby("category").revenue_x.apply(dec) if "revenue_x" in op else \
        op.dropna(subset=["category"]).groupby("category").revenue.apply(dec)
    best = sorted(cats.items(), key=lambda kv: (-kv[1], kv[0]))
    m.update(best_category=best[0][0] if best else "Unknown",
             best_category_revenue_pct=_pct(best[0][1], T) if best else 0.0, category_count=len(cats))
    oc = o.merge(c, on="customer_id")
    for s in ("Premium", "Gold", "Silver", "Bronze"):
        m[f"{s.lower()}_segment_revenue_pct"] = _pct(dec(oc[oc.segment == s].revenue), T)
    prem = oc[oc.segment == "Premium"].revenue.dropna()
    m["premium_aov"] = float(dec(prem)) / len(prem) if len(prem) else 0.0
    hours = o.dropna(subset=["order_timestamp"]).groupby(o.order_timestamp.dt.hour).size()
    hbest = sorted(hours.items(), key=lambda kv: (-kv[1], kv[0]))
    pooled = od.groupby(od.ts.dt.month).revenue.apply(dec)
    mbest = sorted(pooled.items(), key=lambda kv: (-kv[1], kv[0]))
    mean_month = float(sum(pooled, Decimal(0))) / len(pooled) if len(pooled) else 0.0
    m.update(avg_daily_revenue=_ratio(T, len(days)), peak_order_hour=int(hbest[0][0]) if hbest else 0,
             peak_hour_volume=int(hbest[0][1]) if hbest else 0,
             weekend_revenue_pct=_pct(dec(od[od.ts.dt.weekday >= 5].revenue), T),
             best_month=int(mbest[0][0]) if mbest else 0, best_month_revenue=mbest[0][1] if mbest else Decimal(0),
             seasonality_factor=float(mbest[0][1]) / mean_month if mean_month > 0 else 1.0)
    avg_stock = st.dropna(subset=["product_id"]).groupby("product_id").stock_level.mean()
    cost = p.set_index("product_id").cost_price.map(lambda v: None if v is None or pd.isna(v) else float(v))
    value = sum(a * cost[k] for k, a in avg_stock.items() if k in cost.index and not pd.isna(a) and cost[k] is not None and not pd.isna(cost[k]))
    m.update(avg_inventory_value=float(value), stockout_rate=_pct((st.stock_level == 0).sum(), len(st)),
             inventory_turnover=_ratio(units, avg_stock.dropna().mean()))
    m.update(total_return_amount=dec(rt.refund_amount), return_rate=_pct(len(rt), rows))
    m.update(total_marketing_spend=S, marketing_roi=_pct(T - S, S),
             cac_ltv_ratio=_ratio(_ratio(S, B), _ratio(T, B)))
    cs = c.dropna(subset=["signup_date"])
    cohorts = cs.groupby(pd.to_datetime(cs.signup_date).dt.strftime("%Y-%m")).size()
    cbest = sorted(cohorts.items(), key=lambda kv: (-kv[1], kv[0]))
    m.update(total_cohorts=len(cohorts), largest_cohort=cbest[0][0] if cbest else "Unknown",
             largest_cohort_size=int(cbest[0][1]) if cbest else 0)
    return m


def _same(a, b):
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_all_measures_match_definitions(spark, folder):
    path = data_dir(folder)
    row = M.all_measures(load_sources(spark, path), AS_OF).collect()[0].asDict()
    expected = brute_force(path, AS_OF)
    assert list(row) == [n for names in M.MEASURE_GROUPS.values() for n in names]
    assert len(row) == 62
    wrong = {k: (row[k], expected[k]) for k in expected if not _same(row[k], expected[k])}
    assert not wrong


def test_measure_groups_equal_the_combined_row(spark):
    path = data_dir("odd")
    s = load_sources(spark, path)
    whole = M.all_measures(s, AS_OF).collect()[0].asDict()
    parts = {}
    for df in (
        M.financial_measures(s.orders), M.sales_measures(s.orders), M.customer_measures(s.orders, s.marketing, AS_OF),
        M.growth_measures(s.orders), M.ytd_measures(s.orders, AS_OF), M.product_measures(s.orders, s.products),
        M.category_measures(s.orders, s.products), M.segment_measures(s.orders, s.customers),
        M.operational_measures(s.orders), M.inventory_measures(s.stock, s.products, s.orders),
        M.returns_measures(s.returns, s.orders), M.marketing_measures(s.marketing, s.orders),
        M.cohort_measures(s.customers),
    ):
        parts.update(df.collect()[0].asDict())
    assert parts == whole


def test_empty_input_gives_defaults(spark):
    s = load_sources(spark, data_dir("odd"))

    class Empty:
        orders = s.orders.limit(0)
        customers = s.customers.limit(0)
        products = s.products.limit(0)
        marketing = s.marketing.limit(0)
        stock = s.stock.limit(0)
        returns = s.returns.limit(0)

    row = M.all_measures(Empty(), AS_OF).collect()[0].asDict()
    assert row["best_category"] == "Unknown" and row["largest_cohort"] == "Unknown"
    assert row["seasonality_factor"] == 1.0
    assert all(v == 0 for k, v in row.items() if k not in ("best_category", "largest_cohort", "seasonality_factor"))


def test_as_of_with_time_of_day_moves_the_cutoff(spark):
    s = load_sources(spark, data_dir("odd"))
    midnight = M.customer_measures(s.orders, s.marketing, "2025-12-31").collect()[0]
    noon = M.customer_measures(s.orders, s.marketing, "2025-12-31 12:00:00").collect()[0]
    from shoplens.operators.timepoint import cutoff_date

    assert cutoff_date("2025-12-31 12:00:00", 30) == dt.date(2025, 12, 2)
    assert cutoff_date("2025-12-31", 30) == dt.date(2025, 12, 1)
    assert noon.new_customers_last_30d <= midnight.new_customers_last_30d


def test_metrics_table_has_one_row_per_measure(spark):
    s = load_sources(spark, data_dir("sf0.001"))
    rows = M.metrics_long(M.all_measures(s, AS_OF)).collect()
    assert len(rows) == 62
    text = {r.metric_name: r for r in rows if r.metric_text is not None}
    assert set(text) == {"best_category", "largest_cohort"}
    assert all(r.metric_value is None for r in text.values())


def test_shared_scan_gives_the_same_row(spark):
    s = load_sources(spark, data_dir("odd"))
    lazy = M.all_measures(s, AS_OF).collect()[0].asDict()
    shared = M.all_measures(s, AS_OF, shared_scan=True).collect()[0].asDict()
    assert lazy == shared


def test_monthly_view_from_daily_equals_direct(spark):
    from shoplens.plans.views import daily_kpis, monthly_from_daily, monthly_kpis

    orders = load_sources(spark, data_dir("odd")).orders
    assert sorted(monthly_from_daily(daily_kpis(orders)).collect()) == sorted(monthly_kpis(orders).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_reconcile_with_total_revenue(spark, folder):
    from pyspark.sql import functions as F

    from shoplens.operators.aggregates import revenue_by_customer, revenue_by_product
    from shoplens.plans.views import daily_kpis, monthly_kpis

    s = load_sources(spark, data_dir(folder))
    total = M.financial_measures(s.orders).collect()[0].total_revenue
    for view in (daily_kpis(s.orders), monthly_kpis(s.orders)):
        assert view.agg(F.sum("revenue")).collect()[0][0] == total
    with_customer = s.orders.where(F.col("customer_id").isNotNull()).agg(F.sum("revenue")).collect()[0][0]
    assert revenue_by_customer(s.orders).agg(F.sum("revenue")).collect()[0][0] == with_customer
    with_product = s.orders.where(F.col("product_id").isNotNull()).agg(F.sum("revenue")).collect()[0][0]
    assert revenue_by_product(s.orders).agg(F.sum("revenue")).collect()[0][0] == with_product


def test_daily_view_from_shared_grains_keeps_days_without_buyers_or_money(spark):
    from shoplens.plans.views import daily_kpis
    from shoplens.schemas import ORDERS_SCHEMA

    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    noon, ten = dt.datetime(2024, 1, 1, 12), Decimal("10.00")
    orders = spark.createDataFrame(
        [
            (1, day, noon, 7, 1, 1, ten, ten, ten, ten),
            (2, day, None, 7, 1, 2, ten, ten, ten, ten),
            (3, day, noon, None, 1, None, None, ten, ten, ten),
            (4, next_day, noon, None, 1, None, None, ten, None, None),
            (5, None, noon, 8, 1, 1, ten, ten, ten, ten),
        ],
        ORDERS_SCHEMA,
    )
    shared = daily_kpis(orders, M.OrderGrains(orders, shared_scan=True).day_grain())
    assert shared.dtypes == daily_kpis(orders).dtypes
    assert sorted(shared.collect()) == sorted(daily_kpis(orders).collect()) == [
        (day, Decimal("20.00"), 3, 1, Decimal("30.00"), 3),
        (next_day, Decimal("0.00"), 1, 0, Decimal("0.00"), 0),
    ]
