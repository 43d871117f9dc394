"""Properties of queries whose output is not fixed exactly."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoplens.operators.aggregates import approx_daily_customers
from shoplens.operators.customers import customer_profile_merge
from shoplens.operators.ranking import rank_with_running_total
from shoplens.sources.tables import load_sources
from tests.conftest import data_dir


def test_approx_daily_buyers_within_five_percent(spark):
    for folder in ("odd", "sf0.01"):
        orders = load_sources(spark, data_dir(folder)).orders
        exact = {
            r.order_date: (r.n, r.b)
            for r in orders.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("b")).collect()
        }
        got = approx_daily_customers(orders).collect()
        assert len(got) == len(exact)
        for r in got:
            n, b = exact[r.order_date]
            assert r.order_count == n
            assert abs(r.approx_customers - b) <= 0.05 * b


def test_approx_daily_buyers_ignore_repeated_rows(spark):
    orders = load_sources(spark, data_dir("odd")).orders
    once = {r.order_date: r.approx_customers for r in approx_daily_customers(orders.distinct()).collect()}
    twice = {r.order_date: r.approx_customers for r in approx_daily_customers(orders.unionAll(orders)).collect()}
    assert once == twice


def test_profile_merge_covers_every_id_once(spark):
    customers = load_sources(spark, data_dir("odd")).customers
    merged = customer_profile_merge(customers)
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert merged.count() == ids == merged.select("customer_id").distinct().count()
    assert merged.agg(F.sum("source_rows")).collect()[0][0] == customers.where(F.col("customer_id").isNotNull()).count()
    segments = {r.segment for r in merged.select("segment").distinct().collect()}
    assert segments <= {"Premium", "Gold", "Silver", "Bronze", None}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=60), buckets=st.sampled_from([1, 3, 64]))
def test_rank_matches_a_sort(spark, values, buckets):
    rows = [(i, Decimal(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "product_id long, revenue decimal(18,2)")
    got = {r.product_id: (r.rank, r.cumulative) for r in rank_with_running_total(df, "product_id", "revenue", buckets=buckets).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = Decimal(0)
    expected = {}
    for rank, (pid, value) in enumerate(ordered, start=1):
        running += value
        expected[pid] = (rank, running)
    assert got == expected
