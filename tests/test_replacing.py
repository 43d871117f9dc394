"""Jobs that replace what an earlier run wrote, and rows written for single rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from shoplens.functions.calendar import shift_time
from shoplens.operators.inventory import stock_alerts, stock_cover
from shoplens.operators.returns import returns_by_reason_normalized
from shoplens.plans.layout import bucket_by_key, cluster_by_date
from shoplens.plans import pipeline
from shoplens.plans.reports import revenue_by_day_type
from shoplens.plans.star import fact_orders, write_star
from shoplens.sources.tables import load_sources

from .conftest import data_dir


@pytest.fixture(scope="module")
def orders(spark):
    return load_sources(spark, data_dir("sf0.001")).orders


def test_a_smaller_source_leaves_no_old_months(spark, orders, scratch_dir):
    fewer = orders.where("order_date >= '2025-06-01'")
    for rows in (orders, fewer):
        write_star({"fact_orders": fact_orders(rows)}, scratch_dir)
        copy = cluster_by_date(rows, f"{scratch_dir}/clustered")
    assert spark.read.parquet(f"{scratch_dir}/fact_orders").count() == copy.count() == fewer.count()


def test_each_bucket_is_sorted_over_its_files(spark, orders, scratch_dir):
    bucket_by_key(orders.repartition(3), "customer_id", "bucketed_copy", f"{scratch_dir}/b", 4)
    rows = spark.read.parquet(f"{scratch_dir}/b").select(
        F.pmod(F.hash("customer_id"), F.lit(4)).alias("bucket"), F.input_file_name().alias("file"), "customer_id"
    )
    spans = rows.groupBy("bucket", "file").agg(F.min("customer_id"), F.max("customer_id")).orderBy("bucket", "file").collect()
    for a, b in zip(spans, spans[1:]):
        assert a[0] != b[0] or a[3] is None or b[2] is None or a[3] <= b[2]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["measures", "publish"])
def test_a_stop_before_a_mark_leaves_no_mixed_tables(spark, scratch_dir, monkeypatch, step):
    folder = data_dir("sf0.001")

    def metrics():
        rows = spark.read.parquet(f"{scratch_dir}/warehouse/metrics").collect()
        return sorted(map(str, rows))

    pipeline.full_refresh_from_folder(spark, folder, scratch_dir, "2025-12-31")
    want, mark = metrics(), pipeline._mark

    def stop(spark, target, name, stamp):
        if name == step and stamp:
            raise Stopped
        mark(spark, target, name, stamp)

    with monkeypatch.context() as m:
        m.setattr(pipeline, "_mark", stop)
        with pytest.raises(Stopped):
            pipeline.full_refresh_from_folder(spark, folder, scratch_dir, "2025-03-31")
    pipeline.full_refresh_from_folder(spark, folder, scratch_dir, "2025-12-31")
    assert metrics() == want


def test_shifted_times(spark):
    row = spark.range(1).select(
        shift_time(F.lit("2025-12-05 15:00:00").cast("timestamp_ntz"), 30).alias("t"),
        shift_time(F.lit("2025-12-05").cast("date"), -5).alias("d"),
        shift_time(F.lit("2025-12-05").cast("date"), 1, 2).alias("h"),
    ).first()
    assert row == (dt.datetime(2026, 1, 4, 15), dt.date(2025, 11, 30), dt.datetime(2025, 12, 6, 2))


def test_rows_without_a_date_count_as_weekday(spark):
    rows = [(dt.date(2025, 1, 4), 1), (dt.date(2025, 1, 6), 2), (None, 4)]
    orders = spark.createDataFrame(rows, "order_date date, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))
    assert {r.day_type: int(r.revenue) for r in revenue_by_day_type(orders).collect()} == {"Weekend": 1, "Weekday": 6}


def test_reasons_lose_surrounding_white_space(spark):
    returns = spark.createDataFrame([(" damaged", 1, 1), ("Damaged\t", 1, 1)], "reason string, refund_amount int, restocking_fee int")
    assert [(r.reason, r.return_count) for r in returns_by_reason_normalized(returns).collect()] == [("damaged", 2)]


def test_the_lower_of_two_snapshots_of_a_day_counts(spark):
    day = dt.date(2025, 1, 6)
    stock = spark.createDataFrame([(7, day, 40, 50, 25), (7, day, 10, 50, 25), (7, day, 30, 50, 25)],
                                  "product_id long, snapshot_date date, stock_level long, reorder_point long, safety_stock long")
    products = spark.createDataFrame([(7, "p", "c")], "product_id long, product_name string, category string")
    assert [(r.stock_level, r.alert) for r in stock_alerts(stock, products).collect()] == [(10, "below_safety")]


def test_a_huge_stock_has_no_last_day(spark):
    stock = spark.createDataFrame([(7, dt.date(2025, 12, 1), 200_000_000), (8, dt.date(2025, 12, 1), 30)],
                                  "product_id long, snapshot_date date, stock_level long")
    orders = spark.createDataFrame([(n, dt.date(2025, 12, 20), n, 1) for n in (7, 8)],
                                   "order_id long, order_date date, product_id long, quantity long")
    assert {r.product_id: r.runs_out_on for r in stock_cover(stock, orders).collect()} == {7: None, 8: dt.date(2028, 6, 18)}
