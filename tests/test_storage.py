"""Writes, exports, fallbacks, ingestion with quarantine and the full refresh."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoplens.plans.star import fact_orders, write_star
from shoplens.plans.layout import bucket_by_key, cluster_by_date
from shoplens.sources.ingest import ingest_sources, raw_paths_of
from shoplens.sources.tables import load_sources
from shoplens.sources.warehouse import read_csv, write_csv
from tests.conftest import assert_same_rows, data_dir


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names with commas, quotes and line breaks.
    rows = [
        (1, 'Smith, "Jr"', dt.date(2024, 1, 2)),
        (2, "line\nbreak", None),
        (3, None, dt.date(2024, 2, 29)),
        (4, " Gold", None),
        (5, "Bronze\t", None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, d date")
    write_csv(df, f"{scratch_dir}/t")
    write_csv(df, f"{scratch_dir}/t")
    assert sorted(read_csv(spark, f"{scratch_dir}/t", df.schema).collect()) == sorted(df.collect())


def test_long_csv_tables_are_split_into_files(spark, scratch_dir):
    write_csv(spark.range(0, 1_000_001, 1, 1), f"{scratch_dir}/t")
    assert len(glob.glob(f"{scratch_dir}/t/*.csv")) == 2
    assert read_csv(spark, f"{scratch_dir}/t", "id long").count() == 1_000_001


def test_ingest_quarantines_bad_values(spark, scratch_dir):
    # Made-up raw CSV rows with values that cannot be cast, columns reordered.
    folder = f"{scratch_dir}/raw"
    os.makedirs(folder)
    typed_dir = data_dir("sf0.001")
    paths = {}
    for name, path in raw_paths_of(typed_dir).items():
        df = spark.read.parquet(path)
        if name == "shop_orders":
            cols = list(reversed(df.columns))
            df = df.limit(20).select(*[F.col(c).cast("string") for c in cols])
            bad = dict(order_id="9", order_date="not-a-date", order_timestamp="2024-01-01 10:00:00",
                       customer_id="1", product_id="2", quantity="x", revenue="1.00", cost="1.00",
                       profit="0.00", discount="0.00")
            df = df.unionByName(spark.createDataFrame([tuple(bad[c] for c in cols)], df.schema))
        paths[name] = f"{folder}/{name}"
        write_csv(df.select(*[F.col(c).cast("string") for c in df.columns]), paths[name])
    report = {r.table_name: r for r in ingest_sources(spark, paths, f"{scratch_dir}/out", "csv").collect()}
    assert report["shop_orders"].row_count == 21 and report["shop_orders"].bad_rows == 1
    q = spark.read.parquet(f"{scratch_dir}/out/quarantine/shop_orders").collect()
    assert q[0].failed_columns == "order_date,quantity"
    assert report["shop_products"].bad_rows == 0
    again = {r.table_name: r for r in ingest_sources(spark, paths, f"{scratch_dir}/out", "csv").collect()}
    assert again == report


def test_layouts_keep_rows_and_order(spark, scratch_dir):
    orders = load_sources(spark, data_dir("odd")).orders
    copy = cluster_by_date(orders, f"{scratch_dir}/by_date", 4)
    assert_same_rows(copy.collect(), orders.collect())
    ranges = (
        spark.read.parquet(f"{scratch_dir}/by_date")
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi < b.lo
    write_star({"fact_orders": fact_orders(orders)}, scratch_dir)
    for table in ("by_date", "fact_orders"):
        for file in glob.glob(f"{scratch_dir}/{table}/*/*.parquet"):
            days = pq.read_table(file, columns=["order_date"], partitioning=None)["order_date"].to_pylist()
            assert days == sorted(days)
    bucketed = bucket_by_key(orders, "customer_id", "orders_test_bucketed", f"{scratch_dir}/bucketed", 4)
    assert_same_rows(bucketed.collect(), orders.collect())


def test_sources_load_from_csv_by_name(spark, scratch_dir):
    s = load_sources(spark, data_dir("odd"))
    for name in ("shop_orders", "shop_customers"):
        df = s.table(name)
        write_csv(df.select(*reversed(df.columns)), f"{scratch_dir}/{name}.csv")
    c = load_sources(spark, scratch_dir, "csv")
    assert_same_rows(c.orders.collect(), s.orders.collect())
    assert_same_rows(c.customers.collect(), s.customers.collect())


def test_sources_as_sql_views(spark):
    from shoplens.sources.tables import register_views

    names = register_views(load_sources(spark, data_dir("sf0.001")), "t_")
    assert names[0] == "t_shop_orders"
    got = spark.sql(
        "SELECT COUNT(*) AS n, SUM(revenue) AS r FROM t_shop_orders o JOIN t_shop_customers c USING (customer_id)"
    ).collect()[0]
    assert got.n > 0 and got.r > 0


def test_typed_binds_by_name(spark):
    from shoplens.schemas import PRODUCTS_SCHEMA
    from shoplens.sources.tables import typed

    raw = spark.createDataFrame(
        [("2.50", "Lamp", "7", "Home", "extra")],
        "Selling_Price string, PRODUCT_NAME string, product_id string, category string, note string",
    )
    row = typed(raw, PRODUCTS_SCHEMA).collect()[0]
    assert typed(raw, PRODUCTS_SCHEMA).columns == [f.name for f in PRODUCTS_SCHEMA.fields]
    assert row.product_id == 7 and row.product_name == "Lamp" and row.selling_price == Decimal("2.50")
    assert row.subcategory is None and row.cost_price is None and row.weight_kg is None
