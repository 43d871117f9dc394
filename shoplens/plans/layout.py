"""Physical layouts and pre-computed results for fast repeated reads.

* a date-clustered copy of the orders, so date-range reads skip files and
  row groups by their order_date statistics;
* a copy bucketed and sorted by customer or product id, so joins and
  groupings on that key run without a shuffle;
* orders pre-joined to segment and to category;
* the five benchmark results stored once, each with a fingerprint of the sources
  it reads, so that a changed source forces a rebuild of that result before use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import aggregates as A
from shoplens.operators.series import rolling_revenue
from shoplens.plans.star import FACT_MONTH
from shoplens.plans.views import row_count_sql
from shoplens.schemas import CUSTOMERS, ORDERS, PRODUCTS
from shoplens.sources.files import fingerprint, read_note, read_parquet_if_exists, write_note


def cluster_by_date(orders: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Write the orders range-partitioned and sorted by ``order_date``, in one
    folder per order month.

    Range partitioning gives every date to exactly one task, so the written
    files hold non-overlapping date ranges and ascend inside; the month
    folders let a date-range read skip whole months before opening a file.
    Rows are kept as a multiset.  Returns the copy read back, without the
    month partition column.
    """
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        orders.withColumn(FACT_MONTH, F.date_format("order_date", "yyyy-MM"))
        .repartitionByRange(n, F.col("order_date").asc_nulls_first())
        .sortWithinPartitions(FACT_MONTH, "order_date")  # the writer keeps an order that begins with its folders
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(FACT_MONTH)
        .parquet(target)
    )
    return spark.read.parquet(target).drop(FACT_MONTH)


def bucket_by_key(
    orders: DataFrame,
    key: str,
    table: str,
    path: str,
    buckets: int = 16,
) -> DataFrame:
    """Write the orders as a table bucketed and sorted by ``key`` (customer_id
    or product_id) at ``path``; rows of one key share a bucket, null keys
    included.  Tasks take ranges of (bucket, key, order), so the files of a
    bucket follow each other in key order and a hot key spreads over several
    tasks.  Returns the table read back."""
    if key not in ("customer_id", "product_id"):
        raise ValueError("key must be customer_id or product_id")
    spark = orders.sparkSession
    (
        orders.repartitionByRange(F.pmod(F.hash(key), F.lit(buckets)), key, "order_id")
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def prejoin(orders: DataFrame, customers: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Write orders paired with customer segment and, separately, with product
    category; returns the orders with segment read back.

    These keep one row per (order, dimension row) pair, so the join runs at
    order grain; the adaptive planner broadcasts a small dimension and splits
    a skewed key (such as a guest account) across several tasks.
    """
    spark = orders.sparkSession
    with_segment = orders.select("order_id", "customer_id", "order_date", "revenue").join(
        customers.select("customer_id", "segment").where(F.col("customer_id").isNotNull()), "customer_id"
    ).select("order_id", "customer_id", "order_date", "revenue", "segment")
    with_category = orders.select("order_id", "product_id", "order_date", "revenue").join(
        products.select("product_id", "category").where(F.col("product_id").isNotNull()), "product_id"
    ).select("order_id", "product_id", "order_date", "revenue", "category")
    with_segment.write.mode("overwrite").parquet(f"{target}/orders_with_segment")
    with_category.write.mode("overwrite").parquet(f"{target}/orders_with_category")
    return spark.read.parquet(f"{target}/orders_with_segment")


PREJOIN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.revenue, c.segment
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""

# the benchmark results and the sources that each reads
BENCHMARK_RESULTS = {
}


def benchmark_results(sources) -> dict[str, DataFrame]:
    """The five benchmark queries as lazy frames."""
    o = sources.orders
    return {
        "revenue_by_customer": A.revenue_by_customer(o),
        "revenue_by_month": A.revenue_by_month(o),
        "revenue_by_segment": A.revenue_by_segment(o, sources.customers),
        "revenue_by_category": A.revenue_by_category(o, sources.products),
        "rolling_revenue_30d": rolling_revenue(o, 30),
    }


def _stamp(sources, name: str) -> str:
    """A digest of the files that result ``name`` is computed from."""
    return fingerprint(sources.spark, *(sources.path(s) for s in BENCHMARK_RESULTS[name]))


def _store_benchmark(sources, target: str, name: str) -> None:
    """Compute and store one result, then the fingerprint of its sources.

    The fingerprint is taken first, so that a source that changes meanwhile counts as changed,
    and the old one is voided before the rows change, so that a stop never leaves a half-written
    result that looks current.
    """
    stamp, note = _stamp(sources, name), f"{target}/_fingerprints/{name}"
    write_note(sources.spark, note, "")
    benchmark_results(sources)[name].write.mode("overwrite").parquet(f"{target}/{name}")
    write_note(sources.spark, note, stamp)


def precompute_benchmarks(sources, target: str) -> DataFrame:
    """Compute and store the five benchmark results under ``target``; returns (result_name, row_count)."""
    for name in BENCHMARK_RESULTS:
        _store_benchmark(sources, target, name)
    rows = [
        sources.spark.read.parquet(f"{target}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("result_name"), "row_count")
        for name in BENCHMARK_RESULTS
    ]
    return reduce(DataFrame.unionByName, rows)


def read_benchmark(sources, target: str, name: str) -> DataFrame:
    """A stored benchmark result, rebuilt first when a source it reads has changed."""
    if name not in BENCHMARK_RESULTS:
        raise ValueError(f"no benchmark result {name!r}; there are {', '.join(BENCHMARK_RESULTS)}")
    schema = benchmark_results(sources)[name].schema
    stored = read_parquet_if_exists(sources.spark, f"{target}/{name}", schema)
    if stored is None or read_note(sources.spark, f"{target}/_fingerprints/{name}") != _stamp(sources, name):
        _store_benchmark(sources, target, name)
    return sources.spark.read.schema(schema).parquet(f"{target}/{name}")


PRECOMPUTE_BENCHMARK_AGGREGATES_SQL = row_count_sql(
    "result_name",
    {
    },
)
