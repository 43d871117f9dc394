"""Star schema: one order fact and three dimensions on natural keys.

Dimensions keep their source rows as they are (no de-duplication), so a
customer listed twice stays listed twice; ``dim_date`` holds the distinct
order dates that occur with their calendar attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import date_key, day_of_week, is_weekend, iso_week, money, month_name

STAR_TABLES = ("fact_orders", "dim_customer", "dim_product", "dim_date")

# Partition column of the written fact (the order month as yyyy-MM text).
FACT_MONTH = "order_month"


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer columns the star keeps; signup date and email are dropped."""
    return customers.select("customer_id", "customer_name", "segment", "region")


DIM_CUSTOMER_SQL = "SELECT customer_id, customer_name, segment, region FROM shop_customers"


def dim_product(products: DataFrame) -> DataFrame:
    """Product columns the star keeps; cost price and weight are dropped."""
    return products.select("product_id", "product_name", "category", "subcategory", "selling_price")


DIM_PRODUCT_SQL = (
    "SELECT product_id, product_name, category, subcategory, selling_price FROM shop_products"
)


def calendar_attributes(d: str = "order_date") -> list:
    """The date dimension's attribute columns derived from date column ``d``."""
    col = F.col(d)
    return [
        F.year(col).alias("year"),
        F.quarter(col).alias("quarter"),
        F.month(col).alias("month"),
        month_name(col).alias("month_name"),
        iso_week(col).alias("week"),
        day_of_week(col).alias("day_of_week"),
        is_weekend(col).alias("is_weekend"),
    ]


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct non-null order date with calendar attributes."""
    days = orders.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return days.select(date_key("order_date").alias("date_key"), "order_date", *calendar_attributes())


DIM_DATE_SQL = """
SELECT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, order_date,
  CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
  CAST(month(order_date) AS INTEGER) AS month, monthname(order_date) AS month_name,
  CAST(weekofyear(order_date) AS INTEGER) AS week,
  CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL)
"""


def fact_orders(orders: DataFrame) -> DataFrame:
    """Every order row unchanged plus ``date_key`` and ``net_revenue``."""
    return orders.withColumns(
        {
            "date_key": date_key("order_date"),
            "net_revenue": money(F.col("revenue") - F.col("discount")),
        }
    )


FACT_ORDERS_SQL = """
SELECT *, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(revenue - discount AS DECIMAL(18,2)) AS net_revenue
FROM shop_orders
"""


def star_schema(orders: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The four star tables as lazy frames, keyed by table name."""
    return {
        "fact_orders": fact_orders(orders),
        "dim_customer": dim_customer(customers),
        "dim_product": dim_product(products),
        "dim_date": dim_date(orders),
    }


def write_table(
    df: DataFrame, target: str, name: str, database: str | None = None, partition_by: str | None = None
) -> None:
    """Replace table ``name`` stored as Parquet at ``target/<name>``; with
    ``database`` it is also registered in the session catalog as
    ``database.name``."""
    # the whole table is replaced, months that the new rows lack included
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if database:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        writer.format("parquet").option("path", f"{target}/{name}").saveAsTable(f"{database}.{name}")
    else:
        writer.parquet(f"{target}/{name}")


def write_star(star: dict[str, DataFrame], target: str, database: str | None = None) -> None:
    """Write each star table under ``target/<name>``, replacing earlier copies.

    The fact is stored in one folder per order month (``order_month``), so a
    date-sliced read lists and opens only the months it needs, and inside a
    month it is range-partitioned and sorted by order date, so row groups are
    skipped by their statistics.  The order id is a second range key, so a
    date holding a large share of all rows is split over several tasks and
    files instead of one.  The fact's derived columns are computed after that
    shuffle: ranges are found by a first pass over the same rows, which would
    compute them too.
    """
    for name, df in star.items():
        partition_by = None
        if name == "fact_orders":
            df = (
                fact_orders(df.drop("date_key", "net_revenue").repartitionByRange("order_date", "order_id"))
                .withColumn(FACT_MONTH, F.date_format("order_date", "yyyy-MM"))
                .sortWithinPartitions(FACT_MONTH, "order_date", "order_id")
            )
            partition_by = FACT_MONTH
        write_table(df, target, name, database, partition_by)


def read_fact(spark, star_dir: str) -> DataFrame:
    """The written fact with its ``order_month`` partition column, which lets
    ``slice_dates`` prune whole months."""
    return spark.read.parquet(f"{star_dir}/fact_orders")


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact's published columns (without the partition column)."""
    return fact.drop(FACT_MONTH)


def order_calendar_attributes(orders: DataFrame) -> DataFrame:
    """Calendar and clock attributes of every order row, repeats kept."""
    d = F.col("order_date")
    dow = day_of_week(d)
    return orders.select(
        "order_id",
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofyear(d).alias("day_of_year"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        dow.alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        F.when(dow >= 5, F.lit("Weekend")).when(dow.isNotNull(), F.lit("Weekday")).alias("day_type"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.hour("order_timestamp").alias("hour"),
    )


ORDER_CALENDAR_ATTRIBUTES_SQL = """
SELECT order_id,
  CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
  CAST(month(order_date) AS INTEGER) AS month, CAST(dayofyear(order_date) AS INTEGER) AS day_of_year,
  monthname(order_date) AS month_name, CAST(weekofyear(order_date) AS INTEGER) AS week,
  CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CASE WHEN isodow(order_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  strftime(order_date, '%Y-%m') AS year_month,
  CAST(hour(order_timestamp) AS INTEGER) AS hour
FROM shop_orders
"""


# Rows of each star table, stated in SQL over the sources.
STAR_ROW_COUNT_SQL = {
    "fact_orders": "SELECT COUNT(*) FROM shop_orders",
}
