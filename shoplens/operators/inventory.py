"""Stock alerts and stock cover from the weekly stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# days; a stock that lasts longer has no date on which it runs out
LONGEST_COVER = 1_000_000


def stock_alerts(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose latest known stock level is at or below their reorder
    point, with the level of alert.

    The latest snapshot of each product is taken with ``max_by`` (a partial
    aggregate, so no sort of the snapshot table); of two that differ on one
    day, the one with less stock counts.  ``alert`` is
    ``out_of_stock`` at 0, ``below_safety`` at or below the safety stock and
    ``reorder`` at or below the reorder point.  Products missing from the
    catalogue keep their row with a null name and category.
    """
    latest_first = F.struct("snapshot_date", -F.col("stock_level"), "reorder_point", "safety_stock")
    latest = (
        stock.where(F.col("product_id").isNotNull() & F.col("stock_level").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.max_by(F.struct("stock_level", "reorder_point", "safety_stock"), latest_first).alias("s"),
        )
        .select("product_id", "snapshot_date", "s.*")
    )
    level = F.col("stock_level")
    alert = (
        F.when(level == 0, F.lit("out_of_stock"))
        .when(level <= F.col("safety_stock"), F.lit("below_safety"))
        .when(level <= F.col("reorder_point"), F.lit("reorder"))
    )
    names = products.select("product_id", "product_name", "category").where(F.col("product_id").isNotNull())
    return (
        latest.withColumn("alert", alert)
        .where(F.col("alert").isNotNull())
        .join(names, "product_id", "left")
        .select("product_id", "product_name", "category", "snapshot_date", "stock_level", "reorder_point",
                "safety_stock", "alert")
    )


STOCK_ALERTS_SQL = """
WITH s AS (SELECT * FROM stock_levels WHERE product_id IS NOT NULL AND stock_level IS NOT NULL),
x AS (SELECT product_id, snapshot_date, stock_level, reorder_point, safety_stock FROM s
      QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC NULLS LAST, stock_level,
                                 reorder_point DESC NULLS LAST, safety_stock DESC NULLS LAST) = 1),
a AS (SELECT *, CASE WHEN stock_level = 0 THEN 'out_of_stock' WHEN stock_level <= safety_stock THEN 'below_safety'
                     WHEN stock_level <= reorder_point THEN 'reorder' END AS alert FROM x)
SELECT a.product_id, p.product_name, p.category, a.snapshot_date, a.stock_level, a.reorder_point, a.safety_stock, a.alert
FROM a LEFT JOIN shop_products p ON a.product_id = p.product_id WHERE a.alert IS NOT NULL
"""


def stock_cover(stock: DataFrame, orders: DataFrame, as_of: str = "2025-12-31", days: int = 30) -> DataFrame:
    """How long each product's latest known stock lasts at its sales of the last ``days`` days.

    Of different levels on one day the smallest counts.  Orders are cut to the
    window before copies of an order are removed, and summed per product before
    the join.  Products without sales keep their row with a null cover.
    """
    day = F.lit(as_of).cast("date")
    level = F.col("stock_level")
    latest = (
        stock.where(F.col("product_id").isNotNull() & (F.col("snapshot_date") <= day))
        .groupBy("product_id")
        .agg(F.max_by(level, F.when(level.isNotNull(), F.struct("snapshot_date", -level))).cast("long").alias("stock"))
    )
    sold = (
        orders.where((F.col("order_date") > F.date_sub(day, days)) & (F.col("order_date") <= day))
        .select("order_id", "product_id", "quantity")
        .dropDuplicates(["order_id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    units = F.col("units_sold")
    cover = F.when(units > 0, F.col("stock") * F.lit(days) / units)
    return (
        latest.join(sold, "product_id", "left")
        .select("product_id", "stock", F.coalesce("units", F.lit(0).cast("long")).alias("units_sold"))
        .withColumn("days_of_cover", cover)
        .withColumn("runs_out_on", F.date_add(day, F.when(F.col("days_of_cover") < LONGEST_COVER, F.floor("days_of_cover")).cast("int")))
    )


STOCK_COVER_SQL = """
WITH s AS (SELECT product_id, arg_min(stock_level, (-epoch(snapshot_date), stock_level))
                    FILTER (stock_level IS NOT NULL) AS stock
           FROM stock_levels WHERE product_id IS NOT NULL AND snapshot_date <= DATE '2025-12-31' GROUP BY 1),
o AS (SELECT DISTINCT order_id, product_id, quantity FROM shop_orders
      WHERE order_date > DATE '2025-12-01' AND order_date <= DATE '2025-12-31'),
u AS (SELECT product_id, SUM(quantity) AS units FROM o GROUP BY 1),
c AS (SELECT s.product_id, CAST(stock AS BIGINT) AS stock, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
        CASE WHEN units > 0 THEN CAST(stock * 30 AS DOUBLE) / CAST(units AS DOUBLE) END AS days_of_cover
      FROM s LEFT JOIN u ON s.product_id = u.product_id)
SELECT *, CAST(DATE '2025-12-31' + CAST(floor(days_of_cover) AS INTEGER) AS DATE) AS runs_out_on FROM c
"""
