"""Removing re-sent order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_orders(orders: DataFrame, deal_by: str = "order_id") -> DataFrame:
    """One row per distinct order id; re-sent rows are exact copies, so any copy may be kept.

    Copies are rare, so rows are dealt out as they come instead of being collected in the reading
    task's memory first, and each task then sorts only its own share.  The result stays dealt out
    by ``deal_by``, a column that is equal in all copies of an order.
    """
    copies = Window.partitionBy(*dict.fromkeys(["order_id", deal_by])).orderBy("order_id")
    numbered = orders.repartition(deal_by).withColumn("_copy", F.row_number().over(copies))
    return numbered.where("_copy = 1").drop("_copy")


DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"
