"""Declared schemas of the six shop sources.

Columns bind by name and are cast to these types on load, so a reordered or
loosely typed input gives the same typed table.  Money is ``decimal(18,2)`` so
that sums are exact and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
MARKETING = "marketing_spend"
STOCK = "stock_levels"
RETURNS = "order_returns"

SOURCE_NAMES = (ORDERS, CUSTOMERS, PRODUCTS, MARKETING, STOCK, RETURNS)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS_SCHEMA = _schema(
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_timestamp", T.TimestampNTZType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("revenue", MONEY),
    ("cost", MONEY),
    ("profit", MONEY),
    ("discount", MONEY),
)

CUSTOMERS_SCHEMA = _schema(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("region", T.StringType()),
    ("signup_date", T.DateType()),
    ("email", T.StringType()),
)

PRODUCTS_SCHEMA = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("cost_price", MONEY),
    ("selling_price", MONEY),
    ("weight_kg", T.DoubleType()),
)

MARKETING_SCHEMA = _schema(
    ("spend_date", T.DateType()),
    ("channel", T.StringType()),
    ("spend", MONEY),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("conversions", T.LongType()),
)

STOCK_SCHEMA = _schema(
    ("snapshot_date", T.DateType()),
    ("product_id", T.LongType()),
    ("stock_level", T.LongType()),
    ("reorder_point", T.LongType()),
    ("safety_stock", T.LongType()),
)

RETURNS_SCHEMA = _schema(
    ("return_id", T.LongType()),
    ("order_id", T.LongType()),
    ("return_date", T.DateType()),
    ("reason", T.StringType()),
    ("refund_amount", MONEY),
    ("restocking_fee", MONEY),
)

SCHEMAS: dict[str, T.StructType] = {
    ORDERS: ORDERS_SCHEMA,
    CUSTOMERS: CUSTOMERS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    MARKETING: MARKETING_SCHEMA,
    STOCK: STOCK_SCHEMA,
    RETURNS: RETURNS_SCHEMA,
}

# The key column of each source that should identify one row.
SOURCE_KEYS = {
    ORDERS: "order_id",
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    RETURNS: "return_id",
}
