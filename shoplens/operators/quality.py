"""Data-quality checks of the six sources.

Every check is an aggregate, never a row-level pairing of two large tables.
Null counts, repeated rows and repeated keys of a source all come from one
aggregate over its whole rows (distinct rows with their copy counts), whose
map-side step collapses copies before the shuffle.  References are tested
after reducing the referring table to one row per key (with its row count),
so a hot key such as a guest-checkout account is one row in the anti-join
instead of a third of a partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas as S


def _counts_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def _check(table: str, check: str, count_df: DataFrame, column: str = "failing_rows") -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("failing_rows"),
    )


def row_checks(table: str, df: DataFrame, key: str | None) -> DataFrame:
    """``null_<column>`` for every column, ``repeated_rows`` (rows minus
    distinct rows) and, for keyed sources, ``repeated_keys`` (rows whose key
    occurs on two or more distinct rows).

    All of them come from one aggregate over the distinct rows with their number
    of copies.  Only the key, a 128-bit digest of the row and its null flags are
    shuffled, never the row itself.
    """
    # hashes skip nulls, so a row is told apart by its null flags too
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    digest = [F.xxhash64(*df.columns).alias("_h1"), F.xxhash64(F.lit("row"), *df.columns).alias("_h2")]
    rows = df.select(*([key] if key else []), *digest, nulls.alias("_nulls"))
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    stats = variants.agg(
        *[F.sum(F.when(F.substring("_nulls", n, 1) == "1", copies)).alias(f"null_{c}") for n, c in enumerate(df.columns, 1)],
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_rows"),
    )
    names = [f"null_{c}" for c in df.columns] + ["repeated_rows"]
    entries = [
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failing_rows"))
        for n in names
    ]
    out = stats.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"), "e.check_name", "e.failing_rows"
    )
    if key is not None:
        per_key = variants.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("variants"), F.sum(copies).alias("rows")
        )
        keys = per_key.agg(F.sum(F.when(F.col("variants") >= 2, F.col("rows"))).alias("failing_rows"))
        out = out.unionByName(_check(table, "repeated_keys", keys))
    return out


def orphan_count(referring: DataFrame, key: str, referenced: DataFrame, ref_key: str | None = None) -> DataFrame:
    """Rows of ``referring`` whose non-null ``key`` is absent from ``referenced``."""
    ref = referenced.select(F.col(ref_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return _counts_per_key(referring, key).join(ref, key, "left_anti").agg(F.sum("rows").alias("failing_rows"))


def return_before_order(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns dated before the order date of a matching order."""
    latest = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("order_date").alias("order_date")
    )
    return (
        returns.select("order_id", "return_date")
        .join(latest, "order_id")
        .agg(F.count_if(F.col("return_date") < F.col("order_date")).alias("failing_rows"))
    )


def source_quality_report(sources) -> DataFrame:
    """One row per (table_name, check_name) with the number of failing rows."""
    o, c, p = sources.orders, sources.customers, sources.products
    parts = []
    for name in S.SOURCE_NAMES:
        df = sources.table(name)
        parts.append(row_checks(name, df, S.SOURCE_KEYS.get(name)))
    parts += [
        _check(S.ORDERS, "orphan_customer", orphan_count(o, "customer_id", c)),
        _check(S.ORDERS, "orphan_product", orphan_count(o, "product_id", p)),
        _check(S.STOCK, "orphan_product", orphan_count(sources.stock, "product_id", p)),
        _check(S.RETURNS, "orphan_order", orphan_count(sources.returns, "order_id", o)),
        _check(S.RETURNS, "return_before_order", return_before_order(sources.returns, o)),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows whose non-null customer or product id is missing from its dimension.

    The missing ids are found on key-sized data first; the order rows then
    meet only that set of ids.  A task holds its share of the missing ids and
    streams the orders past them, so its memory does not grow with the orders
    of a hot customer or product, as it would if they were sorted for a merge.
    """
    missing_c = (
        orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .withColumn("missing_customer", F.lit(True))
    )
    missing_p = (
        orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .join(products.select("product_id"), "product_id", "left_anti")
        .withColumn("missing_product", F.lit(True))
    )
    return (
        orders.select("order_id", "customer_id", "product_id")
        .join(missing_c.hint("shuffle_hash"), "customer_id", "left")
        .join(missing_p.hint("shuffle_hash"), "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            F.coalesce("missing_customer", F.lit(False)).alias("missing_customer"),
            F.coalesce("missing_product", F.lit(False)).alias("missing_product"),
        )
        .where(F.col("missing_customer") | F.col("missing_product"))
    )


ORPHAN_ORDERS_SQL = """
WITH f AS (
  SELECT o.order_id, o.customer_id, o.product_id,
    (o.customer_id IS NOT NULL
     AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
      AS missing_customer,
    (o.product_id IS NOT NULL
     AND o.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
      AS missing_product
  FROM shop_orders o)
SELECT * FROM f WHERE missing_customer OR missing_product
"""


def _quality_sql() -> str:
    parts = []
    for name in S.SOURCE_NAMES:
        for field in S.SCHEMAS[name].fields:
            parts.append(
                f"SELECT '{name}' AS table_name, 'null_{field.name}' AS check_name, "
                f"COUNT(*) FILTER (WHERE {field.name} IS NULL) AS failing_rows FROM {name}"
            )
        parts.append(
            f"SELECT '{name}', 'repeated_rows', (SELECT COUNT(*) FROM {name}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))"
        )
        key = S.SOURCE_KEYS.get(name)
        if key:
            parts.append(
                f"SELECT '{name}', 'repeated_keys', COUNT(*) FROM {name} WHERE {key} IN "
                f"(SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING COUNT(*) >= 2)"
            )

    def orphans(table, key, ref, ref_key):
        return (
            f"SELECT COUNT(*) FROM {table} WHERE {key} IS NOT NULL AND {key} NOT IN "
            f"(SELECT {ref_key} FROM {ref} WHERE {ref_key} IS NOT NULL)"
        )

    references = [
        ("shop_orders", "orphan_customer", "customer_id", "shop_customers"),
        ("shop_orders", "orphan_product", "product_id", "shop_products"),
        ("stock_levels", "orphan_product", "product_id", "shop_products"),
        ("order_returns", "orphan_order", "order_id", "shop_orders"),
    ]
    parts += [f"SELECT '{t}', '{check}', ({orphans(t, key, ref, key)})" for t, check, key, ref in references]
    parts += [
        "SELECT 'order_returns', 'return_before_order', (SELECT COUNT(*) FROM order_returns r WHERE EXISTS "
        "(SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id AND r.return_date < o.order_date))",
    ]
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = _quality_sql()
