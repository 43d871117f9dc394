"""A cleaned warehouse: each order once, current labels, refunds attached, loose ends set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, money_sum
from shoplens.operators.dedupe import dedupe_orders
from shoplens.operators.history import current_profiles, known_label
from shoplens.operators.quality import orphan_orders
from shoplens.sources.versions import Publication, read_published

# Groups that the sales cube deals its orders into; many more than tasks, so that tasks get equal shares.
ORDER_GROUPS = 4096


def with_labels(rows: DataFrame, key: str, labelled: DataFrame) -> DataFrame:
    """``rows`` with the labels of their ``key``; Unknown where the key is null or not in ``labelled``.

    ``labelled`` holds each key at most once.
    """
    labels = [c for c in labelled.columns if c != key]
    joined = rows.join(labelled.where(F.col(key).isNotNull()), key, "left")
    return joined.withColumns({c: F.coalesce(c, F.lit("Unknown")) for c in labels})


def customer_labels(updates: DataFrame) -> DataFrame:
    """(customer_id, segment, region) of the current profiles, tidy."""
    return current_profiles(updates).select("customer_id", known_label("segment"), known_label("region"))


def product_labels(products: DataFrame) -> DataFrame:
    """(product_id, category), tidy."""
    return products.select("product_id", known_label("category"))


def clean_orders(orders: DataFrame, updates: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Every order once, with its labels, net figures and refunds."""
    refunds = returns.groupBy("order_id").agg(money_sum("refund_amount").alias("refund_total"))
    # both sides are grouped by order, so they meet without another shuffle
    rows = dedupe_orders(orders).join(refunds, "order_id", "left")
    rows = with_labels(with_labels(rows, "customer_id", customer_labels(updates)), "product_id", product_labels(products))
    return rows.select(
        "order_id", "order_date", "customer_id", "product_id", "segment", "region", "category", "quantity",
        "revenue", "cost", "discount",
        money(F.col("revenue") - F.col("discount")).alias("net_revenue"),
        money(F.col("revenue") - F.col("cost")).alias("gross_profit"),
        money(F.coalesce("refund_total", F.lit(0))).alias("refund_total"),
    )


CLEAN_ORDERS_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT * FROM profile_updates
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1),
r AS (SELECT order_id, SUM(refund_amount) AS refunds FROM order_returns GROUP BY 1),
t AS (SELECT o.*, refunds, regexp_replace(p.segment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s,
        regexp_replace(p.region, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS g,
        regexp_replace(c.category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k
      FROM o LEFT JOIN p ON o.customer_id = p.customer_id LEFT JOIN shop_products c ON o.product_id = c.product_id
      LEFT JOIN r ON o.order_id = r.order_id)
SELECT order_id, order_date, customer_id, product_id,
  COALESCE(NULLIF(upper(s[1]) || lower(s[2:]), ''), 'Unknown') AS segment,
  COALESCE(NULLIF(upper(g[1]) || lower(g[2:]), ''), 'Unknown') AS region,
  COALESCE(NULLIF(upper(k[1]) || lower(k[2:]), ''), 'Unknown') AS category,
  quantity, revenue, cost, discount, CAST(revenue - discount AS DECIMAL(18,2)) AS net_revenue,
  CAST(revenue - cost AS DECIMAL(18,2)) AS gross_profit, CAST(COALESCE(refunds, 0) AS DECIMAL(18,2)) AS refund_total
FROM t
"""


def build_clean_warehouse(orders: DataFrame, updates: DataFrame, products: DataFrame, returns: DataFrame, target: str) -> DataFrame:
    """Publish the cleaned tables under ``target`` as one unit and return the fact.

    ``fact_orders`` has every order once; ``dim_customer`` the current profile of each customer;
    ``dim_product`` the products with tidy categories.  ``unmatched_orders`` lists the orders whose
    customer or product is missing from its dimension (they stay in the fact, labelled Unknown) and
    ``unmatched_returns`` the returns of unknown orders.
    """
    publication = Publication(orders.sparkSession, target)
    fact = publication.write("fact_orders", clean_orders(orders, updates, products, returns))
    tidy = current_profiles(updates).withColumns({c: known_label(c) for c in ("segment", "region")})
    customers = publication.write("dim_customer", tidy)
    publication.write("dim_product", products.withColumn("category", known_label("category")))
    publication.write("unmatched_orders", orphan_orders(fact, customers, products))
    publication.write("unmatched_returns", returns.join(fact.select("order_id"), "order_id", "left_anti"))
    publication.finish()
    return read_published(orders.sparkSession, target, "fact_orders")


def sales_cube(orders: DataFrame, updates: DataFrame, products: DataFrame) -> DataFrame:
    """Totals for all 16 ways to keep or pool month, segment, region and category; a pooled one is null.

    Buyers are counted exactly without a distinct count per combination.  Orders are summed per
    customer, month and category once.  One of a customer's rows is marked as the first of its
    month, one as the first of its category and one as the first of all, so the marks add up to
    buyers where categories, months or both are pooled.  Since a customer has one segment and one
    region, buyers simply add up over these.

    Orders move twice: to meet their copies, and to meet their customer.  In between every group of
    orders is summed where it lies, so a customer with very many orders does not crowd one task.
    """
    group = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("order_group")
    once = dedupe_orders(
        orders.select(group, "order_id", "order_date", "customer_id", "product_id", "revenue", "cost"), "order_group")
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("Unknown")).alias("year_month")
    lines = with_labels(once, "product_id", product_labels(products)).select(
        "order_group", "customer_id", month, "category",
        "revenue", (F.col("revenue") - F.col("cost")).alias("gross_profit"), F.lit(1).alias("order_count"))
    figures = ["revenue", "gross_profit", "order_count"]
    sums = [F.sum(c).alias(c) for c in figures]
    buyer = ["customer_id", "year_month", "category"]
    per_group = lines.groupBy("order_group", *buyer).agg(*sums).drop("order_group")
    per_buyer = per_group.repartition("customer_id").groupBy(*buyer).agg(*sums)

    def first(kept: list[str], pooled: list[str]) -> Column:
        place = F.row_number().over(Window.partitionBy("customer_id", *kept).orderBy(*pooled))
        return (F.col("customer_id").isNotNull() & (place == 1)).cast("long")

    marks = {
        "buyers": F.col("customer_id").isNotNull().cast("long"),
        "month_buyers": first(["year_month"], ["category"]),
        "category_buyers": first(["category"], ["year_month"]),
        "all_buyers": first([], ["year_month", "category"]),
    }
    cells = with_labels(per_buyer.withColumns(marks), "customer_id", customer_labels(updates)).groupBy(
        "year_month", "segment", "region", "category").agg(*sums, *(F.sum(c).alias(c) for c in marks))
    months, categories = F.grouping("year_month") == 0, F.grouping("category") == 0
    buyers = F.when(months & categories, F.sum("buyers")).when(months, F.sum("month_buyers")).when(
        categories, F.sum("category_buyers")).otherwise(F.sum("all_buyers"))
    return cells.cube("year_month", "segment", "region", "category").agg(*sums, buyers.alias("customer_count")).select(
        "year_month", "segment", "region", "category",
        *(money(F.coalesce(c, F.lit(0))).alias(c) for c in figures[:2]), "order_count", "customer_count",
    )


SALES_CUBE_SQL = f"""
WITH f AS ({CLEAN_ORDERS_SQL}), m AS (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM f)
SELECT year_month, segment, region, category, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue,
  CAST(COALESCE(SUM(gross_profit), 0) AS DECIMAL(18,2)) AS gross_profit, COUNT(*) AS order_count,
  COUNT(DISTINCT customer_id) AS customer_count
FROM m GROUP BY CUBE (year_month, segment, region, category)
"""
