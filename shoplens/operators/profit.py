"""Monthly profit over sales, returns and marketing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, money_sum, month_start, pct, sum0, year_month

SALES = ("revenue", "discount", "cost")
REFUNDS = ("refunds", "fees")
AMOUNTS = (*SALES, *REFUNDS, "marketing")


def current_spend(statements: DataFrame) -> DataFrame:
    """(spend_date, channel, marketing): the spend last reported for each day and channel.

    Channels are compared without case and surrounding white space.  A last
    statement without an amount stays null; older ones never fill in.
    """
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", ""))
    return (
        statements.where(F.col("spend_date").isNotNull())
        .groupBy("spend_date", channel.alias("channel"))
        .agg(F.max_by("spend", F.struct("reported_at", "statement_id")).alias("marketing"))
    )


def monthly_profit_statement(orders: DataFrame, returns: DataFrame, statements: DataFrame) -> DataFrame:
    """Per month: sales, discounts, cost, refunds, fees, marketing and operating profit.

    Each source is summed per month on its own, so the three meet as a few rows
    a year.  A re-sent order counts once; the cost of returned goods is not
    taken back.
    """
    sales = orders.select("order_id", "order_date", *SALES).dropDuplicates(["order_id"])
    refunds = returns.select("return_date", F.col("refund_amount").alias("refunds"), F.col("restocking_fee").alias("fees"))
    parts = [(sales, "order_date", SALES), (refunds, "return_date", REFUNDS), (current_spend(statements), "spend_date", ["marketing"])]
    months = [
        rows.where(F.col(day).isNotNull()).groupBy(month_start(day).alias("m")).agg(*(sum0(c).alias(c) for c in amounts))
        for rows, day, amounts in parts
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), months)
    profit = F.expr("revenue - discount - cost - refunds + fees - marketing")
    return (
        together.groupBy("m")
        .agg(*(money_sum(c).alias(c) for c in AMOUNTS))
        .select(year_month("m").alias("year_month"), *AMOUNTS, money(profit).alias("operating_profit"))
        .withColumn("operating_margin", pct("operating_profit", "revenue"))
    )


MONTHLY_PROFIT_STATEMENT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, revenue, discount, cost FROM shop_orders),
s AS (SELECT spend_date, spend FROM spend_statements WHERE spend_date IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY spend_date, lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))
                                 ORDER BY reported_at DESC NULLS LAST, statement_id DESC NULLS LAST) = 1),
x AS (SELECT order_date AS d, revenue, discount, cost, 0 AS refunds, 0 AS fees, 0 AS marketing FROM o
      UNION ALL SELECT return_date, 0, 0, 0, refund_amount, restocking_fee, 0 FROM order_returns
      UNION ALL SELECT spend_date, 0, 0, 0, 0, 0, spend FROM s),
m AS (SELECT strftime(d, '%Y-%m') AS year_month,
        CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue, CAST(COALESCE(SUM(discount), 0) AS DECIMAL(18,2)) AS discount,
        CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS cost, CAST(COALESCE(SUM(refunds), 0) AS DECIMAL(18,2)) AS refunds,
        CAST(COALESCE(SUM(fees), 0) AS DECIMAL(18,2)) AS fees, CAST(COALESCE(SUM(marketing), 0) AS DECIMAL(18,2)) AS marketing
      FROM x WHERE d IS NOT NULL GROUP BY 1),
p AS (SELECT *, CAST(revenue - discount - cost - refunds + fees - marketing AS DECIMAL(18,2)) AS operating_profit FROM m)
SELECT *, CASE WHEN revenue > 0 THEN 100.0 * CAST(operating_profit AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0.0 END AS operating_margin
FROM p
"""
