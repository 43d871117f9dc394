"""Signup-cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, money_sum, month_start, year_month
from shoplens.operators.profit import current_spend


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """(customer_id, cohort): the month of each customer's earliest signup date."""
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort"))
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each signup cohort buying in each month since signup.

    A customer's cohort is the month of its earliest signup date.  Orders are
    first reduced to distinct (customer, month) activity pairs, which collapses
    a hot buyer to one row per month before anything is joined.
    """
    cohort = signup_cohorts(customers)
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    since = F.months_between("month", "cohort").cast("int")
    counts = (
        active.join(cohort, "customer_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", since.alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort").select(
        year_month("cohort").alias("cohort_month"),
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (F.col("active_customers").cast("double") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', MIN(signup_date)) AS cohort
           FROM shop_customers WHERE signup_date IS NOT NULL GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
      FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
j AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS m, COUNT(*) AS active
      FROM a JOIN c ON a.customer_id = c.customer_id WHERE a.month >= c.cohort GROUP BY 1, 2)
SELECT strftime(j.cohort, '%Y-%m') AS cohort_month, j.m AS months_since_signup, s.cohort_size,
       j.active AS active_customers, CAST(j.active AS DOUBLE) * 100.0 / s.cohort_size AS retention_pct
FROM j JOIN s ON j.cohort = s.cohort
"""


def cohort_payback(customers: DataFrame, orders: DataFrame, statements: DataFrame) -> DataFrame:
    """Per signup cohort and month: what its orders contributed, and whether that has paid for the marketing.

    The contribution is revenue less discount and cost.  It has to reach the marketing spend of the
    signup month; once reached, ``paid_back`` stays true.  Months without orders have rows too, up
    to the month of the latest order.
    """
    cohort = signup_cohorts(customers)
    once = orders.select("order_id", "order_date", "customer_id", "revenue", "discount", "cost").dropDuplicates(["order_id"])
    earned = sum((F.coalesce(F.col(c), F.lit(0)) * sign for c, sign in (("revenue", 1), ("discount", -1), ("cost", -1))), F.lit(0))
    # a buyer is one row a month before it meets its cohort
    monthly = once.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum(earned).alias("contribution"))
    sums = monthly.join(cohort, "customer_id").groupBy("cohort", "month").agg(F.sum("contribution").alias("contribution"))
    spend = current_spend(statements).groupBy(month_start("spend_date").alias("cohort")).agg(money_sum("marketing").alias("spend"))
    last = orders.agg(month_start(F.max("order_date"))).scalar()
    months = F.when(F.col("cohort") <= last, F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH")))
    table = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")).select("*", F.explode(months).alias("month"))
    table = table.join(sums, ["cohort", "month"], "left").join(spend, "cohort", "left")
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumns({"spend": money(F.coalesce("spend", F.lit(0))), "contribution": money(F.coalesce("contribution", F.lit(0)))})
    table = table.withColumn("cumulative_contribution", money(F.sum("contribution").over(so_far)))
    return table.select(
        year_month("cohort").alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("months_since_signup"),
        "cohort_size", "spend", "contribution", "cumulative_contribution",
        F.max(F.col("cumulative_contribution") >= F.col("spend")).over(so_far).alias("paid_back"),
    )


COHORT_PAYBACK_SQL = r"""
WITH c AS (SELECT customer_id, date_trunc('month', MIN(signup_date)) AS cohort FROM shop_customers WHERE signup_date IS NOT NULL GROUP BY 1),
n AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1),
o AS (SELECT DISTINCT order_id, order_date, customer_id, revenue, discount, cost FROM shop_orders),
e AS (SELECT cohort, date_trunc('month', order_date) AS month,
        SUM(COALESCE(revenue, 0) - COALESCE(discount, 0) - COALESCE(cost, 0)) AS earned
      FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2),
s AS (SELECT date_trunc('month', spend_date) AS cohort, SUM(spend) AS spend FROM (SELECT * FROM spend_statements
        QUALIFY ROW_NUMBER() OVER (PARTITION BY spend_date, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                                   ORDER BY reported_at DESC, statement_id DESC) = 1) GROUP BY 1),
m AS (SELECT n.*, unnest(generate_series(cohort, (SELECT date_trunc('month', MAX(order_date)) FROM o), INTERVAL 1 MONTH)) AS month FROM n),
t AS (SELECT m.cohort, m.month, cohort_size, CAST(COALESCE(spend, 0) AS DECIMAL(18,2)) AS spend,
        CAST(COALESCE(earned, 0) AS DECIMAL(18,2)) AS contribution
      FROM m LEFT JOIN e ON m.cohort = e.cohort AND m.month = e.month LEFT JOIN s ON m.cohort = s.cohort),
r AS (SELECT *, CAST(SUM(contribution) OVER (PARTITION BY cohort ORDER BY month) AS DECIMAL(18,2)) AS cumulative_contribution FROM t)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since_signup,
  cohort_size, spend, contribution, cumulative_contribution,
  bool_or(cumulative_contribution >= spend) OVER (PARTITION BY cohort ORDER BY month) AS paid_back
FROM r
"""
