"""What was true at the time: customer profiles, buyer status and revenue by past segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, sum0


def tidy_label(label: str) -> Column:
    """Without white space at the ends, first letter upper case, the rest lower; null if empty."""
    text = F.regexp_replace(label, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.nullif(F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))), F.lit(""))


def current_profiles(updates: DataFrame) -> DataFrame:
    """One row per customer: the profile of the latest update, as sent but for a tidy segment.

    Of several updates at one moment the greatest update_id counts, so re-sent and late rows
    change nothing.
    """
    fields = ["customer_name", tidy_label("segment").alias("segment"), "region", "signup_date", "email"]
    latest = F.max_by(F.struct(*fields), F.struct("updated_at", "update_id")).alias("profile")
    return updates.groupBy("customer_id").agg(latest).select("customer_id", "profile.*")


def known_label(label: str) -> Column:
    """A tidy label, ``Unknown`` where there is none."""
    return F.coalesce(tidy_label(label), F.lit("Unknown")).alias(label)


def customer_history(updates: DataFrame) -> DataFrame:
    """One row per period in which a customer's segment and region stayed the same.

    Updates apply in order of their time, however late they arrive; of several at
    one moment the greatest update_id counts.
    """
    state = F.struct(tidy_label("segment").alias("segment"), "region")
    moments = updates.groupBy("customer_id", "updated_at").agg(F.max_by(state, "update_id").alias("state"))
    by_time = Window.partitionBy("customer_id").orderBy("updated_at")
    before = F.lag("state").over(by_time)
    opened = moments.withColumn("opens", before.isNull() | ~F.col("state").eqNullSafe(before)).where("opens")
    until = F.lead("updated_at").over(by_time)
    return opened.select(
        "customer_id", F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
        "state.segment", "state.region", until.isNull().alias("is_current"),
    )


CUSTOMER_HISTORY_SQL = r"""
WITH t AS (SELECT *, regexp_replace(segment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM profile_updates
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1),
u AS (SELECT customer_id, updated_at, region, NULLIF(upper(s[1]) || lower(s[2:]), '') AS segment FROM t),
o AS (SELECT * FROM u WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
      QUALIFY ROW_NUMBER() OVER w = 1 OR segment IS DISTINCT FROM LAG(segment) OVER w
        OR region IS DISTINCT FROM LAG(region) OVER w)
SELECT customer_id, updated_at AS valid_from, LEAD(updated_at) OVER w AS valid_to, segment, region,
       LEAD(updated_at) OVER w IS NULL AS is_current
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
"""


def segment_revenue_at_order_time(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Revenue, orders and buyers per month and the segment a customer had when ordering.

    An order before the first known profile takes that one.  Orders are summed per
    buyer and moment before they meet the profiles, so a busy account stays small.
    """
    time = F.coalesce(F.col("order_timestamp").cast("timestamp_ntz"), F.col("order_date").cast("timestamp_ntz"))
    once = orders.dropDuplicates(["order_id"])
    sums = once.groupBy("customer_id", time.alias("time"), F.date_format("order_date", "yyyy-MM").alias("year_month"))
    sums = sums.agg(sum0("revenue").alias("revenue"), F.count(F.lit(1)).alias("n"))
    first = F.min("valid_from").over(Window.partitionBy("customer_id")) == F.col("valid_from")
    periods = customer_history(updates).select(
        F.col("customer_id").alias("id"), "segment", "valid_from", "valid_to", first.alias("is_first")
    )
    fits = (F.col("customer_id") == F.col("id")) & (F.col("is_first") | (F.col("time") >= F.col("valid_from")))
    fits &= F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))
    known = sums.join(periods, fits, "left").withColumn("segment", F.coalesce("segment", F.lit("Unknown")))
    return known.groupBy("year_month", "segment").agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("n").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


SEGMENT_REVENUE_AT_ORDER_TIME_SQL = r"""
WITH o AS (SELECT *, COALESCE(order_timestamp, CAST(order_date AS TIMESTAMP)) AS t
           FROM (SELECT DISTINCT * FROM shop_orders)),
f AS (SELECT customer_id, MIN(updated_at) AS first_at FROM profile_updates GROUP BY 1),
m AS (SELECT o.order_id, arg_max(COALESCE(u.segment, ''), (u.updated_at, u.update_id)) AS raw
      FROM o JOIN f USING (customer_id) JOIN profile_updates u USING (customer_id)
      WHERE u.updated_at <= GREATEST(o.t, f.first_at) GROUP BY 1),
s AS (SELECT order_id, regexp_replace(raw, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM m)
SELECT strftime(order_date, '%Y-%m') AS year_month,
       COALESCE(NULLIF(upper(s[1]) || lower(s[2:]), ''), 'Unknown') AS segment,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS order_count,
       COUNT(DISTINCT customer_id) AS customer_count
FROM o LEFT JOIN s USING (order_id) GROUP BY 1, 2
"""


def customer_status_history(orders: DataFrame) -> DataFrame:
    """New, returning and churned buyers as known at the end of each month.

    A buyer's state only changes in months with an order.  Buyers with the same
    dates are counted together before the months in between are filled in.
    """
    month = F.trunc("order_date", "month")
    step = F.expr("INTERVAL 1 MONTH")
    newest = orders.agg(F.trunc(F.max("order_date"), "month")).scalar()
    spine = orders.agg(F.trunc(F.min("order_date"), "month").alias("a"), F.trunc(F.max("order_date"), "month").alias("b"))
    spine = spine.where("a is not null").select(F.explode(F.sequence("a", "b", step)).alias("m"))
    spine = spine.select(F.last_day("m").alias("month_end"))
    active = orders.where("customer_id is not null").groupBy("customer_id", month.alias("month"))
    active = active.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    buyer = Window.partitionBy("customer_id")
    until = F.add_months(F.lead("month").over(buyer.orderBy("month")), -1)
    alike = active.select(F.min("first").over(buyer).alias("first"), "last", "month", until.alias("until"))
    alike = alike.groupBy("first", "last", "month", "until").agg(F.count(F.lit(1)).alias("n"))
    months = F.explode(F.sequence("month", F.coalesce("until", newest), step))
    known = alike.select("first", "last", "n", months.alias("m")).withColumn("month_end", F.last_day("m"))
    recent, lapsed = F.date_sub("month_end", 30), F.date_sub("month_end", 90)

    def people(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    counts = known.groupBy("month_end").agg(
        F.sum("n").alias("buyers"),
        people(F.col("first") >= recent).alias("new_customers"),
        people((F.col("last") >= recent) & (F.col("first") < recent)).alias("returning_customers"),
        people(F.col("last") < lapsed).alias("churned_customers"),
    )
    rate = F.when(F.col("buyers") > 0, 100.0 * F.col("churned_customers") / F.col("buyers")).otherwise(0.0)
    return spine.join(counts, "month_end", "left").na.fill(0).withColumn("churn_rate", rate)


CUSTOMER_STATUS_HISTORY_SQL = """
WITH m AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM (
             SELECT unnest(generate_series(date_trunc('month', MIN(order_date)), MAX(order_date), INTERVAL 1 MONTH)) AS d
             FROM shop_orders)),
b AS (SELECT month_end, customer_id, MIN(order_date) AS f, MAX(order_date) AS l
      FROM m JOIN shop_orders ON order_date <= month_end WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT month_end, COUNT(customer_id) AS buyers, COUNT(*) FILTER (f >= month_end - 30) AS new_customers,
       COUNT(*) FILTER (l >= month_end - 30 AND f < month_end - 30) AS returning_customers,
       COUNT(*) FILTER (l < month_end - 90) AS churned_customers,
       COALESCE(100.0 * COUNT(*) FILTER (l < month_end - 90) / NULLIF(COUNT(customer_id), 0), 0)::DOUBLE AS churn_rate
FROM m LEFT JOIN b USING (month_end) GROUP BY 1
"""
