"""Customer-level derivations: recent activity status and merged profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money_sum
from shoplens.operators.aggregates import customer_activity
from shoplens.operators.dedupe import dedupe_orders
from shoplens.operators.history import current_profiles, tidy_label
from shoplens.operators.ranking import count_below, rank_with_running_total
from shoplens.operators.timepoint import cutoff_date, parse_as_of


def recent_customer_status(orders: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Buyers whose last order is on or after ``as_of - days``, labelled new
    (first order also on or after the cutoff) or returning.

    No join is needed: first and last order come from one customer-grain
    aggregate, and the label compares them with the cutoff.
    """
    cutoff = F.lit(cutoff_date(as_of, days))
    return (
        customer_activity(orders)
        .where(F.col("last_order") >= cutoff)
        .select(
            "customer_id",
            "first_order",
            "last_order",
            F.when(F.col("first_order") >= cutoff, F.lit("new")).otherwise(F.lit("returning")).alias("status"),
        )
    )


RECENT_CUSTOMER_STATUS_SQL = """
WITH a AS (SELECT customer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, first_order, last_order,
  CASE WHEN first_order >= DATE '2025-12-01' THEN 'new' ELSE 'returning' END AS status
FROM a WHERE last_order >= DATE '2025-12-01'
"""


def _strip(c: str):
    """Text without surrounding white space of any kind (tabs included)."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def customer_profile_merge(customers: DataFrame) -> DataFrame:
    """One current profile per customer id from re-sent profile rows.

    Text is cleaned the way the profiles are compared: segment trimmed and
    capitalised (" Gold", "GOLD", "Bronze<tab>" -> "Gold", "Bronze"), email lower-cased, name trimmed.
    Among an id's rows the most complete one wins (most non-null fields), then
    the latest signup date, then the smallest values, so the choice does not
    depend on row order.  A missing field of the winner is filled from the
    other rows.  ``source_rows`` counts the rows merged.

    ``max_by`` is a partial aggregate, so an id sent many times is reduced on
    the map side before the shuffle.
    """
    cleaned = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        _strip("customer_name").alias("customer_name"),
        F.initcap(_strip("segment")).alias("segment"),
        _strip("region").alias("region"),
        "signup_date",
        F.lower(_strip("email")).alias("email"),
    )
    fields = ["customer_name", "segment", "region", "signup_date", "email"]
    filled = sum(F.col(c).isNotNull().cast("int") for c in fields)
    rank = F.struct(
        filled.alias("filled"),
        F.coalesce(F.col("signup_date"), F.lit("0001-01-01").cast("date")).alias("signup"),
        *[(-F.hash(F.col(c)).cast("long")).alias(f"h_{c}") for c in fields],
    )
    best = cleaned.groupBy("customer_id").agg(
        F.max_by(F.struct(*fields), rank).alias("best"),
        *[F.max(c).alias(f"any_{c}") for c in fields],
        F.count(F.lit(1)).alias("source_rows"),
    )
    return best.select(
        "customer_id",
        *[F.coalesce(F.col(f"best.{c}"), F.col(f"any_{c}")).alias(c) for c in fields],
        "source_rows",
    )


COMPARED = ["customer_name", "segment", "region", "signup_date", "email"]


def reconcile_export(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Where the exported customers differ from the current profiles: one row per customer and finding.

    ``finding`` is ``missing_in_export``, ``missing_in_profiles`` or the name of a column in which
    at least one exported row of the customer differs; ``current_value`` is the profile's value.
    Segments are tidied on both sides, other text must match exactly, and null equals null.
    """
    sent = export.select("customer_id", F.struct(*[tidy_label(c).alias(c) if c == "segment" else c for c in COMPARED]).alias("sent")).distinct()
    now = current_profiles(updates).select("customer_id", F.struct(*COMPARED).alias("now"))
    both = sent.join(now, "customer_id", "full")

    def finding(name: str, found, value=None):
        value = F.lit(None) if value is None else value
        return F.when(found, F.struct(F.lit(name).alias("finding"), value.cast("string").alias("current_value")))

    known = F.col("sent").isNotNull() & F.col("now").isNotNull()
    findings = [
        finding("missing_in_export", F.col("sent").isNull()),
        finding("missing_in_profiles", F.col("now").isNull()),
        *[finding(c, known & ~F.col(f"sent.{c}").eqNullSafe(F.col(f"now.{c}")), F.col(f"now.{c}")) for c in COMPARED],
    ]
    return both.select("customer_id", F.explode(F.array_compact(F.array(*findings))).alias("f")).select("customer_id", "f.*").distinct()


RECONCILE_EXPORT_SQL = r"""
WITH u AS (SELECT * FROM profile_updates
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1),
a AS (SELECT customer_id, customer_name, regexp_replace(segment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s, region, signup_date, email,
        TRUE AS here FROM shop_customers),
b AS (SELECT customer_id, customer_name, regexp_replace(segment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s, region, signup_date, email,
        TRUE AS here FROM u),
j AS (SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.here AS sent, b.here AS known,
        a.customer_name AS n1, b.customer_name AS n2, NULLIF(upper(a.s[1]) || lower(a.s[2:]), '') AS s1,
        NULLIF(upper(b.s[1]) || lower(b.s[2:]), '') AS s2, a.region AS r1, b.region AS r2,
        a.signup_date AS d1, b.signup_date AS d2, a.email AS e1, b.email AS e2
      FROM a FULL JOIN b ON a.customer_id = b.customer_id)
SELECT customer_id, 'missing_in_export' AS finding, NULL AS current_value FROM j WHERE sent IS NULL
UNION SELECT customer_id, 'missing_in_profiles', NULL FROM j WHERE known IS NULL
UNION SELECT customer_id, 'customer_name', n2 FROM j WHERE sent AND known AND n1 IS DISTINCT FROM n2
UNION SELECT customer_id, 'segment', s2 FROM j WHERE sent AND known AND s1 IS DISTINCT FROM s2
UNION SELECT customer_id, 'region', r2 FROM j WHERE sent AND known AND r1 IS DISTINCT FROM r2
UNION SELECT customer_id, 'signup_date', CAST(d2 AS VARCHAR) FROM j WHERE sent AND known AND d1 IS DISTINCT FROM d2
UNION SELECT customer_id, 'email', e2 FROM j WHERE sent AND known AND e1 IS DISTINCT FROM e2
"""


SCORES = 5


def _score(buyers: DataFrame, value: str) -> Column:
    """1 to 5 by the share of ``buyers`` with a smaller ``value``.

    A score is 1 plus the number of limits below the value, and the limits are the values at four
    places of the order, so only four ranked rows are needed and equal values score alike.
    """
    number = F.unix_date(value) if value == "last_order" else F.col(value)
    numbers = buyers.select("customer_id", number.alias(value))
    ranked = rank_with_running_total(numbers, "customer_id", value, running_col=None, count_col="buyers")
    # among few buyers one row can be the limit of several scores
    times = sum((F.col("rank") == F.col("buyers") + 1 - F.ceil(F.col("buyers") * k / SCORES)).cast("int") for k in range(1, SCORES))
    limits = ranked.withColumn("times", times).where("times > 0").agg(F.flatten(F.collect_list(F.array_repeat(value, F.col("times"))))).scalar()
    return (count_below(limits, number) + 1).cast("int")


def score_customers(orders: DataFrame, as_of=None) -> DataFrame:
    """Every buyer up to ``as_of`` with scores from 1 to 5 for how recently, how often and for how much they bought."""
    past = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(parse_as_of(as_of).date())))
    buyers = dedupe_orders(past.select("order_id", "order_date", "customer_id", "revenue")).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("order_count"), money_sum("revenue").alias("revenue"))
    scores = {"recency_score": "last_order", "frequency_score": "order_count", "monetary_score": "revenue"}
    return buyers.withColumns({name: _score(buyers, value) for name, value in scores.items()})


SCORE_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, revenue FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'),
b AS (SELECT customer_id, MAX(order_date) AS last_order, COUNT(*) AS order_count,
        CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) OVER () AS n FROM o GROUP BY 1)
SELECT customer_id, last_order, order_count, revenue,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // n AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS monetary_score
FROM b
"""
