"""Settling open return requests against orders and earlier returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, round_money
from shoplens.sources.versions import Publication, read_published

SETTLED = ["request_id", "order_id", "reason", "return_date", "status", "refund_amount", "restocking_fee"]


def settle_requests(requests: DataFrame, orders: DataFrame, returns: DataFrame, end_date: str = "2025-12-31") -> DataFrame:
    """Each request with its status and, if accepted, its refund and fee.

    The first that applies counts: ``unknown_order``, ``already_returned``, ``after_end_date`` (the
    order's date plus ``lag_days`` is past ``end_date``), ``repeated`` (another request that passes
    these checks returns the order earlier, or on the same day with a smaller id), ``accepted``.
    The fee is a percentage of the revenue, rounded to cents with halves to even.
    """
    # only the orders that are asked for are freed from copies
    asked = requests.select("order_id").distinct()
    known = orders.select("order_id", "order_date", "revenue").join(asked, "order_id", "left_semi").dropDuplicates(["order_id"])
    returned = returns.select("order_id").distinct().withColumn("returned", F.lit(True))
    checked = (
        requests.join(known, "order_id", "left").join(returned, "order_id", "left")
        .withColumn("return_date", F.date_add("order_date", F.col("lag_days").cast("int")))
        .withColumn("refused", F.when(F.col("order_date").isNull(), "unknown_order")
                    .when(F.col("returned"), "already_returned")
                    .when(F.col("return_date") > F.lit(end_date).cast("date"), "after_end_date"))
    )
    first = F.min_by("request_id", F.struct("return_date", "request_id")).alias("request_id")
    accepted = checked.where(F.col("refused").isNull()).groupBy("order_id").agg(first).select("request_id", F.lit("accepted").alias("accepted"))
    settled = checked.join(accepted, "request_id", "left").withColumn("status", F.coalesce("refused", "accepted", F.lit("repeated")))
    refund = F.when(F.col("status") == "accepted", F.col("revenue"))
    return settled.withColumns(
        {"refund_amount": money(refund), "restocking_fee": money(round_money(refund * F.col("fee_percent") / 100))}
    ).select(*SETTLED)


SETTLE_REQUESTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, revenue FROM shop_orders),
c AS (SELECT q.*, CAST(o.order_date + CAST(lag_days AS INTEGER) AS DATE) AS return_date, revenue,
        CASE WHEN o.order_id IS NULL THEN 'unknown_order'
             WHEN q.order_id IN (SELECT order_id FROM order_returns) THEN 'already_returned'
             WHEN o.order_date + CAST(lag_days AS INTEGER) > DATE '2025-12-31' THEN 'after_end_date' END AS refused
      FROM return_requests q LEFT JOIN o ON q.order_id = o.order_id),
s AS (SELECT *, COALESCE(refused, CASE WHEN ROW_NUMBER() OVER (PARTITION BY order_id, refused ORDER BY return_date, request_id) = 1
                                       THEN 'accepted' ELSE 'repeated' END) AS status FROM c),
f AS (SELECT *, CASE WHEN status = 'accepted' THEN revenue END AS refund FROM s)
SELECT request_id, order_id, reason, return_date, status, refund AS refund_amount,
  CAST(round_even(refund * fee_percent / 100, 2) AS DECIMAL(18,2)) AS restocking_fee
FROM f
"""


def publish_settlement(requests: DataFrame, orders: DataFrame, returns: DataFrame, target: str, end_date: str = "2025-12-31") -> DataFrame:
    """Settle all requests and publish the outcome under ``target`` as one unit; returns every request.

    ``accepted_returns`` has the columns of the returns table, so it can be appended there once
    approved; ``refused_requests`` has the other requests and why.  A rerun replaces both.
    """
    publication = Publication(requests.sparkSession, target)
    settled = publication.write("settled_requests", settle_requests(requests, orders, returns, end_date))
    publication.write("accepted_returns", settled.where("status = 'accepted'").select(
        F.col("request_id").alias("return_id"), "order_id", "return_date", "reason", "refund_amount", "restocking_fee"))
    publication.write("refused_requests", settled.where("status != 'accepted'").select(*SETTLED[:5]))
    publication.finish()
    return read_published(requests.sparkSession, target, "settled_requests")
