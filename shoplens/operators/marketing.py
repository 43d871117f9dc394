"""Marketing channel performance from the daily spend table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, month_start, pct, safe_ratio, sum0, year_month


def channel_performance(marketing: DataFrame) -> DataFrame:
    """Per channel and month: spend, impressions, clicks, conversions, click-
    through and conversion rates and cost per conversion.

    Channel names are compared after trimming and lower-casing, so "EMAIL"
    and "email" form one channel.  Exact copies of a row are counted once;
    restated days (same day and channel, different figures) all count, and
    ``restated_days`` reports how many days of the month were restated.
    """
    rows = (
        marketing.where(F.col("spend_date").isNotNull() & F.col("channel").isNotNull())
        .withColumn("channel", F.lower(F.trim("channel")))
        .dropDuplicates()
    )
    per_day = rows.groupBy("channel", "spend_date").agg(
        sum0("spend").alias("spend"),
        sum0("impressions").alias("impressions"),
        sum0("clicks").alias("clicks"),
        sum0("conversions").alias("conversions"),
        (F.count(F.lit(1)) > 1).alias("restated"),
    )
    return (
        per_day.groupBy("channel", month_start("spend_date").alias("m"))
        .agg(
            money(sum0("spend")).alias("spend"),
            sum0("impressions").cast("bigint").alias("impressions"),
            sum0("clicks").cast("bigint").alias("clicks"),
            sum0("conversions").cast("bigint").alias("conversions"),
            F.count_if("restated").alias("restated_days"),
        )
        .select(
            "channel",
            year_month("m").alias("year_month"),
            "spend",
            "impressions",
            "clicks",
            "conversions",
            pct("clicks", "impressions").alias("click_through_pct"),
            pct("conversions", "clicks").alias("conversion_pct"),
            safe_ratio("spend", "conversions").alias("cost_per_conversion"),
            "restated_days",
        )
    )


CHANNEL_PERFORMANCE_SQL = """
WITH r AS (SELECT DISTINCT spend_date, lower(trim(channel)) AS channel, spend, impressions, clicks, conversions
           FROM marketing_spend WHERE spend_date IS NOT NULL AND channel IS NOT NULL),
d AS (SELECT channel, spend_date, COALESCE(SUM(spend), 0) AS spend, COALESCE(SUM(impressions), 0) AS impressions,
             COALESCE(SUM(clicks), 0) AS clicks, COALESCE(SUM(conversions), 0) AS conversions, COUNT(*) > 1 AS restated
      FROM r GROUP BY 1, 2),
m AS (SELECT channel, strftime(spend_date, '%Y-%m') AS year_month, CAST(SUM(spend) AS DECIMAL(18,2)) AS spend,
             CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
             CAST(SUM(conversions) AS BIGINT) AS conversions, COUNT(*) FILTER (WHERE restated) AS restated_days
      FROM d GROUP BY 1, 2)
SELECT channel, year_month, spend, impressions, clicks, conversions,
  CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions * 100.0 ELSE 0.0 END AS click_through_pct,
  CASE WHEN clicks > 0 THEN CAST(conversions AS DOUBLE) / clicks * 100.0 ELSE 0.0 END AS conversion_pct,
  CASE WHEN conversions > 0 THEN CAST(spend AS DOUBLE) / conversions ELSE 0.0 END AS cost_per_conversion,
  restated_days
FROM m
"""
