"""Net sales per day and segment, kept current from changes instead of the whole history.

Orders, returns and profile updates arrive in any order as one stream of changes.  Every batch
works out which kept orders appear, go (returned) or move (their buyer's segment changed) and
stores that as signed sums per day, segment and buyer.  A buyer whose orders there reach or
leave zero changes the number of buyers, so that number is exact and can fall.  The view is the
sum of the small signed changes per day and segment.

Everything a batch stores lies in a folder with its number and is made from earlier batches
only, so a batch that runs again after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import money
from shoplens.operators.history import known_label
from shoplens.streaming.feed import order_stream, table_stream, write_batch_version

RETURNS = "return_id long, order_id long"
UPDATES = "update_id long, customer_id long, updated_at timestamp_ntz, segment string"
SUMS = "revenue decimal(38,2), gross_profit decimal(38,2), order_count long"
STORED = {
    "orders": f"order_id long, order_date date, customer_id long, {SUMS}",
    "returns": "order_id long",
    "profiles": "customer_id long, updated_at timestamp_ntz, update_id long, segment string",
    "buyers": f"order_date date, segment string, customer_id long, {SUMS}",
    "view": f"order_date date, segment string, {SUMS}, customer_count long",
}
FIGURES = ["revenue", "gross_profit", "order_count"]


def change_stream(spark: SparkSession, orders: str, returns: str, updates: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders, returns and profile updates as one stream; each row has the columns of its own kind."""
    kinds = {
        "order": order_stream(spark, orders, max_files_per_trigger).select("order_id", "order_date", "customer_id", "revenue", "cost"),
        "return": table_stream(spark, returns, RETURNS, max_files_per_trigger).select("order_id"),
        "profile": table_stream(spark, updates, UPDATES, max_files_per_trigger),
    }
    first, *others = (rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items())
    for rows in others:
        first = first.unionByName(rows, allowMissingColumns=True)
    return first


def _sums(sign: int = 1) -> list[Column]:
    return [F.sum(F.col(c) * sign).cast("long" if c == "order_count" else "decimal(38,2)").alias(c) for c in FIGURES]


def _segment_of(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """``rows`` with the segment of their customer's latest profile among ``profiles``."""
    wanted = profiles.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
    latest = wanted.groupBy("customer_id").agg(F.max_by("segment", F.struct("updated_at", "update_id")).alias("segment"))
    return rows.join(latest, "customer_id", "left").withColumn("segment", F.coalesce("segment", F.lit("Unknown")))


def apply_changes(changes: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store what ``changes`` do to the view, given all earlier batches."""
    spark = changes.sparkSession

    def earlier(name: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], STORED[name])
        stored = spark.read.schema(f"{STORED[name]}, batch_id long").parquet(f"{state_dir}/{name}")
        return stored.where(F.col("batch_id") < batch_id).drop("batch_id")

    def store(name: str, rows: DataFrame) -> DataFrame:
        write_batch_version(rows.to(spark.createDataFrame([], STORED[name]).schema), batch_id, f"{state_dir}/{name}")
        return spark.read.schema(STORED[name]).parquet(f"{state_dir}/{name}/batch_id={batch_id}")

    sales = changes.where("kind = 'order'").dropDuplicates(["order_id"]).select(
        "order_id", "order_date", "customer_id",
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        F.coalesce(F.col("revenue") - F.col("cost"), F.lit(0)).alias("gross_profit"),
        F.lit(1).cast("long").alias("order_count"),
    )
    orders = store("orders", sales.join(earlier("orders"), "order_id", "left_anti"))
    sent_back = changes.where("kind = 'return'").select("order_id").distinct()
    returns = store("returns", sent_back.join(earlier("returns"), "order_id", "left_anti"))
    updates = changes.where("kind = 'profile'").groupBy("customer_id").agg(
        F.max_by(F.struct("updated_at", "update_id", known_label("segment")), F.struct("updated_at", "update_id")).alias("latest"))
    profiles = store("profiles", updates.select("customer_id", "latest.*"))

    per_buyer = ["order_date", "customer_id"]
    gone = earlier("orders").join(returns, "order_id", "left_semi").groupBy(*per_buyer).agg(*_sums(-1))
    gone = _segment_of(gone, earlier("profiles"))
    kept = orders.join(earlier("returns").union(returns), "order_id", "left_anti").groupBy(*per_buyer).agg(*_sums())
    all_profiles = earlier("profiles").union(profiles)
    kept = _segment_of(kept, all_profiles)

    # all that a customer still has under the old segment moves to the new one
    seen = profiles.select("customer_id")
    was = _segment_of(seen, earlier("profiles")).withColumnRenamed("segment", "was")
    changed = was.join(_segment_of(seen, all_profiles), "customer_id").where("was != segment")
    held = earlier("buyers").unionByName(gone).drop("segment").join(changed, "customer_id")
    held = held.groupBy(*per_buyer, "was", "segment").agg(*_sums()).where("order_count != 0")
    leaving = held.select(*per_buyer, F.col("was").alias("segment"), *[(-F.col(c)).alias(c) for c in FIGURES])

    place = ["order_date", "segment", "customer_id"]
    moved = gone.unionByName(kept).unionByName(leaving).unionByName(held.drop("was"))
    buyers = store("buyers", moved.groupBy(*place).agg(*_sums()))
    before = earlier("buyers").where("customer_id IS NOT NULL").join(buyers.select(*place), place, "left_semi")
    before = before.groupBy(*place).agg(F.sum("order_count").alias("before"))
    count = F.coalesce("before", F.lit(0))
    came = (count + F.col("order_count") > 0).cast("long") - (count > 0).cast("long")
    differences = buyers.join(before, place, "left").withColumn("buyers", F.when(F.col("customer_id").isNotNull(), came).otherwise(0))
    store("view", differences.groupBy("order_date", "segment").agg(*_sums(), F.sum("buyers").alias("customer_count")))


def start_net_sales(changes: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start applying the stream of ``changes``; returns the started queries."""
    writer = changes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: apply_changes(batch, batch_id, state_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def net_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current view: revenue, gross profit, kept orders and their buyers per day and segment."""
    changes = spark.read.schema(STORED["view"]).parquet(f"{state_dir}/view")
    view = changes.groupBy("order_date", "segment").agg(*_sums(), F.sum("customer_count").alias("customer_count"))
    return view.where("order_count > 0").withColumns({c: money(c) for c in FIGURES[:2]})


NET_SALES_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, revenue, cost FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM order_returns)),
p AS (SELECT customer_id, regexp_replace(segment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM profile_updates
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT order_date, COALESCE(NULLIF(upper(s[1]) || lower(s[2:]), ''), 'Unknown') AS segment,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue,
  CAST(COALESCE(SUM(revenue - cost), 0) AS DECIMAL(18,2)) AS gross_profit,
  COUNT(*) AS order_count, COUNT(DISTINCT o.customer_id) AS customer_count
FROM o LEFT JOIN p ON o.customer_id = p.customer_id GROUP BY 1, 2
"""
