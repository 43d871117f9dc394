"""Visits kept current from a stream of web events that arrive in any order.

Every batch adds its events to the stored ones and works out the visits of the users it
mentions anew, so a late event can extend a visit or join two.  Each user's newest visits
replace the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.timeline import visits
from shoplens.streaming.feed import write_batch_version

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"
VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count long, purchased boolean"


def add_events(batch: DataFrame, batch_id: int, out_dir: str, gap_minutes: int = 30) -> None:
    """Store the events of one batch and the visits of its users; running a batch again changes nothing."""
    write_batch_version(batch.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct(), batch_id, f"{out_dir}/events")
    known = batch.sparkSession.read.schema(f"{EVENTS}, batch_id long").parquet(f"{out_dir}/events").where(F.col("batch_id") <= batch_id)
    users = known.where(F.col("batch_id") == batch_id).select("user_id").distinct()
    write_batch_version(visits(known.join(users, "user_id", "left_semi"), gap_minutes), batch_id, f"{out_dir}/visits")


def start_visits(events: DataFrame, out_dir: str, checkpoint_dir: str, gap_minutes: int = 30, available_now: bool = True):
    """Start keeping the visits of the stream ``events`` current; returns the started queries."""
    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: add_events(batch, batch_id, out_dir, gap_minutes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def visits_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current visits of every user."""
    stored = spark.read.schema(f"{VISITS}, batch_id long").parquet(f"{out_dir}/visits")
    newest = stored.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["user_id", "batch_id"], "left_semi").drop("batch_id")
