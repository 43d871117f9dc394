"""Streaming jobs fed in several batches with late rows, stopped and restarted."""

import os

from pyspark.sql import functions as F

from shoplens.plans.views import daily_kpis
from shoplens.sources.tables import load_sources
from shoplens.streaming.daily_kpis import daily_kpis_table, start_daily_kpis
from shoplens.streaming.fact_merge import merged_fact, start_fact_merge
from shoplens.streaming.feed import checkpoint_for, order_stream, run_to_completion
from shoplens.streaming.hourly import hourly_orders_table, start_hourly_orders
from tests.conftest import assert_same_rows, data_dir


def _split_feed(spark, folder, parts):
    """Write the odd orders as ``parts`` files in arrival order; late rows stay late."""
    orders = load_sources(spark, data_dir("odd")).orders
    indexed = orders.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    size = orders.count() // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = indexed.where((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    return orders


def test_daily_kpis_stream_survives_restart(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    orders = _split_feed(spark, feed, 4)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = order_stream(spark, f"{feed}/part-00[0-1]/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_daily_kpis(first, out, ckpt))
    partial = daily_kpis_table(spark, out).count()
    assert partial > 0
    whole = order_stream(spark, f"{feed}/part-*/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_daily_kpis(whole, out, ckpt))
    run_to_completion(start_daily_kpis(whole, out, ckpt))
    assert_same_rows(daily_kpis_table(spark, out).collect(), daily_kpis(orders).collect())


def test_hourly_stream_counts_late_rows(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    orders = _split_feed(spark, feed, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = order_stream(spark, f"{feed}/part-*/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_hourly_orders(stream, out, ckpt))
    expected = (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "order_timestamp").cast("timestamp_ntz").alias("w"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)"))
    )
    assert_same_rows(hourly_orders_table(spark, out).collect(), expected.collect())


def test_fact_merge_is_idempotent_across_batches(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    orders = _split_feed(spark, feed, 5)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = order_stream(spark, f"{feed}/part-*/*.parquet", max_files_per_trigger=2)
    run_to_completion(start_fact_merge(stream, out, ckpt))
    run_to_completion(start_fact_merge(stream, out, ckpt))
    got = merged_fact(spark, out).drop("net_revenue")
    assert got.count() == orders.select("order_id").distinct().count()
    assert_same_rows(got.collect(), orders.distinct().collect())


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    orders = _split_feed(spark, feed_dir, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = order_stream(spark, f"{feed_dir}/part-*/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_fact_merge(stream, out, ckpt))
    before = sorted(merged_fact(spark, out).collect())
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    # The run is made to look as if it stopped after writing its last batch
    # but before recording that batch as committed; the restart replays it.
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")
    run_to_completion(start_fact_merge(stream, out, ckpt))
    assert sorted(merged_fact(spark, out).collect()) == before
    assert merged_fact(spark, out).count() == orders.select("order_id").distinct().count()


def test_replayed_batch_keeps_daily_kpis_exact(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    orders = _split_feed(spark, feed_dir, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = order_stream(spark, f"{feed_dir}/part-*/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_daily_kpis(stream, out, ckpt))
    for name in ("sums", "buyers"):
        commits = [n for n in os.listdir(f"{ckpt}/{name}/commits") if n.isdigit()]
        last = max(commits, key=int)
        # Made to look as if the run stopped before committing its last batch.
        os.remove(f"{ckpt}/{name}/commits/{last}")
        if os.path.exists(f"{ckpt}/{name}/commits/.{last}.crc"):
            os.remove(f"{ckpt}/{name}/commits/.{last}.crc")
    run_to_completion(start_daily_kpis(stream, out, ckpt))
    assert_same_rows(daily_kpis_table(spark, out).collect(), daily_kpis(orders).collect())


def test_hourly_stream_over_several_batches(spark, scratch_dir):
    orders = load_sources(spark, data_dir("sf0.01")).orders
    indexed = orders.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    size = orders.count() // 4 + 1
    for i in range(4):
        part = indexed.where((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
        part.coalesce(1).write.parquet(f"{scratch_dir}/feed/part-{i:03d}")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream = order_stream(spark, f"{scratch_dir}/feed/part-*/*.parquet", max_files_per_trigger=1)
    run_to_completion(start_hourly_orders(stream, out, ckpt))
    expected = (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "order_timestamp").cast("timestamp_ntz").alias("w"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)"))
    )
    assert_same_rows(hourly_orders_table(spark, out).collect(), expected.collect())


def test_a_sink_without_batches_reads_as_an_empty_table(spark, scratch_dir):
    out = f"{scratch_dir}/hourly"
    checkpoint_for(spark, out)
    assert hourly_orders_table(spark, out).collect() == []
