"""Command line.

``python -m shoplens full-refresh SOURCE_DIR TARGET_DIR [--as-of D] [--format csv]``
    runs the whole batch job (restartable).
``python -m shoplens show JOB SOURCE_DIR``
    prints the result of one query.
``python -m shoplens stream FEED_DIR OUT_DIR``
    keeps the daily KPI view, the hourly windows and the merged fact current
    from a folder where order batches arrive, until stopped; checkpoints go
    under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from shoplens import jobs
from shoplens.plans.pipeline import full_refresh
from shoplens.session import build_session
from shoplens.sources.ingest import raw_paths_of
from shoplens.streaming import daily_kpis, fact_merge, hourly
from shoplens.streaming.feed import checkpoint_for, order_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh", help="load, model, measure and publish")
    refresh.add_argument("source_dir")
    refresh.add_argument("target_dir")
    refresh.add_argument("--as-of", default=None)
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    show = sub.add_parser("show", help="print the result of one query")
    show.add_argument("job")
    show.add_argument("source_dir")
    show.add_argument("--rows", type=int, default=50)
    stream = sub.add_parser("stream", help="keep the streaming views current")
    stream.add_argument("feed_dir")
    stream.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "full-refresh":
        paths = raw_paths_of(args.source_dir, "csv" if args.format == "csv" else "parquet")
        full_refresh(spark, paths, args.target_dir, args.as_of, args.format).show(truncate=False)
    elif args.command == "show":
        getattr(jobs, args.job)(spark, args.source_dir).show(args.rows, truncate=False)
    else:
        feed = order_stream(spark, args.feed_dir)
        sinks = {name: f"{args.out_dir}/{name}" for name in ("daily_kpis", "hourly_orders", "fact_versions")}
        ckpt = {name: checkpoint_for(spark, sink) for name, sink in sinks.items()}
        running = (
            daily_kpis.start_daily_kpis(feed, sinks["daily_kpis"], ckpt["daily_kpis"], False)
            + hourly.start_hourly_orders(feed, sinks["hourly_orders"], ckpt["hourly_orders"], False)
            + fact_merge.start_fact_merge(feed, sinks["fact_versions"], ckpt["fact_versions"], False)
        )
        spark.streams.awaitAnyTermination()
        for query in running:
            query.stop()


if __name__ == "__main__":
    main()
