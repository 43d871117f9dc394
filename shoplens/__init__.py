"""shoplens: retail analytics on Spark.

The library turns six raw shop sources (orders, customers, products, marketing
spend, stock snapshots and returns) into a star schema, 62 business measures,
five summary views and date-sliced report panels.  Every step is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst prunes columns, pushes date filters into the Parquet scan and plans
the joins and shuffles.

Sub-packages:

* ``shoplens.sources``   - typed loading, ingestion with quarantine, exports
                           and the published warehouse.
* ``shoplens.functions`` - column expressions (calendar, money, safe ratios).
* ``shoplens.operators`` - filters, joins, aggregates, ranking, windows,
                           data quality, cohorts and table preparation.
* ``shoplens.plans``     - star schema, views, measures, reports, layouts and
                           the full refresh job.
* ``shoplens.streaming`` - streaming daily KPIs, hourly event-time windows and
                           the incremental fact merge.
* ``shoplens.jobs``      - one ``(spark, source_dir)`` entry point per query.
"""

__version__ = "0.1.0"
