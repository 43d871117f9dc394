"""Writing and reopening the star schema, the views and the warehouse.

Every write replaces the previous copy (``mode("overwrite")``), so a rerun or
a restart after a stop gives the same tables.  Written counts are read back
from the files, which for Parquet comes from footers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import measures as M
from shoplens.plans.star import (
    STAR_ROW_COUNT_SQL,
    STAR_TABLES,
    fact_columns,
    read_fact,
    star_schema,
    write_star,
    write_table,
)
from shoplens.plans.views import (
    VIEW_NAMES,
    VIEW_ROW_COUNT_SQL,
    VIEW_ROW_COUNTS_SQL,
    monthly_from_daily,
    row_count_sql,
    stringify_dates,
    summary_views,
)
from shoplens.sources.files import read_parquet_if_exists

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_ROWS_PER_FILE = 1_000_000


def _counts(spark: SparkSession, label: str, frames: dict[str, DataFrame]) -> DataFrame:
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV that reads back unchanged: quoted text, empty field for null.

    Text may hold line breaks, so a file can only be read whole, by one task; a file therefore
    gets a limited number of rows.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its schema."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    return reader.csv(path)


def build_star_schema(sources, target: str) -> DataFrame:
    """Write fact_orders, dim_customer, dim_product and dim_date under
    ``target`` (each replacing its earlier copy) and return the written fact."""
    spark = sources.spark
    write_star(star_schema(sources.orders, sources.customers, sources.products), target)
    return fact_columns(read_fact(spark, target))


def export_star_csv(sources, target: str) -> DataFrame:
    """The four star tables as headed CSV folders under ``target``; returns
    (table_name, row_count) of the rows read back."""
    spark = sources.spark
    star = star_schema(sources.orders, sources.customers, sources.products)
    for name, df in star.items():
        write_csv(df, f"{target}/{name}")
    back = {name: read_csv(spark, f"{target}/{name}", df.schema) for name, df in star.items()}
    return _counts(spark, "table_name", back)


def export_views_csv(sources, target: str) -> DataFrame:
    """The five views as headed CSV folders with dates and months as text;
    returns (view_name, row_count) of the rows read back."""
    spark = sources.spark
    views = summary_views(sources.orders, sources.customers, sources.products)
    back = {}
    for name, df in views.items():
        text = stringify_dates(df)
        write_csv(text, f"{target}/{name}")
        back[name] = read_csv(spark, f"{target}/{name}", text.schema)
    return _counts(spark, "view_name", back)


def publish_warehouse(
    sources,
    target: str,
    as_of=None,
    measures: DataFrame | None = None,
    star_dir: str | None = None,
    database: str | None = None,
    grains=None,
) -> DataFrame:
    """Replace the ten warehouse tables under ``target``: the four star
    tables, ``metrics`` (62 name/value rows) and the five views with dates and
    months stored as text.  Returns (table_name, row_count) read back.

    With ``star_dir`` the star tables are copied from an already written star
    instead of being derived again from the sources; when ``star_dir`` is
    ``target`` itself the star is already in place and is kept.  With
    ``database`` the ten tables are also registered in the session catalog
    under that database.  ``grains`` lets the views reuse order grains
    already computed for the measures (see ``summary_views``).
    """
    spark = sources.spark
    if star_dir is None:
        write_star(star_schema(sources.orders, sources.customers, sources.products), target, database)
    elif star_dir.rstrip("/") != target.rstrip("/"):
        star = {name: spark.read.parquet(f"{star_dir}/{name}") for name in STAR_TABLES}
        star["fact_orders"] = fact_columns(star["fact_orders"])
        write_star(star, target, database)
    if measures is None:
        measures = M.all_measures(sources, as_of)
    write_table(M.metrics_long(measures).coalesce(1), target, "metrics", database)
    views = summary_views(sources.orders, sources.customers, sources.products, grains)
    daily_dir = f"{target}/_staging/daily_kpis"
    views["daily_kpis"].write.mode("overwrite").parquet(daily_dir)
    views["daily_kpis"] = spark.read.parquet(daily_dir)
    views["monthly_kpis"] = monthly_from_daily(views["daily_kpis"])
    for name, df in views.items():
        write_table(stringify_dates(df), target, name, database)
    names = list(STAR_TABLES) + ["metrics"] + list(VIEW_NAMES)
    return _counts(spark, "table_name", {n: spark.read.parquet(f"{target}/{n}") for n in names})


def read_star_with_fallback(sources, star_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Open the saved star under ``star_dir``; when no fact table is saved
    there, use the raw orders, customers and products (no date dimension).

    Returns the opened tables and a report (table_name, origin, row_count).
    Only a missing fact path triggers the fallback; other failures raise.
    """
    spark = sources.spark
    fact = read_parquet_if_exists(spark, f"{star_dir}/fact_orders")
    if fact is not None:
        tables = {"fact_orders": fact}
        for name in STAR_TABLES[1:]:
            tables[name] = spark.read.parquet(f"{star_dir}/{name}")
        origin = "saved"
    else:
        tables = {
            "fact_orders": sources.orders,
            "dim_customer": sources.customers,
            "dim_product": sources.products,
        }
        origin = "raw"
    report = _counts(spark, "table_name", tables).select(
        "table_name", F.lit(origin).alias("origin"), "row_count"
    )
    return tables, report


def read_saved_views(spark: SparkSession, views_dir: str) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Open whichever of the five views are saved under ``views_dir``.

    Missing views are skipped without error.  Returns the opened views and a
    report (view_name, row_count), or None when none is saved.
    """
    found = {}
    for name in VIEW_NAMES:
        df = read_parquet_if_exists(spark, f"{views_dir}/{name}")
        if df is not None:
            found[name] = df
    if not found:
        return found, None
    return found, _counts(spark, "view_name", found)


# Row-count reports of the writing jobs, stated in SQL over the sources.
EXPORT_STAR_CSV_SQL = row_count_sql("table_name", STAR_ROW_COUNT_SQL)
EXPORT_VIEWS_CSV_SQL = VIEW_ROW_COUNTS_SQL
PUBLISH_WAREHOUSE_SQL = row_count_sql(
    "table_name", {**STAR_ROW_COUNT_SQL, "metrics": "SELECT 62", **VIEW_ROW_COUNT_SQL}
)
READ_STAR_WITH_FALLBACK_SQL = row_count_sql("table_name", STAR_ROW_COUNT_SQL, " 'saved' AS origin,")
READ_SAVED_VIEWS_SQL = VIEW_ROW_COUNTS_SQL
