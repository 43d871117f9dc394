"""The whole batch job and its row-count report.

``full_refresh`` runs: ingest the six sources into typed copies, build the
star schema, compute the 62 measures, build the five views and publish the
ten warehouse tables.  Each step overwrites its outputs and then records a
step marker holding a fingerprint of its inputs.  A restarted run skips a
step only when its marker matches the current inputs, so a stop at any point
followed by a new start gives the same published tables as one
uninterrupted run, and a second run on unchanged input rewrites nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas as S
from shoplens.operators.timepoint import parse_as_of
from shoplens.plans import measures as M
from shoplens.plans.star import STAR_ROW_COUNT_SQL, STAR_TABLES, star_schema
from shoplens.plans.views import VIEW_NAMES, row_count_sql
from shoplens.sources.files import fingerprint, read_note, write_note
from shoplens.sources.ingest import ingest_sources, raw_paths_of
from shoplens.sources.tables import Sources, typed
from shoplens.sources.warehouse import PUBLISH_WAREHOUSE_SQL, build_star_schema, publish_warehouse


def source_row_counts(sources) -> DataFrame:
    """Rows of each source and of each star table, ten rows."""
    frames = {name: sources.table(name) for name in S.SOURCE_NAMES}
    frames.update(star_schema(sources.orders, sources.customers, sources.products))
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, rows)


class TypedSources(Sources):
    """Sources read from the typed copies an ingest step wrote."""

    def __init__(self, spark: SparkSession, typed_dir: str):
        super().__init__(spark, typed_dir)

    def _read(self, name: str) -> DataFrame:
        return typed(self.spark.read.parquet(f"{self.source_dir}/{name}"), S.SCHEMAS[name])

    @property
    def orders(self):
        return self._read(S.ORDERS)

    @property
    def customers(self):
        return self._read(S.CUSTOMERS)

    @property
    def products(self):
        return self._read(S.PRODUCTS)

    @property
    def marketing(self):
        return self._read(S.MARKETING)

    @property
    def stock(self):
        return self._read(S.STOCK)

    @property
    def returns(self):
        return self._read(S.RETURNS)


def _marker_path(target: str, step: str) -> str:
    return f"{target}/_steps/{step}"


def _done(spark: SparkSession, target: str, step: str, stamp: str) -> bool:
    return read_note(spark, _marker_path(target, step)) == stamp


def _mark(spark: SparkSession, target: str, step: str, stamp: str) -> None:
    write_note(spark, _marker_path(target, step), stamp)


STEPS = ("ingest", "star", "measures", "publish")


def _begin(spark: SparkSession, target: str, step: str) -> None:
    """Void the marks of ``step`` and all later ones before their tables change."""
    for later in STEPS[STEPS.index(step) :]:
        _mark(spark, target, later, "")


def full_refresh(
    spark: SparkSession,
    raw_paths: dict[str, str],
    target: str,
    as_of=None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the whole batch job into ``target`` and return (table_name,
    row_count) of the ten published tables."""
    inputs = fingerprint(spark, *raw_paths.values())
    stamp = f"{inputs}|{parse_as_of(as_of).isoformat()}"

    if not _done(spark, target, "ingest", inputs):
        _begin(spark, target, "ingest")
        ingest_sources(spark, raw_paths, f"{target}/staging", fmt)
        _mark(spark, target, "ingest", inputs)
    sources = TypedSources(spark, f"{target}/staging/typed")

    warehouse = f"{target}/warehouse"
    if not _done(spark, target, "star", inputs):
        _begin(spark, target, "star")
        build_star_schema(sources, warehouse)
        _mark(spark, target, "star", inputs)

    # The grains are computed once, for the measures and the views.
    grains = M.OrderGrains(sources.orders, shared_scan=True)
    if not _done(spark, target, "measures", stamp):
        _begin(spark, target, "measures")
        M.all_measures(sources, as_of, grains=grains).write.mode("overwrite").parquet(f"{target}/staging/measures")
        _mark(spark, target, "measures", stamp)
    measures = spark.read.parquet(f"{target}/staging/measures")

    if not _done(spark, target, "publish", stamp):
        _begin(spark, target, "publish")
        publish_warehouse(sources, warehouse, as_of, measures=measures, star_dir=warehouse, grains=grains)
        _mark(spark, target, "publish", stamp)

    names = list(STAR_TABLES) + ["metrics"] + list(VIEW_NAMES)
    rows = [
        spark.read.parquet(f"{warehouse}/{n}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, rows)


def full_refresh_from_folder(spark: SparkSession, source_dir: str, target: str, as_of=None) -> DataFrame:
    """``full_refresh`` over the six ``<name>.parquet`` sources of a folder."""
    return full_refresh(spark, raw_paths_of(source_dir), target, as_of)


SOURCE_ROW_COUNTS_SQL = row_count_sql(
    "table_name", {**{name: f"SELECT COUNT(*) FROM {name}" for name in S.SOURCE_NAMES}, **STAR_ROW_COUNT_SQL}
)
FULL_REFRESH_SQL = PUBLISH_WAREHOUSE_SQL
