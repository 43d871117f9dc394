"""Typed access to the six shop sources.

Columns are selected and cast by name against the declared schemas, so the
scan reads only the columns a query uses and a reordered input gives the same
table.  Casting an already typed column is a no-op that Catalyst removes, so
filters still reach the Parquet reader.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas as S
from shoplens.sources.files import read_csv_text


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name and cast them; a missing column is null."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        src = F.col(f"`{name}`") if name is not None else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside a source folder (``<dir>/<name>.<fmt>``)."""
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table and type it by the declared schema.

    Parquet is read as stored; CSV is read with a header as text and every
    column is cast by name, dates and timestamps parsed from ISO text.
    """
    path = source_path(source_dir, name, fmt)
    if fmt == "csv":
        raw = read_csv_text(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return typed(raw, S.SCHEMAS[name])


class Sources:
    """The six typed sources of one folder, opened lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def path(self, name: str) -> str:
        """Where source ``name`` is stored."""
        return source_path(self.source_dir, name, self.fmt)

    @cached_property
    def orders(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.ORDERS, self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.CUSTOMERS, self.fmt)

    @cached_property
    def products(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.PRODUCTS, self.fmt)

    @cached_property
    def marketing(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.MARKETING, self.fmt)

    @cached_property
    def stock(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.STOCK, self.fmt)

    @cached_property
    def returns(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, S.RETURNS, self.fmt)

    def table(self, name: str) -> DataFrame:
        return {
            S.ORDERS: lambda: self.orders,
            S.CUSTOMERS: lambda: self.customers,
            S.PRODUCTS: lambda: self.products,
            S.MARKETING: lambda: self.marketing,
            S.STOCK: lambda: self.stock,
            S.RETURNS: lambda: self.returns,
        }[name]()


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """Open the six sources of ``source_dir`` (``<name>.parquet`` or ``<name>.csv``)."""
    return Sources(spark, source_dir, fmt)


def register_views(sources: Sources, prefix: str = "") -> list[str]:
    """Register the six typed sources as temporary views (``shop_orders`` and
    so on, with an optional prefix) for ad-hoc ``spark.sql`` queries; returns
    the view names."""
    names = []
    for name in S.SOURCE_NAMES:
        sources.table(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
