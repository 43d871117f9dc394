"""Loading raw sources by column name into typed copies, with a quarantine.

Columns bind by name (case-insensitive), never by position.  Each value is
converted with ``try_cast``: a value that cannot be converted becomes null,
and its row is also copied to the source's quarantine together with the
names of the failing columns.  No row is dropped or de-duplicated.  Outputs
are overwritten, so a rerun gives the same rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas as S
from shoplens.sources.files import read_csv_text


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw source file or folder; CSV is read as text columns with a header."""
    if fmt == "csv":
        return read_csv_text(spark, path)
    return spark.read.format(fmt).load(path)


def type_with_quarantine(raw: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Typed rows (failed casts null) and the rows that failed, with the
    comma-separated failing column names in ``failed_columns``."""
    present = {c.lower(): c for c in raw.columns}
    typed_cols, failed = [], []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            typed_cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{name}`")
        if raw.schema[name].dataType == field.dataType:
            value = src
        else:
            value = src.try_cast(field.dataType)
            failed.append(F.when(src.isNotNull() & value.isNull(), F.lit(field.name)))
        typed_cols.append(value.alias(field.name))
    failed_col = F.concat_ws(",", *failed) if failed else F.lit("")
    marked = raw.select(*typed_cols, failed_col.alias("failed_columns"))
    good = marked.drop("failed_columns")
    bad = marked.where(F.col("failed_columns") != "")
    return good, bad


def ingest_sources(
    spark: SparkSession,
    raw_paths: dict[str, str],
    target: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Type each raw source and write ``target/typed/<name>`` and
    ``target/quarantine/<name>``; returns (table_name, row_count, bad_rows)
    counted from the written files."""
    reports = []
    for name in S.SOURCE_NAMES:
        good, bad = type_with_quarantine(read_raw(spark, raw_paths[name], fmt), S.SCHEMAS[name])
        good.write.mode("overwrite").parquet(f"{target}/typed/{name}")
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
        written = spark.read.parquet(f"{target}/typed/{name}")
        quarantined = spark.read.parquet(f"{target}/quarantine/{name}")
        reports.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                quarantined.agg(F.count(F.lit(1))).scalar().alias("bad_rows"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def raw_paths_of(source_dir: str, ext: str = "parquet") -> dict[str, str]:
    """Paths ``<source_dir>/<name>.<ext>`` of the six sources."""
    return {name: os.path.join(source_dir, f"{name}.{ext}") for name in S.SOURCE_NAMES}


# Row counts of already typed sources (nothing fails its cast), stated in SQL.
INGEST_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST(0 AS BIGINT) AS bad_rows FROM {name}" for name in S.SOURCE_NAMES
)
