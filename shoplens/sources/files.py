"""File-level helpers: existence checks that only treat a missing path as
missing, and fingerprints of input files for staleness checks."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_missing_path(error: AnalysisException) -> bool:
    """True only for "path does not exist"; any other read failure is a real error."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if callable(condition) else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(error))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder as text columns, kept byte for byte:
    quoted fields may hold commas, quotes and line breaks, and surrounding
    white space is not trimmed."""
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_parquet_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path does not exist.

    With a ``schema``, a folder that holds no files yet is an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text ``write_note`` left at ``path``; None if there is none or its writing was stopped."""
    try:
        rows = spark.read.schema("note string").json(path).collect()
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
    return rows[0]["note"] if rows else None


def write_note(spark: SparkSession, path: str, note: str) -> None:
    """Keep a short text at ``path``, replacing the one before."""
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("overwrite").json(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the names, sizes and modification times of the files
    under ``paths``.

    Listing goes through the ``binaryFile`` source with the content column
    pruned, so no file is read, and the digest is one aggregate row (file
    count, total bytes, newest time and a sum of per-file hashes), so the
    driver never holds the listing.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").cast("string").alias("newest"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"),
    ).collect()[0]
    return json.dumps([row.files, row.bytes, row.newest, str(row.digest)])
