"""Several tables published as one unit.

A publication writes all its tables into a folder of its own and appends one line to the list
of versions last.  Readers take the newest listed version, so they see either all new tables or
all old ones, and a stop at any point leaves the old version in place.  Folders of earlier
versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import is_missing_path

VERSIONS = "version long, folder string"


def _listed(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """The newest listed version's number and folder; 0 and None before the first."""
    try:
        lines = spark.read.schema(VERSIONS).json(f"{target}/_versions")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return 0, None
    found = lines.agg(F.max(F.struct("version", "folder")).alias("newest")).first()["newest"]
    return (found["version"], found["folder"]) if found else (0, None)


class Publication:
    """New versions of the tables under ``target``, invisible to readers until ``finish``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        self.folder = f"version-{uuid.uuid4().hex}"

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` as ``name`` and return it as read back, for later tables to build on."""
        path = f"{self.target}/{self.folder}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def finish(self) -> None:
        """Make the written tables the current version."""
        line = [(_listed(self.spark, self.target)[0] + 1, self.folder)]
        self.spark.createDataFrame(line, VERSIONS).coalesce(1).write.mode("append").json(f"{self.target}/_versions")


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the current version under ``target``."""
    folder = _listed(spark, target)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing is published under {target}")
    return spark.read.parquet(f"{target}/{folder}/{name}")
