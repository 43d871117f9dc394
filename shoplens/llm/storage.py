"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder all executors share; a temporary one only in a local session that names none."""
    root = checkpoint_root(spark, required=not spark.sparkContext.master.startswith("local"))
    if not root:
        root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark)
    return root.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from files every executor can read, so a lost executor
    never forces the whole history to run again.
    """
    path = f"{shared_folder(df.sparkSession)}/llm-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
