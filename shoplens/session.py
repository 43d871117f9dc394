"""Session helpers: building a session and locating shared folders.

Library code never invents a machine-local folder.  Checkpoints and streaming
state go under the folder the cluster names in ``spark.checkpoint.dir``;
written tables go under ``shoplens.output.dir`` when set, else under the
session's warehouse folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shoplens.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None  # sessions without a SparkContext (Spark Connect) only have the setting
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, so outputs of two inputs never mix.

    Local paths are made absolute first; URIs (``scheme://...``) are used as
    given.
    """
    key = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under which jobs over ``source_dir`` write their tables."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return f"{base.rstrip('/')}/shoplens/{source_tag(source_dir)}"


def state_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under the shared checkpoint folder for state of jobs over ``source_dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/shoplens/{source_tag(source_dir)}"
