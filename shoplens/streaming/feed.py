"""The order feed read as a stream, and an idempotent versioned sink.

The feed is a folder (or a single file) of Parquet order batches read with
the declared order schema.  Sinks write each micro-batch into its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure
replaces itself instead of adding rows; the current table is the newest
version of every key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.schemas import ORDERS_SCHEMA
from shoplens.session import checkpoint_root
from shoplens.sources.files import read_note, read_parquet_if_exists, write_note


def table_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet files of a folder, a pattern or a single file as a stream.

    A batch takes all new files, or as many as one of the two limits allows.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # a stream source must be a folder or a pattern, so the last name becomes a pattern for itself
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(path if set("*?[{") & set(name) else f"{folder}/{{{name}}}")


def order_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Orders as a stream, typed by the declared schema."""
    return table_stream(spark, path, ORDERS_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def write_batch_version(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch as version ``batch_id`` (replaying it overwrites)."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """For every key, the row of the newest batch that wrote it.

    ``max_by`` over the batch id is a hash aggregate with a map-side partial
    step, so no sort of all versions is needed.
    """
    stored = StructType([*schema.fields, StructField("batch_id", LongType())])
    versions = read_parquet_if_exists(spark, path, stored)
    if versions is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*[F.col(k) for k in keys], *[F.col(f"_row.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def checkpoint_for(spark: SparkSession, sink: str) -> str:
    """Checkpoint folder for a streaming query writing to ``sink``.

    The sink folder holds the id of its checkpoint (in ``_checkpoint_id``,
    hidden from readers of the sink).  A sink without an id is new or was
    lost, so it gets a fresh checkpoint and the stream starts over instead of
    resuming into an empty sink.  Checkpoints live under the shared folder
    named by ``spark.checkpoint.dir``.
    """
    marker = f"{sink}/_checkpoint_id"
    checkpoint_id = read_note(spark, marker)
    if not checkpoint_id:
        checkpoint_id = uuid.uuid4().hex
        write_note(spark, marker, checkpoint_id)
    return f"{checkpoint_root(spark).rstrip('/')}/shoplens/streams/{checkpoint_id}"


def run_to_completion(queries) -> None:
    """Wait for ``availableNow`` queries and surface their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
