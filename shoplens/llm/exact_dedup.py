"""Exact duplicate removal through an extendible-hash index on shared files.

Every text gets a 64-bit key.  A directory of key prefixes is doubled until no
bucket holds more than ``capacity`` keys; a bucket keeps the shortest prefix at which
it fits.  The index is written in key order, so each task owns a range of keys.  A key
that the index holds once belongs to a text without copies.  Texts that meet under one
key are chained in its bucket and compared byte by byte.  Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.key_maps import split_by_hash
from shoplens.llm.storage import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_CAPACITY = 1_000_000


def normalized_text(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """Directory (entry, bucket_prefix, local_depth) over ``keys`` and its global depth.

    ``keys`` has one row per 64-bit ``key``.  The directory doubles while a
    bucket is overfull; entries whose common parent fits share that parent as
    their bucket.
    """
    depth = 0
    while depth < 48:
        entry = _prefix(F.col("key"), depth)
        overfull = (
            keys.groupBy(entry.alias("entry"))
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > capacity)
            .agg(F.max("n"))
            .first()[0]
        )
        if overfull is None:
            break
        depth += max(1, (overfull // capacity).bit_length())
    entries = keys.groupBy(_prefix(F.col("key"), depth).alias("entry")).agg(F.count("*").alias("n"))
    local, bucket = F.lit(depth), F.col("entry")
    for d in range(depth - 1, 0, -1):
        parent = F.shiftrightunsigned(F.col("entry"), depth - d)
        entries = entries.withColumn(f"n{d}", F.sum("n").over(Window.partitionBy(parent)))
        local = F.when(F.col(f"n{d}") <= capacity, d).otherwise(local)
        bucket = F.when(F.col(f"n{d}") <= capacity, parent).otherwise(bucket)
    return entries.select("entry", bucket.alias("bucket_prefix"), local.alias("local_depth")), depth


def _prefix(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def key_index(rows: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Index of ``rows`` (doc_id, key, text_sha256): one entry per key, with its bucket and number of rows."""
    keys = saved(
        rows.groupBy("key").agg(
            F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id"), F.min("text_sha256").alias("text_sha256")
        ),
        "entries",
    )
    table, depth = directory(keys, capacity)
    bucket = F.concat_ws("/", "local_depth", "bucket_prefix").alias("bucket")
    placed = keys.withColumn("entry", _prefix(F.col("key"), depth)).join(table, "entry").select(*keys.columns, bucket)
    return saved(placed.repartitionByRange("key").sortWithinPartitions("key"), "index")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_CAPACITY,
    key_bits: int = 64,
) -> DataFrame:
    """One row per input row: its id, the id that stays, group size and digest.

    The smallest id of a group of equal texts stays; ``kept`` marks it.  Null
    and empty texts form one group.  A row that repeats an id with the same
    text is reported again with the same answer.  Other input columns are
    ignored.  ``key_bits`` shortens the keys, which forces collisions.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized_text(F.col(text_col)).alias("t"))
    key, digest = F.shiftleft(F.xxhash64("t"), 64 - key_bits), F.sha2(F.col("t"), 256).alias("text_sha256")
    rows = saved(texts.select("doc_id", key.alias("key"), digest), "keys")
    index = key_index(rows, capacity)
    single = index.where("n_rows = 1").select(
        "bucket", "key", "text_sha256", F.col("first_id").alias("keep_id"), F.col("n_rows").alias("group_size")
    )
    # only texts that share a key are compared; a map of these keys finds them, so that the
    # other texts are never shuffled; grouping by the text lets every task reduce its copies
    # before they meet in the bucket
    shared = saved(index.where("n_rows > 1").select("bucket", F.col("key").alias("shared_key")), "shared")
    compared, _ = split_by_hash(texts, key, shared.select("shared_key"))
    chained = (
        compared.join(shared, key == F.col("shared_key"))
        .groupBy("bucket", "t")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", key.alias("key"), digest, "keep_id", "group_size")
    )
    return rows.join(single.union(chained), ["key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
        "bucket",
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text repeats that of a smaller ``doc_id``.

    Of rows that repeat both id and text one stays.  The surplus is found from ids
    and digests alone; only rows whose id may belong to it are written and joined.
    """
    found = exact_duplicates(docs).groupBy("doc_id", "text_sha256")
    found = found.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    surplus = saved(found, "surplus").alias("surplus")
    row_id = F.xxhash64("doc_id")
    doubtful, unique = split_by_hash(docs, row_id, surplus.select(row_id))
    doubtful = saved(doubtful, "doubtful").alias("docs")
    digest = F.sha2(normalized_text(F.col("docs.text")), 256)
    same = F.col("docs.doc_id").eqNullSafe(F.col("surplus.doc_id")) & (digest == F.col("surplus.text_sha256"))
    repeated = doubtful.join(surplus.where("kept"), same, "left_semi")
    repeated = repeated.select(F.struct("docs.doc_id", digest).alias("copy"), F.struct("docs.*").alias("doc"))
    return unique.union(doubtful.join(surplus, same, "left_anti")).union(repeated.dropDuplicates(["copy"]).select("doc.*"))
