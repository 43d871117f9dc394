"""Bit maps of hashes that let rows without a match skip a join.

A join that shuffles whole texts to find a few of them costs as much disk as the corpus
takes.  A map of the sought hashes is small enough to send to every task; rows it
does not mark surely have no match, so only the others need to be moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

MAX_MAP_BITS = 28
CHUNK_BITS = 15  # of Spark's bitmap aggregates: 4 KB


def split_by_hash(rows: DataFrame, row_hash: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit hash may be in ``hashes`` (one column), and those whose hash surely is not.

    The map has at least 64 bits for each hash, up to a fixed size of 32 MB.  Beyond
    about four million hashes more of the others count as possible matches.
    """
    size = max(CHUNK_BITS, min(MAX_MAP_BITS, hashes.count().bit_length() + 6))

    def chunk(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - size + CHUNK_BITS) if size > CHUNK_BITS else F.lit(0).cast("long")

    def place(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - size).bitwiseAND(2**CHUNK_BITS - 1)

    value = F.col("hash")
    marks = hashes.toDF("hash").groupBy(chunk(value).alias("chunk")).agg(F.bitmap_construct_agg(place(value)).alias("bits"))
    marks = F.broadcast(saved(marks, "marks").alias("_map"))
    byte = F.conv(F.hex(F.substring("_map.bits", F.shiftright(place(row_hash), 3).cast("int") + 1, F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), place(row_hash).bitwiseAND(7).cast("int")) == 1
    found = (chunk(row_hash) == F.col("_map.chunk")) & marked
    return rows.join(marks, found, "left_semi"), rows.join(marks, found, "left_anti")
