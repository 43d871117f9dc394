"""What changed between two deliveries of one source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def delivery_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows that ``before`` and ``after`` do not share, with ``change`` and ``copies``.

    ``change`` is ``added`` or ``removed`` where the key is in one delivery's differing rows only,
    and ``changed_from`` or ``changed_to`` where it is in both.  ``copies`` tells how many more
    times the row is on that side, so repeated rows count.  Both deliveries have the same columns,
    none of them a map; a null key is a key of its own.

    Digests of key ranges are compared first.  They are one row per range, and only rows of ranges
    that differ are shuffled and compared, so two nearly equal deliveries cost little more than
    reading them.
    """
    columns = before.columns
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    both = both.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(RANGES)))
    nulls = F.array(*[F.col(c).isNull() for c in columns])  # the hash passes over nulls, wherever they stand
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)") * F.col("_side")).alias(f"_{seed}") for seed in ("a", "b")]
    differing = both.groupBy("_range").agg(F.sum("_side").alias("_rows"), *sums).where("_rows != 0 OR _a != 0 OR _b != 0")
    # at most one row per range
    rows = both.join(F.broadcast(differing.select("_range")), "_range", "left_semi")
    rows = rows.groupBy(*columns).agg(F.sum("_side").alias("_more")).where("_more != 0")
    same_key = Window.partitionBy(key)
    changed = (F.min("_more").over(same_key) < 0) & (F.max("_more").over(same_key) > 0)
    new = F.col("_more") > 0
    change = F.when(changed, F.when(new, "changed_to").otherwise("changed_from")).otherwise(F.when(new, "added").otherwise("removed"))
    return rows.withColumn("change", change).select("change", F.abs("_more").alias("copies"), *columns)
