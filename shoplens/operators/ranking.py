"""Global ranking and running totals without a single-partition window.

A window ordered over the whole table (``Window.orderBy(...)`` with no
partition) sends every row to one task.  Here the rows are first split into
ordered value ranges ("buckets") whose boundaries are approximate quantiles of
the value, computed once as a scalar subquery.  A value so frequent that it
fills several buckets is split further by ranges of the key, which orders its
ties.  Ranks and running totals are then computed inside each bucket by an
ordinary partitioned window, and each bucket adds the row count and value sum
of all buckets before it.  The result is exact whatever the boundaries are,
because every bucket holds a contiguous range of the ordering.  The per-bucket
offsets form a table of at most twice ``buckets`` rows, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition of the session, so ranking spreads over the whole cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_below(bounds: Column, v: Column) -> Column:
    """How many of ``bounds`` lie below ``v``."""
    return F.array_position(F.sort_array(F.concat(bounds, F.array(v))), v) - 1


def _with_bucket(df: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """``df`` with ``_bucket``, ascending in the order of value descending, key ascending.

    A value that repeats among the quantile boundaries fills more than one
    bucket; its rows get as many key ranges as it has boundaries.  Decimals too
    large to be told apart as doubles are never split by key.
    """
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0).cast("bigint"))
    v, k = F.col(value).cast("double"), F.col(key).cast("double")
    fractions = [i / buckets for i in range(1, buckets)]
    values = F.percentile_approx(v, fractions, 10000)
    bounds = df.agg(
        F.struct(
            values.alias("values"),
            F.transform(values, lambda b: -b).alias("negated"),
            F.percentile_approx(k, fractions, 10000).alias("keys"),
        )
    ).scalar()
    kind = df.schema[value].dataType
    exact = F.abs(v) < float(2**53) / 10 ** (kind.scale if isinstance(kind, T.DecimalType) else 0)
    # one column for the subquery, so that it is planned once and not for every use
    below = count_below(F.col("_bounds.values"), v)
    above = count_below(F.col("_bounds.negated"), -v)
    placed = df.withColumn("_bounds", bounds).withColumns({"_below": below, "_above": above})
    placed = placed.withColumn("_equal", F.lit(buckets - 1) - F.col("_below") - F.col("_above"))
    part = F.floor(count_below(F.col("_bounds.keys"), k) * F.col("_equal") / buckets)
    part = F.when((F.col("_equal") > 1) & exact, F.coalesce(part, F.lit(0))).otherwise(buckets)
    code = (F.lit(buckets) - F.col("_below")) * (buckets + 1) + part
    return placed.withColumn("_bucket", code.cast("bigint")).drop("_bounds", "_below", "_above", "_equal")


def rank_with_running_total(
    df: DataFrame,
    key: str,
    value: str,
    rank_col: str = "rank",
    running_col: str | None = "cumulative",
    buckets: int | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Add ``rank`` (1..n by ``value`` descending, smaller ``key`` first on
    ties; unique and gapless), unless ``running_col`` is None the running
    total of ``value`` in that order, and with ``count_col`` the number n of
    ranked rows on every row.

    ``key`` is a number; ``value`` must not be null.  ``buckets`` defaults to ``default_buckets``.
    """
    buckets = buckets or default_buckets(df)
    bucketed = _with_bucket(df, key, value, buckets)
    in_bucket = Window.partitionBy("_bucket").orderBy(F.col(value).desc(), F.col(key).asc())
    cols = [F.row_number().over(in_bucket).alias("_rn")]
    stats = [F.count(F.lit(1)).alias("_n")]
    if running_col:
        cols.append(F.sum(value).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
        stats.append(F.sum(value).alias("_s"))
    ranked = bucketed.select("*", *cols)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = bucketed.groupBy("_bucket").agg(*stats).select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_n").over(everything).alias("_n_all"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")] if running_col else []),
    )
    out = ranked.join(F.broadcast(offsets), "_bucket").withColumn(
        rank_col, (F.col("_n_before") + F.col("_rn")).cast("bigint")
    )
    if count_col:
        out = out.withColumn(count_col, F.col("_n_all").cast("bigint"))
    if running_col:
        value_type = df.schema[value].dataType
        out = out.withColumn(running_col, (F.col("_s_before") + F.col("_run")).cast(value_type))
    return out.drop("_bucket", "_rn", "_run", "_n_before", "_s_before", "_n_all")


def top_fraction(ranked: DataFrame, fraction: float = 0.1, rank_col: str = "rank") -> DataFrame:
    """Rows of rank 1 .. floor(n * fraction), n the number of ranked rows."""
    n = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked.where(F.col(rank_col) <= F.floor(n * F.lit(float(fraction))))


def top_k(df: DataFrame, k: int, value: str, key: str) -> DataFrame:
    """The ``k`` rows with the largest ``value``, smaller ``key`` first on ties.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort.
    """
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


CUMULATIVE_PRODUCT_REVENUE_SQL = """
WITH p AS (SELECT product_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
           FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, revenue, ROW_NUMBER() OVER w AS rank,
       CAST(SUM(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative
FROM p WINDOW w AS (ORDER BY revenue DESC, product_id)
"""

TOP_DECILE_PRODUCTS_SQL = """
WITH p AS (SELECT product_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
           FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT product_id, revenue, ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS rank,
             COUNT(*) OVER () AS n FROM p)
SELECT product_id, revenue, rank FROM r WHERE rank <= n // 10
"""
