"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node reachable.

    Each step points the larger neighbours of a node, then the node itself, at
    its smallest neighbour, until every component is a star around its root.
    The number of links never grows and every step starts from a written table.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = saved(larger, "larger")
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        across = larger.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(across.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, _state(links)
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
