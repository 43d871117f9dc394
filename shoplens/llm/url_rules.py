"""Allow and block rules for web addresses as a sort-merge range join.

A rule names a host and the start of a path and also covers the subdomains of
its host.  With the host's labels reversed, a rule is the interval of all keys
that begin with its own key.  Intervals of one host nest or are disjoint: a sweep
in key order keeps the stack of open rules and notes which rule is innermost after
every start and end.  Addresses are sorted among these marks, and each takes the
last mark before it.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"
RULES_SCHEMA = "action string, host string, path string"
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and raw path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Sortable bytes: reversed host labels, a low separator, then the path."""
    return F.concat(F.array_join(labels, ".").cast("binary"), F.lit(b"\x00"), path.cast("binary"))


def rule_marks(rules: DataFrame) -> DataFrame:
    """Marks (key, rule, action, strength): the innermost open rule from each key on.

    The events of one host are folded in key order over a stack: a start pushes
    its rule, an end pops it.  Of repeated rules the alphabetically first action
    holds; rules with a null host or path are ignored.
    """
    labels = F.reverse(F.split("host", r"\."))
    starts = (
        rules.select("action", F.translate("host", UPPER, LOWER).alias("host"), "path")
        .dropna()
        .groupBy("host", "path")
        .agg(F.min("action").alias("action"))
        .select(
            "host",
            _key(labels, F.col("path")).alias("key"),
            F.struct(
                F.concat("host", "path").alias("rule"),
                "action",
                F.struct(F.length("host").alias("h"), F.length("path").alias("p")).alias("strength"),
            ).alias("open"),
        )
    )
    none = F.lit(None).cast(starts.schema["open"].dataType)
    ends = starts.select("host", F.concat("key", F.lit(b"\xff")).alias("key"), none.alias("open"))
    events = starts.union(ends).groupBy("host").agg(F.sort_array(F.collect_list(F.struct("key", "open"))).alias("e"))
    stack = F.filter(F.array(none), lambda _: F.lit(False))
    marks = F.filter(F.array(F.struct(F.lit(b"").alias("key"), none.alias("open"))), lambda _: F.lit(False))

    def step(state: Column, event: Column) -> Column:
        held = state["stack"]
        after = F.when(event["open"].isNull(), F.slice(held, F.lit(2), F.size(held) - 1)).otherwise(
            F.concat(F.array(event["open"]), held)
        )
        top = F.get(after, F.lit(0))
        mark = F.struct(event["key"].alias("key"), top.alias("open"))
        return F.struct(after.alias("stack"), F.concat(state["marks"], F.array(mark)).alias("marks"))

    start = F.struct(stack.alias("stack"), marks.alias("marks"))
    swept = events.select(F.explode(F.aggregate("e", start, step)["marks"]).alias("m"))
    return swept.select("m.key", "m.open.rule", "m.open.action", "m.open.strength")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    The longest fitting rule wins: first by host, then by path.  Without one,
    ``rule`` is null and the verdict is ``default``.  Null addresses and
    addresses without ``://`` have an empty host and path.  Input columns that
    bear one of the four new names are replaced; every row is returned.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumn("_u", F.struct(host.alias("host"), path.alias("path")))
    pages = pages.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "_u")], "_u.*")
    labels = F.reverse(F.split("host", r"\."))
    own = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path"))
    )
    keys = pages.select("host", "path").distinct().select("host", "path", F.explode(own).alias("key"))
    marks = rule_marks(rules)
    both = marks.select("key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"),
                        F.lit(None).cast("string").alias("path"),
                        F.struct("rule", "action", "strength").alias("mark"))
    both = both.unionByName(keys.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    # sorted ranges; each continues with the last mark of the ranges before it
    swept = saved(
        both.repartitionByRange("key", "kind", "host").withColumn("part", F.spark_partition_id()), "sweep"
    )
    last = swept.where("kind = 0").groupBy("part").agg(F.max_by("mark", "key").alias("mark"))
    parts = swept.select("part").distinct().join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.last("mark", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("part").orderBy("key", "kind")
    found = (
        swept.withColumn("here", F.last("mark", ignorenulls=True).over(within))
        .where("kind = 1")
        .join(parts, "part")
        .select("host", "path", F.coalesce("here", "carried").alias("m"))
        .where("m.rule is not null")
        .groupBy("host", "path")
        .agg(F.max_by("m", "m.strength").alias("m"))
        .select("host", "path", "m.rule", "m.action")
    )
    out = pages.join(found, ["host", "path"], "left")
    return out.withColumn("verdict", F.coalesce("action", F.lit(default))).drop("action")
