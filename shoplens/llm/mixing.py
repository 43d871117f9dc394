"""Mixing document sources to target weights.

The share of tokens of each source is raised to an exponent between 0 (all sources
alike) and 1 (as they come) and normalised.  The exponent is bisected until the
mixture has the wanted entropy, or is as even as a limit on repetition allows.  Each
source then fills its part of the token budget with passes over its documents: whole
passes first, then a part of one more, taken block by block in a seeded random order.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

MAX_REPEATS = 2.0
BLOCK_BITS = 10
HALVINGS_PER_PASS = 5
PASSES = 6
WORD = r"[^\x20\x09-\x0D]"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def _measures(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy (nats) and largest repetition of the mixture at each exponent, in one job.

    Repetition counts passes over a source when the budget is the smallest at
    which every source is used whole.
    """
    sums = []
    for i, a in enumerate(exponents):
        w = F.pow("share", F.lit(a))
        sums += [F.sum(w).alias(f"s{i}"), F.sum(w * F.log(w)).alias(f"l{i}"),
                 F.min(w / F.col("share")).alias(f"lo{i}"), F.max(w / F.col("share")).alias(f"hi{i}")]
    r = sources.agg(*[F.array(*sums[k * 4 : k * 4 + 4]).alias(f"m{k}") for k in range(len(exponents))]).first()
    return [(math.log(m[0]) - m[1] / m[0], m[3] / m[2]) for m in r]


def find_exponent(sources: DataFrame, target_entropy: float | None, max_repeats: float) -> float:
    """Bisect the exponent; each job answers several halvings at once.

    With a target entropy the result meets it where it lies between that of the
    given shares and that of equal weights, else the nearer end is taken.
    Without one it is the smallest exponent within the repetition limit.
    """
    low, high = 0.0, 1.0
    n = 2**HALVINGS_PER_PASS
    for _ in range(PASSES):
        grid = [low + (high - low) * i / n for i in range(n + 1)]
        even_enough = [
            (h <= target_entropy) if target_entropy is not None else (r <= max_repeats)
            for h, r in _measures(sources, grid)
        ]
        if even_enough[0]:
            return grid[0]
        first = next((i for i, ok in enumerate(even_enough) if ok), None)
        if first is None:
            return high
        low, high = grid[first - 1], grid[first]
    return high


def source_plan(
    sizes: DataFrame, target_entropy: float | None, max_repeats: float, budget: int | None
) -> DataFrame:
    """Per source: weight, token quota, whole passes and tokens of the last, partial pass."""
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    shares = saved(sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(total or 1))), "shares")
    a = find_exponent(shares, target_entropy, max_repeats) if total else 1.0
    top = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max(F.col("share") / F.pow("share", F.lit(a)))).first()
    norm, smallest = top[0] or 1.0, (top[1] or 1.0) * (top[0] or 1.0) * total
    tokens = float(budget) if budget is not None else smallest
    quota = F.round(F.col("weight") * F.lit(tokens)).cast("long")
    plan = shares.withColumn("weight", F.pow("share", F.lit(a)) / F.lit(norm)).withColumn("quota", quota)
    return plan.select(
        "source", "tokens", "weight", "quota",
        F.floor(F.col("quota") / F.col("tokens")).cast("int").alias("passes"),
        F.expr("quota % tokens").alias("rest"),
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    budget: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """``docs`` repeated or thinned to the mixture, with ``pass_no`` and ``pass_order``.

    ``budget`` is in words; by default it is the smallest at which every source
    is used whole, so no document is lost.  ``pass_order`` sorts a pass into its
    block permutation, and the documents of a block by their hash.  A null source
    is a source of its own.  Documents without words weigh nothing and come once in
    every whole pass.  The last block of a partial pass is filled document by
    document and stops before the quota is passed.  Input columns named like the
    two new ones are replaced.
    """
    docs = docs.drop("pass_no", "pass_order").alias("docs")
    order = F.xxhash64("docs.doc_id", "docs.text", F.lit(seed))
    source = F.coalesce(F.concat(F.lit("="), "docs.source"), F.lit("null"))
    rows = saved(docs.select(source.alias("source"), count_words(F.col("text")).alias("n"), order.alias("u")), "sizes")
    plan = saved(source_plan(rows.groupBy("source").agg(F.sum("n").alias("tokens")), target_entropy, max_repeats, budget), "plan")
    # the cut of the partial pass in hash order: first by block, then by smaller
    # block, last by document inside a block of about a millionth of the source
    cut = plan.select("source", "rest", F.lit(0).cast("long").alias("block"))
    for level in (1, 2):
        bits = BLOCK_BITS * level
        block = F.shiftrightunsigned("u", 64 - bits)
        inside = F.shiftrightunsigned(block, BLOCK_BITS).alias("block")
        sums = rows.groupBy("source", inside, block.alias("next")).agg(F.sum("n").alias("n"))
        run = Window.partitionBy("source").orderBy("next")
        steps = sums.join(cut, ["source", "block"]).withColumn("upto", F.sum("n").over(run))
        cut = saved(
            steps.where("upto > rest").groupBy("source").agg(
                F.min_by(F.struct(F.expr("rest - (upto - n)").alias("rest"), F.col("next").alias("block")), "next").alias("c")
            ).select("source", "c.rest", "c.block"),
            f"cut{level}",
        )
    run = Window.partitionBy("source").orderBy("u")
    last = rows.withColumn("block", F.shiftrightunsigned("u", 64 - 2 * BLOCK_BITS)).join(cut, ["source", "block"])
    last = last.withColumn("upto", F.sum("n").over(run)).where("upto > rest").groupBy("source").agg(F.min("u").alias("stop"))
    plan = saved(plan.join(last, "source", "left"), "passes")
    # hash order is unsigned: flip the sign bit to compare
    flip = lambda c: c.bitwiseXOR(F.lit(-(2**63)))
    plan = plan.select(F.col("source").alias("name"), "passes", "stop").alias("plan")
    mixed = docs.join(plan, source == F.col("plan.name"), "left")
    has_words = F.coalesce(F.col("docs.text").rlike(WORD), F.lit(False))
    part = F.when(has_words & F.col("plan.stop").isNotNull() & (flip(order) < flip(F.col("plan.stop"))), 1).otherwise(0)
    copies = F.coalesce(F.col("plan.passes") + part, F.lit(1))

    def placed(pass_no: Column) -> Column:
        block = F.xxhash64(F.shiftrightunsigned(order, 64 - BLOCK_BITS), pass_no)
        inside = F.shiftleft(F.shiftright(block, 32), 32).bitwiseOR(order.bitwiseAND(F.lit(2**32 - 1)))
        return F.struct(pass_no.alias("pass_no"), inside.alias("pass_order"))

    passes = F.when(copies > 0, F.sequence(F.lit(1), copies))
    return mixed.select("docs.*", F.inline(F.transform(passes, placed)))
