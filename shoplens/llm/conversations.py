"""Conversations brought into order with the cheapest edits.

A repaired conversation may begin with a system turn; then user and assistant turns take
turns, the assistant last.  Every turn is reduced to one letter for its role and fault.  The
resulting signatures are solved once for all conversations that share them, by an automaton
built from their ends: a node stands for everything that may follow and holds, for each state
of the grammar, the cheapest way on.  Endings with the same costs and order are one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLOCK = 4096
GONE = "-"

# states: before the first turn, after a system turn, after a user turn, after an assistant turn
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = ("user", "user", "assistant", "user")
OWN = tuple(follow[role[0]] for follow, role in zip(FOLLOWING, ROLES))
# what is still to be inserted at the end: cost and alphabetical order of the edits "", "II", "I" and ""
END = ((0, 2 * INSERT, INSERT, 0), (0, 2, 1, 0))


class RepairAutomaton:
    """Cheapest edits by what follows: K(eep), R(ename), D(elete) and I(nsert before), ties by alphabet.

    A node is the cost still to come and the alphabetical order of the edits still to come, for
    each state of the grammar.  Costs are stored without their common part, so the nodes stay
    few however long conversations are.
    """

    def __init__(self) -> None:
        self.steps: dict[tuple[str, tuple], tuple[tuple, tuple]] = {}
        self.last, self.path = "", [(END, ())]

    def step(self, letter: str, after: tuple) -> tuple[tuple, tuple]:
        """The node for a turn before ``after``, and each state's edits, next state and their cost."""
        if (letter, after) not in self.steps:
            costs, order = after
            best = []
            for state in range(len(FOLLOWING)):
                ways, edits, cost = [], "", 0
                for _ in FOLLOWING:
                    ways.append((cost + DELETE, edits + "D", state))
                    if letter != GONE:
                        extra = UNFINISHED if letter.isupper() else 0
                        ways.append((cost + extra + RENAME, edits + "R", OWN[state]))
                        if letter.lower() in FOLLOWING[state]:
                            ways.append((cost + extra, edits + "K", FOLLOWING[state][letter.lower()]))
                    state, edits, cost = OWN[state], edits + "I", cost + INSERT
                best.append(min((c + costs[s], e, order[s], s, c) for c, e, s in ways))
            least, texts = min(b[0] for b in best), sorted({b[1:3] for b in best})
            node = tuple(b[0] - least for b in best), tuple(texts.index(b[1:3]) for b in best)
            self.steps[letter, after] = node, tuple((b[1], b[3], b[4]) for b in best)
        return self.steps[letter, after]

    def solve(self, signature: str) -> tuple[int, str]:
        """Cost and edits of a conversation; an ending shared with the one before is not walked again."""
        backwards = signature[::-1]
        del self.path[len(commonprefix([backwards, self.last])) + 1 :]
        for letter in backwards[len(self.path) - 1 :]:
            self.path.append(self.step(letter, self.path[-1][0]))
        self.last, state, cost, edits = backwards, 0, 0, []
        for _, ways in reversed(self.path[1:]):
            edit, state, paid = ways[state]
            edits.append(edit)
            cost += paid
        return cost + END[0][state], "".join(edits) + "I" * END[1][state]


def _digest() -> Column:
    return F.md5(F.concat_ws(":", "role", "text"))


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role, text)


def _signatures(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and its signature, a letter for each turn in order."""
    text = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    end = F.substring(text, -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    facts = turns.select(
        "conv_id", "turn", "role", _digest().alias("digest"), initial.alias("initial"),
        F.when(text == "", "blank").when(~F.lit(SENTENCE_ENDS).contains(end), "truncated").alias("fault"),
    )
    first_fault = F.when((F.col("fault") == "blank").eqNullSafe(True) | ~earlier, F.col("fault")).otherwise("duplicate")
    facts = facts.withColumn("fault", first_fault)
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    pair = F.concat(F.lag("initial").over(ordered), "initial")
    placed = facts.select(
        "conv_id", "turn", "fault", letter.alias("letter"),
        (F.row_number().over(ordered) - 1).alias("place"),
        (~pair.isin("su", "ua", "au")).cast("int").alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))).cast("int").alias("new_turn"),
    )

    def number(of: Column, name: str) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("long").alias(name)

    def joined(part: str, by: str) -> Column:
        rows = F.sort_array(F.collect_list(F.struct(by, part)))
        return F.array_join(F.transform(rows, lambda r: r[part]), "").alias(part)

    faults = ["blank", "duplicate", "truncated"]
    # letters are joined in blocks first, so that a long conversation is never a list of its turns
    blocks = placed.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        *[number((F.col("fault") == f).cast("int"), f) for f in faults], number(F.col("illegal"), "illegal"),
        number(F.col("new_turn"), "turns"), F.min("turn").alias("low"), F.max("turn").alias("high"), joined("letter", "place"),
    )
    span = F.max("high") - F.min("low") + 1 - F.sum("turns")
    return blocks.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col(c), c) for c in [*faults, "illegal"]], joined("letter", "block"),
    ).withColumnRenamed("letter", "signature")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    Turns are read in order of ``turn``, nulls first, equal ones by role and text digest; a null role
    or text counts as one space.  A turn's first fault counts: ``blank``, ``duplicate`` (role and text
    were there before) or ``truncated`` (no sentence end).  ``gaps`` are missing turn numbers and
    ``illegal`` neighbours that no repaired conversation has.  ``audit`` has a letter for every edit:
    K(eep, free), R(ename to user or assistant, 3), D(elete, 4; the only way for blank and duplicate
    turns) and I(nsert an empty turn, 3).  A truncated turn that stays costs 3 more.  ``cost`` is their
    sum; of equally cheap edits the first by alphabet are taken.  Null ids are one conversation.
    """
    found = _signatures(_turns(turns))
    distinct = found.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    endings = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards").select("signature")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RepairAutomaton()
        for batch in batches:
            solved = [automaton.solve(s) for s in batch.column(0).to_pylist()]
            cost, audit = pa.array([s[0] for s in solved], pa.int64()), pa.array([s[1] for s in solved], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), cost, audit], ["signature", "cost", "audit"])

    return found.join(endings.mapInArrow(solve, "signature string, cost long, audit string"), "signature").drop("signature")


def _in_order(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, all in one partition."""
    edits = plans.select("conv_id", "audit")
    rows = _turns(turns).withColumns({"digest": _digest(), "is_turn": F.lit(True)})
    rows = rows.unionByName(edits.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    order = ["conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str, str]]:
    """(conv_id, edit, role, text) of all turns that stay or are new; each conversation begins with an edit of None."""
    conv, audit, at, state = None, "", 0, 0

    def inserted() -> Iterator[tuple[object, str | None, str, str]]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            yield conv, "I", ROLES[state], ""
            at, state = at + 1, OWN[state]

    for batch in batches:
        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                yield from inserted()
                conv, audit, at, state = conv_id, edits, 0, 0
                yield conv, None, "", ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            role = ROLES[state] if edit == "R" else role
            state = FOLLOWING[state][role[0]]
            yield conv, edit, role, text
    yield from inserted()


def _apply(turns: DataFrame, plans: DataFrame, rows_of, columns: list[Column]) -> DataFrame:
    """The table of ``rows_of`` the edited turns, a conversation's rows next to each other."""
    schema = turns.select("conv_id", *columns).schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of(_edited(batches))
        while part := list(islice(rows, BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return _in_order(turns, plans).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, edit, role, text), places from 0, edits K, R or I.

    ``plans`` comes from ``plan_repairs`` over the same turns.  Turns stream through in order, so a
    conversation of any length needs memory for its edits only.
    """

    def rows_of(edited: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for conv, edit, role, text in edited:
            place = 0 if edit is None else place + 1
            if edit is not None:
                yield conv, place - 1, edit, role, text

    return _apply(turns, plans, rows_of, [F.lit(0).cast("long").alias("place"), *(F.lit("").alias(c) for c in ("edit", "role", "text"))])


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation's ``role:text`` lines."""

    def rows_of(edited: Iterator[tuple]) -> Iterator[tuple]:
        digest = None
        for conv, edit, role, text in edited:
            if edit is None:
                if digest:
                    yield last, digest.hexdigest()
                last, digest, line_end = conv, hashlib.sha256(), ""
            else:
                digest.update(f"{line_end}{role}:{text}".encode())
                line_end = "\n"
        if digest:
            yield last, digest.hexdigest()

    return _apply(turns, plans, rows_of, [F.lit("").alias("repaired_sha256")])
