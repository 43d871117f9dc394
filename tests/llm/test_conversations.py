import hashlib
import heapq
import random

from shoplens.llm.conversations import FOLLOWING, OWN, ROLES, RepairAutomaton, plan_repairs, repaired_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit string"
WHITE = " \t\n\v\f\r"


def cheapest(rows):
    """Cost, edits and turns by trying all edits in order of cost, then alphabet; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            return cost, edits, out
        heapq.heappush(heap, (cost + 3, edits + "I", at, OWN[state], (*out, (ROLES[state], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            extra = 3 * (fault == "truncated")
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, OWN[state], (*out, (ROLES[state], text))))
                if role[:1] in FOLLOWING[state]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, FOLLOWING[state][role[0]], (*out, (role, text))))


def plain_repair(turns):
    """Faults, repair and repaired turns of one conversation's (turn, role, text)."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda v: (v[0] is not None, v[0] or 0, v[1], hashlib.md5(f"{v[1]}:{v[2]}".encode()).hexdigest()))
    rows = []
    for _, role, text in turns:
        body = text.strip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in [r[:2] for r in rows] else "" if body[-1] in ".!?" else "truncated"
        rows.append((role, text, fault))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    first = [r[:1] or " " for r, _, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    cost, audit, out = cheapest(rows)
    faults = [r[2] for r in rows]
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit), list(out)


def made_up_conversations():
    """Turns made up for the test: missing, repeated and empty ones, unknown roles, one very long conversation."""
    rng = random.Random(11)
    rows = []
    for conv in [None, *range(80)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8]) if conv != 7 else 9000):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Fine.", "Why?", "Cut off", " \n", "", None, "Odd… é!", f"Turn {turn}. ", f"No. {turn}"])
            rows.append((conv, None if rng.random() < 0.05 else turn + (turn > 3), role, text))
    return rows + rows[:9] + rows[:3]


def test_repairs_match_a_plain_search(spark):
    rows = made_up_conversations()
    turns = spark.createDataFrame([(*r, "p", "a") for r in rows], SCHEMA)
    groups = {}
    for conv, *turn in rows:
        groups.setdefault(conv, []).append(tuple(turn))
    expected = {conv: plain_repair(group) for conv, group in groups.items()}
    plans = plan_repairs(turns)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {c: e[0] for c, e in expected.items()}
    got = {}
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: r.place):
        assert r.place == len(got.setdefault(r.conv_id, []))
        got[r.conv_id].append((r.role, r.text))
    assert got == {c: e[1] for c, e in expected.items() if e[1]}
    digests = dict(map(tuple, repaired_digests(turns, plans).collect()))
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in e[1]).encode()).hexdigest() for c, e in expected.items()}


def test_no_turns_no_plans(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(turns)
    assert plans.count() == repaired_turns(turns, plans).count() == repaired_digests(turns, plans).count() == 0


def test_nodes_stay_few():
    rng, automaton = random.Random(3), RepairAutomaton()
    for _ in range(3000):
        automaton.solve("".join(rng.choices("suaxSUAX-", k=rng.randint(0, 60))))
    assert len({after for _, after in automaton.steps}) < 200
