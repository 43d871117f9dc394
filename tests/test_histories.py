"""Histories of buyers and visitors, streams cut into batches, and stored summaries, against plain Python."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.customers import score_customers
from shoplens.operators.differences import delivery_difference
from shoplens.operators.timeline import next_purchases, visits
from shoplens.plans.summaries import active_buyers_trend, daily_summaries, update_summaries
from shoplens.sources.properties import publish_properties
from shoplens.sources.versions import read_published
from shoplens.streaming.feed import run_to_completion, table_stream
from shoplens.streaming.return_matches import RETURNS, return_matches_table, start_return_matches
from shoplens.streaming.visits import EVENTS, add_events, visits_table

DAY = dt.datetime(2025, 3, 1)
ORDERS = "order_id long, order_date date, order_timestamp timestamp_ntz, customer_id long, product_id long, revenue decimal(18,2)"


def made_up_events(count):
    """Events made up for the test: one busy user, ties, visits over midnight, copies, missing users and times."""
    rng = random.Random(4)
    rows = []
    for n in range(count):
        minute = rng.choice([rng.randint(0, 4000), 1430 + n % 20])
        rows.append((n // 2 if n % 9 == 0 else n, None if n % 31 == 0 else DAY + dt.timedelta(minutes=minute),
                     None if n % 29 == 0 else rng.choice([1, 1, 1, 2, 3]), rng.choice(["view", "purchase", "Purchase", None])))
    return rows + rows[:20]


def plain_visits(rows, gap=30):
    found, users = set(), {}
    for event, ts, user, kind in rows:
        if ts and user is not None:
            users.setdefault(user, []).append((ts, event, kind))
    for user, events in users.items():
        events.sort(key=lambda e: e[0])
        visit = []
        for event in [*events, (dt.datetime.max, None, None)]:
            if visit and event[0] - visit[-1][0] >= dt.timedelta(minutes=gap):
                found.add((user, visit[0][0], visit[-1][0], len({e[1] for e in visit}), any(e[2] == "purchase" for e in visit)))
                visit = []
            visit.append(event)
    return found


def test_visits_after_every_batch(spark, scratch_dir):
    rows = made_up_events(300)
    random.Random(1).shuffle(rows)
    assert set(map(tuple, visits(spark.createDataFrame(rows, EVENTS), 45).collect())) == plain_visits(rows, 45)
    for batch in range(3):
        part = spark.createDataFrame(rows[batch * 110 : batch * 110 + 110], EVENTS)
        for _ in range(1 + (batch == 1)):  # the second batch runs again, as after a stop
            add_events(part, batch, scratch_dir)
        assert set(map(tuple, visits_table(spark, scratch_dir).collect())) == plain_visits(rows[: batch * 110 + 110])


def test_returns_wait_for_their_orders(spark, scratch_dir):
    day = DAY.date()
    orders = [(n, day, None, 1, 1, Decimal(n)) for n in range(1, 6)]
    returns = [(10, 1, day, Decimal(1)), (11, 1, day - dt.timedelta(1), None), (12, 4, day + dt.timedelta(31), None), (13, 5, day + dt.timedelta(30), None), (14, 9, day, None)]

    def arrive(table, n, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{table}/{n}")

    def run():
        streams = [table_stream(spark, f"{scratch_dir}/{t}/*/*.parquet", s, 1) for t, s in (("returns", RETURNS), ("orders", ORDERS))]
        run_to_completion(start_return_matches(*streams, f"{scratch_dir}/out", f"{scratch_dir}/state"))
        return {r.return_id: (r.status, r.revenue) for r in return_matches_table(spark, f"{scratch_dir}/out").collect()}

    arrive("returns", 1, returns[:3], RETURNS)
    arrive("orders", 1, orders[:1] * 2, ORDERS)
    assert run() == {10: ("matched", 1), 11: ("too_early", 1), 12: ("no_order", None)}
    arrive("orders", 2, orders, ORDERS)
    arrive("returns", 2, returns[3:], RETURNS)
    assert run() == {10: ("matched", 1), 11: ("too_early", 1), 12: ("too_late", 4), 13: ("matched", 5), 14: ("no_order", None)}


def test_waiting_orders_are_stored_and_not_held_in_memory(spark, scratch_dir):
    day = DAY.date()
    for table, row, schema in (("returns", (10, 1, day, None), RETURNS), ("orders", (1, day, None, 1, 1, Decimal(1)), ORDERS)):
        spark.createDataFrame([row], schema).write.parquet(f"{scratch_dir}/{table}")
    streams = [table_stream(spark, f"{scratch_dir}/{t}", s) for t, s in (("returns", RETURNS), ("orders", ORDERS))]
    started = start_return_matches(*streams, f"{scratch_dir}/out", f"{scratch_dir}/state")
    run_to_completion(started)
    assert not any(query.lastProgress.stateOperators for query in started)
    assert [r.status for r in return_matches_table(spark, f"{scratch_dir}/out").collect()] == ["matched"]


def made_up_orders(count):
    rng = random.Random(6)
    rows = []
    for n in range(count):
        time = DAY + dt.timedelta(hours=rng.randint(0, 24 * 90))
        rows.append((n, time.date(), None if n % 7 == 0 else time, None if n % 23 == 0 else rng.choice([1] * 5 + list(range(40))),
                     None if n % 19 == 0 else rng.randint(1, 4), None if n % 17 == 0 else Decimal(rng.randint(1, 500))))
    return rows


def test_next_purchases_of_a_busy_buyer(spark):
    rows = made_up_orders(400)
    known = [(c, t or dt.datetime.combine(d, dt.time()), n, p) for n, d, t, c, p, _ in rows if c is not None and p is not None]
    known.sort()
    pairs, totals = {}, {}
    for a, b in zip(known, [*known[1:], (None,) * 4]):
        totals[a[3]] = totals.get(a[3], 0) + 1
        if a[0] == b[0] and b[1] - a[1] <= dt.timedelta(days=3):
            pairs.setdefault((a[3], b[3]), []).append(a[0])
    got = next_purchases(spark.createDataFrame(rows + rows[:30], ORDERS), 3).collect()
    assert {tuple(r)[:4] for r in got} == {(*k, len(v), len(set(v))) for k, v in pairs.items()}
    assert all(abs(r.follow_up_pct - 100 * r.follow_ups / totals[r.product_id]) < 1e-9 for r in got)


def test_scores_of_few_and_many_buyers(spark):
    for count in (1, 3, 300):
        rows = made_up_orders(count)
        rows[0] = (0, DAY.date(), DAY, 1, 1, Decimal(5))
        buyers = {}
        for _, day, _, customer, _, revenue in rows:
            if customer is not None and day <= dt.date(2025, 5, 10):
                last, orders, total = buyers.get(customer, (day, 0, Decimal(0)))
                buyers[customer] = (max(last, day), orders + 1, total + (revenue or 0))
        expected = {c: tuple(1 + 5 * sum(o[k] < v[k] for o in buyers.values()) // len(buyers) for k in range(3)) for c, v in buyers.items()}
        got = score_customers(spark.createDataFrame(rows + rows[:9], ORDERS), "2025-05-10").collect()
        assert {r.customer_id: tuple(r)[4:] for r in got} == expected


def test_trend_redoes_changed_days_only(spark, scratch_dir):
    rows = made_up_orders(600)
    late = dt.date(2025, 5, 1)
    update_summaries(spark.createDataFrame([r for r in rows if r[1] < late and r[0] != 5], ORDERS), scratch_dir)
    before = {r.order_date: r.digest for r in daily_summaries(spark, scratch_dir).collect()}
    stored = update_summaries(spark.createDataFrame(rows, ORDERS), scratch_dir)
    redone = spark.read.parquet(scratch_dir).where("batch_id = 1").select("order_date").collect()
    assert {r.order_date for r in redone} == {r[1] for r in rows if r[1] >= late or r[0] == 5} and len(before) > 30
    for r in active_buyers_trend(stored, 7).collect():
        spans = [[o for o in rows if 7 * k <= (r.day - o[1]).days < 7 * k + 7] for k in (0, 1)]
        now, old = ({o[3] for o in span} - {None} for span in spans)
        assert (r.active_buyers, r.kept_buyers) == (len(now), len(now & old))
        values = [o[5] for o in spans[0] if o[5] is not None]
        assert r.median_revenue is None if not values else statistics.median_low(values) <= r.median_revenue <= statistics.median_high(values)


def test_properties_get_the_types_their_values_need(spark, scratch_dir):
    texts = ['{"a": 1, "b": "x"}', '{"a": 2.5, "c": [1, 2]}', None, "{broken", "{}", '{"a": null}']
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, props string")
    got = publish_properties(rows, "props", scratch_dir, "p_").orderBy("id")
    assert got.columns == ["id", "p_a", "p_b", "p_c"]
    assert [(r.id, None if r.p_a is None else float(r.p_a), r.p_b, r.p_c) for r in got.collect()] == [
        (0, 1.0, "x", None), (1, 2.5, None, [1, 2]), (2, None, None, None), (4, None, None, None), (5, None, None, None)]
    assert [r.id for r in read_published(spark, scratch_dir, "unreadable").collect()] == [3]
    assert publish_properties(rows.where(F.lit(False)), "props", scratch_dir).columns == ["id"]


def test_differences_of_two_deliveries(spark):
    before = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "n"), (5, "e")]
    after = [(1, "a"), (2, "B"), (3, "c"), (4, None), (None, "m"), (6, "f"), (6, "f")]
    frames = [spark.createDataFrame(rows, "id long, text string").repartition(3) for rows in (before, after)]
    assert sorted(map(tuple, delivery_difference(*frames, "id").collect()), key=str) == sorted([
        ("removed", 1, 1, "a"), ("changed_from", 1, 2, "b"), ("changed_to", 1, 2, "B"), ("removed", 1, 5, "e"),
        ("added", 2, 6, "f"), ("changed_from", 1, None, "n"), ("changed_to", 1, None, "m")], key=str)
    assert delivery_difference(frames[0], frames[0], "id").count() == 0
    moved = [spark.createDataFrame([row], "id long, a string, b string") for row in [(1, "x", None), (1, None, "x")]]
    assert delivery_difference(*moved, "id").count() == 2
