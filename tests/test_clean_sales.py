"""Cleaned sales, settled return requests and the view kept from changes, against plain Python."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest

from shoplens.operators.settlement import publish_settlement
from shoplens.plans.clean import sales_cube
from shoplens.sources.tables import typed
from shoplens.schemas import ORDERS_SCHEMA
from shoplens.sources.versions import read_published
from shoplens.streaming.net_sales import apply_changes, net_sales_table

DAY = dt.date(2025, 1, 30)
ORDERS = "order_id long, order_date date, customer_id long, product_id long, quantity long, revenue decimal(18,2), cost decimal(18,2), discount decimal(18,2)"
UPDATES = "update_id long, customer_id long, updated_at timestamp_ntz, customer_name string, segment string, region string, signup_date date, email string"
RETURNS = "return_id long, order_id long, return_date date, reason string, refund_amount decimal(18,2), restocking_fee decimal(18,2)"
PRODUCTS = "product_id long, product_name string, category string"


def made_up_sales(count=120):
    """Orders made up for the test: copies, unknown and missing ids, missing money."""
    rng = random.Random(5)
    rows = []
    for n in range(count):
        revenue = None if n % 17 == 0 else Decimal(rng.randint(100, 9999)) / 100
        rows.append((n, DAY + dt.timedelta(rng.randint(0, 3)), rng.choice([None, 1, 1, 1, 2, 3, 4, 99]), rng.choice([None, 1, 2, 3, 99]),
                     1, revenue, Decimal(rng.randint(0, 5000)) / 100, None if n % 13 == 0 else Decimal(0)))
    return rows


def made_up_updates(spark, changes):
    rows = [(n, c, dt.datetime(2025, 1, 1 + day), f"N{c}", segment, region, None, None) for n, (c, day, segment, region) in enumerate(changes)]
    return spark.createDataFrame(rows, UPDATES)


PROFILES = [(1, 1, "silver", "north"), (1, 5, " GOLD\t", "north "), (1, 3, "bronze", "west"), (2, 1, "gold", None), (3, 2, " ", "North"), (4, 1, "Gold", "West"), (7, 1, "Gold", "West")]
LABELS = {1: ("Gold", "North"), 2: ("Gold", "Unknown"), 3: ("Unknown", "North"), 4: ("Gold", "West")}
CATEGORIES = {1: "Toys", 2: "Unknown", 3: "Toys"}


@pytest.fixture(scope="module")
def shop(spark):
    orders = made_up_sales()
    return {
        "orders": typed(spark.createDataFrame(orders + orders[:20], ORDERS), ORDERS_SCHEMA),
        "updates": made_up_updates(spark, PROFILES),
        "products": spark.createDataFrame([(1, "a", " toys"), (2, "b", None), (3, "c", "TOYS")], PRODUCTS),
        "returns": spark.createDataFrame([(1, 5, DAY, None, Decimal(3), None), (2, 5, DAY, "x", None, None), (3, 5, DAY, "x", Decimal(4), None), (4, 999, DAY, "x", Decimal(1), None)], RETURNS),
    }


def test_cube_counts_each_buyer_once_in_every_grouping(spark, shop):
    expected = {}
    for _, day, customer, item, _, revenue, cost, _ in made_up_sales():
        facts = (f"{day:%Y-%m}", *LABELS.get(customer, ("Unknown", "Unknown")), CATEGORIES.get(item, "Unknown"))
        for kept in product([True, False], repeat=4):
            cell = expected.setdefault(tuple(f if k else None for f, k in zip(facts, kept)), [Decimal(0), Decimal(0), 0, set()])
            cell[0] += revenue or 0
            cell[1] += revenue - cost if revenue is not None else 0
            cell[2] += 1
            cell[3] |= {customer} - {None}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_cube(shop["orders"], shop["updates"], shop["products"]).collect()}
    assert got == {k: (a, b, n, len(buyers)) for k, (a, b, n, buyers) in expected.items()}


def test_one_of_several_requests_wins(spark, scratch_dir):
    orders = [(n, DAY, 1, 1, 1, revenue, Decimal(1), None) for n, revenue in [(1, Decimal("10.50")), (2, None), (3, Decimal(5)), (4, Decimal(8))]]
    orders = spark.createDataFrame(orders + orders, ORDERS)
    returns = spark.createDataFrame([(1, 3, DAY, None, None, None), (2, 3, DAY, None, None, None)], RETURNS)
    requests = [
        (10, 1, 4, "a", 5), (11, 1, 3, None, 15), (12, 1, 3, "a", 1), (13, 2, 1, "a", 5), (14, 3, 1, "a", 0),
        (15, 4, 29, "late", 0), (16, 4, 20, "b", 0), (17, 50, 1, "a", 0), (18, 50, 1, "a", 0),
    ]
    requests = spark.createDataFrame(requests, "request_id long, order_id long, lag_days long, reason string, fee_percent long")
    expected = {10: "repeated", 11: "accepted", 12: "repeated", 13: "accepted", 14: "already_returned",
                15: "after_end_date", 16: "accepted", 17: "unknown_order", 18: "unknown_order"}
    for _ in range(2):
        settled = publish_settlement(requests, orders, returns, scratch_dir, "2025-02-20").collect()
        assert {r.request_id: r.status for r in settled} == expected
        assert {r.request_id: (r.refund_amount, r.restocking_fee) for r in settled if r.refund_amount is not None} == {
            11: (Decimal("10.50"), Decimal("1.58")), 16: (Decimal(8), Decimal(0))}
        accepted = read_published(spark, scratch_dir, "accepted_returns")
        assert {r.return_id for r in accepted.collect()} == {11, 13, 16} and accepted.columns == returns.columns
        assert {r.request_id for r in read_published(spark, scratch_dir, "refused_requests").collect()} == {10, 12, 14, 15, 17, 18}


def plain_net_sales(orders, returned, profiles):
    """The view from all rows so far; ``profiles`` are (customer, time, segment)."""
    segment = {c: s for c, _, s in sorted(profiles, key=lambda p: p[1])}
    view = {}
    for n, day, customer, _, _, revenue, cost, _ in set(orders):
        if n not in returned:
            cell = view.setdefault((day, segment.get(customer, "Unknown")), [Decimal(0), Decimal(0), 0, set()])
            cell[0] += revenue or 0
            cell[1] += revenue - cost if revenue is not None else 0
            cell[2] += 1
            cell[3] |= {customer} - {None}
    return {k: (a, b, n, len(c)) for k, (a, b, n, c) in view.items()}


def test_net_sales_are_right_after_every_batch(spark, scratch_dir):
    """Returns and profiles come before and after their orders; a buyer leaves a day and a segment; a batch is replayed."""
    rng, orders = random.Random(8), made_up_sales(60)
    seen, returned, profiles = [], set(), []
    schema = "kind string, order_id long, order_date date, customer_id long, revenue decimal(18,2), cost decimal(18,2), update_id long, updated_at timestamp_ntz, segment string"
    for batch in range(4):
        new = rng.sample(orders, 25)
        back = {rng.randrange(60) for _ in range(12)}
        news = [(rng.randint(1, 4), 4 * rng.randint(0, 5) + batch, rng.choice(["Gold", "Silver"])) for _ in range(3)]
        rows = [("order", n, day, c, revenue, cost, None, None, None) for n, day, c, _, _, revenue, cost, _ in new]
        rows += [("return", n, None, None, None, None, None, None, None) for n in back]
        rows += [("profile", None, None, c, None, None, 100 * batch + n, dt.datetime(2025, 1, 1 + day), s) for n, (c, day, s) in enumerate(news)]
        changes = spark.createDataFrame(rows, schema)
        for _ in range(1 + (batch == 2)):
            apply_changes(changes, batch, scratch_dir)
        seen, returned = seen + new, returned | back
        profiles += [(c, (day, n), s) for n, (c, day, s) in enumerate(news)]
        got = {(r.order_date, r.segment): tuple(r)[2:] for r in net_sales_table(spark, scratch_dir).collect()}
        assert got == plain_net_sales(seen, returned, profiles)
