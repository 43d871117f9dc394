"""Calendar, money and ranking helpers on rows built here, odd values included."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions import (
    argmax,
    date_key,
    day_of_week,
    day_type,
    format_dollars,
    format_value,
    is_weekend,
    iso_week,
    month_name,
    round_money,
    safe_ratio,
)
from shoplens.operators import ranking
from shoplens.operators.ranking import rank_with_running_total, top_fraction


def test_calendar_attributes(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 12, 30),), (dt.date(2024, 1, 31),), (dt.date(2025, 3, 1),), (None,)], "d date"
    )
    rows = df.select(
        date_key("d").alias("k"), iso_week("d").alias("w"), day_of_week("d").alias("dow"),
        is_weekend("d").alias("we"), day_type("d").alias("t"), month_name("d").alias("m"),
    ).collect()
    assert rows[0] == (20241230, 1, 0, 0, "Weekday", "December")
    assert rows[1].k == 20240131 and rows[1].m == "January"
    assert rows[2].dow == 5 and rows[2].we == 1 and rows[2].t == "Weekend"
    assert rows[3] == (None, None, None, None, None, None)


def test_dollar_text_rounds_halves_to_even(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.50"),), (Decimal("2.50"),), (Decimal("-1500.00"),), (Decimal("3.50"),), (None,)],
        "x decimal(18,2)",
    )
    got = [r[0] for r in df.select(format_dollars(round_money("x"))).collect()]
    assert got == ["$1,234,568", "$2", "$-1,500", "$4", None]


def test_safe_ratio_and_argmax_ties(spark):
    df = spark.createDataFrame([(3, 10), (1, 10), (2, 5)], "k int, v int")
    row = df.agg(argmax("k", "v").alias("best")).collect()[0]
    assert row.best == 1
    z = spark.createDataFrame([(1, 0), (1, None), (3, 2)], "a int, b int")
    assert [r[0] for r in z.select(safe_ratio("a", "b")).collect()] == [0.0, 0.0, 1.5]


def test_bucketed_rank_equals_a_single_window(spark):
    rng = random.Random(7)
    rows = [(i, Decimal(rng.choice([0, 5, 5, 10, rng.randint(0, 10_000)])) / 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "product_id long, revenue decimal(18,2)")
    plain = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    expected = {
        r.product_id: (r.rank, r.cumulative)
        for r in df.select(
            "product_id",
            F.row_number().over(plain).alias("rank"),
            F.sum("revenue").over(plain.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
        ).collect()
    }
    for buckets in (1, 7, 64):
        got = rank_with_running_total(df, "product_id", "revenue", buckets=buckets).collect()
        assert {r.product_id: (r.rank, r.cumulative) for r in got} == expected


@pytest.mark.parametrize("keys", [range(6000), [7 * i for i in range(6000)]])
def test_ranking_splits_a_value_that_most_rows_share(spark, keys):
    rows = [(k, Decimal(5) if i % 4 else Decimal(i % 10)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "product_id long, revenue decimal(18,2)")
    ranked = rank_with_running_total(df, "product_id", "revenue", buckets=16).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(rows) + 1))
    assert [(r.product_id, r.revenue) for r in ranked] == sorted(rows, key=lambda r: (-r[1], r[0]))
    sizes = ranking._with_bucket(df, "product_id", "revenue", 16).groupBy("_bucket").count().collect()
    assert max(r["count"] for r in sizes) < len(rows) / 6


def test_top_fraction_rounds_down(spark):
    df = spark.createDataFrame([(i, Decimal(i)) for i in range(1, 20)], "product_id long, revenue decimal(18,2)")
    ranked = rank_with_running_total(df, "product_id", "revenue")
    assert [r.product_id for r in top_fraction(ranked, 0.1).collect()] == [19]
    small = rank_with_running_total(df.limit(9), "product_id", "revenue")
    assert top_fraction(small, 0.1).count() == 0


def test_format_value_kinds(spark):
    # Halves that binary doubles hold exactly, so rounding is decided by the rule alone.
    df = spark.createDataFrame(
        [(1234567.5, 712.125, 47.25, 12345), (2.5, 0.375, -1.25, 0), (None, None, None, None)],
        "a double, b double, c double, n long",
    )
    rows = df.select(
        format_value("a", "dollars"), format_value("b", "price"), format_value("c", "percent"), format_value("n", "count")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("$1,234,568", "$712.12", "47.2%", "12,345"),
        ("$2", "$0.38", "-1.2%", "0"),
        (None, None, None, None),
    ]


def test_dollar_text_matches_python_formatting(spark):
    rng = random.Random(11)
    values = [Decimal(rng.randint(-10**9, 10**9)) / 100 for _ in range(300)]
    values += [Decimal("0.50"), Decimal("1.50"), Decimal("2.50"), Decimal("-0.50"), Decimal("999999.50")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,2)")
    got = [r[0] for r in df.select(format_dollars(round_money("x"))).collect()]
    # Python keeps the sign of a negative value that rounds to zero ("$-0");
    # the report writes "$0" there.
    expected = [f"${float(v):,.0f}".replace("$-0", "$0") if -1 < v < 0 else f"${float(v):,.0f}" for v in values]
    assert got == expected


def test_calendar_attributes_match_python(spark):
    from shoplens.functions.calendar import date_key as key

    rng = random.Random(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 3650)) for _ in range(600)]
    days += [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2020, 12, 31), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d", key("d").alias("k"), iso_week("d").alias("w"), day_of_week("d").alias("dow"),
        F.quarter("d").alias("q"), month_name("d").alias("m"),
    ).collect()
    for r in rows:
        d = r.d
        assert r.k == d.year * 10000 + d.month * 100 + d.day
        assert r.w == d.isocalendar()[1]
        assert r.dow == d.weekday()
        assert r.q == (d.month - 1) // 3 + 1
        assert r.m == d.strftime("%B")
