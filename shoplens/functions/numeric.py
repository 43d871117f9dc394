"""Money sums, guarded ratios, arg-max and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none (exact for decimals)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def money(c: Column | str) -> Column:
    """Cast to the two-place money type."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """``sum0`` of a money column, returned as money."""
    return money(sum0(c))


def safe_ratio(a: Column | str, b: Column | str, default: float = 0.0) -> Column:
    """``a / b`` as a double when ``b > 0``, else ``default``."""
    a, b = _col(a), _col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(
        F.lit(float(default))
    )


def pct(a: Column | str, b: Column | str) -> Column:
    """``100 * a / b`` when ``b > 0``, else 0."""
    a, b = _col(a), _col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def mean(c: Column | str) -> Column:
    """Mean of the non-null values as a double, null when there are none.

    ``avg`` on a decimal keeps only a few decimals; summing exactly and
    dividing once keeps full double precision.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def argmax(key: Column | str, value: Column | str) -> Column:
    """Key of the largest value; the smallest key wins ties."""
    key, value = _col(key), _col(value)
    return F.min_by(key, F.struct((-value).alias("v"), key.alias("k")))


def round_money(c: Column | str) -> Column:
    """Round to cents, halves to even."""
    return F.bround(_col(c), 2)


def format_dollars(c: Column | str) -> Column:
    """Whole-dollar text with thousands separators, halves to even.

    1234567.50 -> "$1,234,568", 2.50 -> "$2", -1500 -> "$-1,500".
    """
    c = _col(c)
    return F.when(
        c.isNotNull(), F.concat(F.lit("$"), F.format_number(F.bround(c, 0), 0))
    )


def format_value(c: Column | str, kind: str) -> Column:
    """Display text of a figure, rounding halves to even.

    ``dollars``: "$1,234,568" (whole dollars, thousands separators);
    ``count``: "12,345"; ``price``: "$712.46" (two decimals, no separators);
    ``percent``: "47.9%" (one decimal).
    """
    c = _col(c)
    if kind == "dollars":
        text = F.concat(F.lit("$"), F.format_number(F.bround(c, 0), 0))
    elif kind == "count":
        text = F.format_number(c, 0)
    elif kind == "price":
        text = F.concat(F.lit("$"), F.bround(c.cast("double"), 2).cast("decimal(38,2)").cast("string"))
    elif kind == "percent":
        text = F.concat(F.bround(c.cast("double"), 1).cast("decimal(38,1)").cast("string"), F.lit("%"))
    else:
        raise ValueError(f"unknown format kind {kind}")
    return F.when(c.isNotNull(), text)
