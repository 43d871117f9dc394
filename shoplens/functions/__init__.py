"""Column expressions shared by every query: calendar attributes and money arithmetic."""

from shoplens.functions.calendar import (
    date_key,
    day_of_week,
    day_type,
    hour_of_day,
    is_weekend,
    iso_week,
    month_name,
    month_start,
    shift_time,
    year_month,
)
from shoplens.functions.numeric import (
    argmax,
    format_dollars,
    format_value,
    mean,
    money,
    money_sum,
    pct,
    round_money,
    safe_ratio,
    sum0,
)

__all__ = [
    "argmax",
    "date_key",
    "day_of_week",
    "day_type",
    "format_dollars",
    "format_value",
    "hour_of_day",
    "is_weekend",
    "iso_week",
    "mean",
    "money",
    "money_sum",
    "month_name",
    "month_start",
    "pct",
    "round_money",
    "safe_ratio",
    "shift_time",
    "sum0",
    "year_month",
]
