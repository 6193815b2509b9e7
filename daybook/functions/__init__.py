"""Column expressions: day buckets, elapsed time, exact shares and display names."""

from daybook.functions.expressions import (
    day_of,
    days_between,
    display_name,
    elapsed_micros,
    elapsed_whole_days,
    exact_mean,
    exact_percent,
    hours_between,
    integer_percent,
    month_of,
    week_of,
)

__all__ = [
    "day_of",
    "days_between",
    "display_name",
    "elapsed_micros",
    "elapsed_whole_days",
    "exact_mean",
    "exact_percent",
    "hours_between",
    "integer_percent",
    "month_of",
    "week_of",
]
