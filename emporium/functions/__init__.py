"""Column expressions shared by the reports: exact rounding, normalisation, time."""

from emporium.functions.measures import (
    MONEY,
    cond_count,
    days_between,
    micros_between,
    month_of,
    norm_category,
    norm_city,
    norm_lower,
    norm_state,
    one_row,
    pct,
    ratio,
)

__all__ = [
    "MONEY",
    "cond_count",
    "days_between",
    "micros_between",
    "month_of",
    "norm_category",
    "norm_city",
    "norm_lower",
    "norm_state",
    "one_row",
    "pct",
    "ratio",
]
