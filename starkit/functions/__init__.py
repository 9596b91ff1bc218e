"""Column expressions shared by the KPI operators and reports."""

from starkit.functions.measures import (
    conversion_pct,
    exact_mean,
    percent_of,
    revenue_per_row,
    two_decimal_text,
    label_or,
)

__all__ = ["conversion_pct", "exact_mean", "percent_of", "revenue_per_row",
           "two_decimal_text", "label_or"]
