"""Aggregate and scalar expressions behind the KPIs.

All ratios are computed as doubles from exact sums: a decimal column is
summed exactly, cast to double once, then divided.  ``try_divide`` turns a
zero or missing denominator into NULL instead of failing under ANSI mode.

The aggregates take an optional integer ``weight`` column: a row of weight
k counts as k identical rows.  The star join uses it to stand for rows a
repeated dimension key would multiply, without materialising the copies;
the sums are exact, so weighted and multiplied rows give the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count(weight: str | Column | None = None) -> Column:
    """Number of rows (sum of weights)."""
    if weight is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(_col(weight)), F.lit(0)).cast("long")


def weighted_sum(value: str | Column, weight: str | Column | None = None) -> Column:
    """Exact sum of the non-null values; NULL when there are none."""
    v = _col(value)
    return F.sum(v) if weight is None else F.sum(v * _col(weight))


def value_count(value: str | Column, weight: str | Column | None = None) -> Column:
    """Number of non-null values."""
    v = _col(value)
    if weight is None:
        return F.count(v)
    return F.coalesce(F.sum(F.when(v.isNotNull(), _col(weight))), F.lit(0)).cast("long")


def exact_mean(value: str | Column, weight: str | Column | None = None) -> Column:
    """Sum of the non-null values divided by their count, as a double; NULL
    when there are none."""
    return F.try_divide(weighted_sum(value, weight).cast("double"),
                        value_count(value, weight).cast("double"))


def conversion_pct(visits: str | Column, weight: str | Column | None = None) -> Column:
    """100 x rows / sum of non-null visits: every row is one purchase, even
    with NULL or zero visits.  A ratio of totals, NULL when the visit total
    is NULL or zero; it may exceed 100."""
    return F.try_divide(F.lit(100.0) * row_count(weight).cast("double"),
                        weighted_sum(visits, weight).cast("double"))


def revenue_per_row(revenue: str | Column, weight: str | Column | None = None) -> Column:
    """Exact revenue total divided by the number of rows (each row is one
    transaction, NULL revenue included); NULL without revenue."""
    return F.try_divide(weighted_sum(revenue, weight).cast("double"),
                        row_count(weight).cast("double"))


def ratio_of(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """scale x numerator / denominator as a double, from stored partial sums."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = F.lit(float(scale)) * num
    return F.try_divide(num, _col(denominator).cast("double"))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a double; NULL when whole is zero or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"),
                        _col(whole).cast("double"))


def two_decimal_text(value: str | Column) -> Column:
    """Plain decimal text with exactly two digits after the point; NULL stays
    NULL instead of becoming the text 'null'."""
    v = _col(value)
    return F.when(v.isNotNull(), F.format_string("%.2f", v))


def label_or(value: str | Column, missing: str) -> Column:
    """The value as text, or ``missing`` where it is NULL."""
    return F.coalesce(_col(value).cast("string"), F.lit(missing))
