"""Percentiles from mergeable counts of rounded values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leading_digits(value: str, digits: int) -> Column:
    """``value`` as a double, rounded to its ``digits`` leading digits.  The result
    is off by at most 0.5 / 10**(digits - 1), relative to the value, keeps its
    sign and order, and is 0 or NULL where the value is."""
    number = F.col(value).cast("double")
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(number))) - (digits - 1))
    return F.when(number == 0, number).otherwise(F.round(number / unit) * unit)


def value_percentiles(counts: DataFrame, by: Sequence[str], value: str, count: str, percentiles: Sequence[int],
                      total: str = "values") -> DataFrame:
    """Per ``by`` tuple the number of non-NULL values (``total``) and its
    percentiles p10, p50, ...: the smallest value with at least that percentage
    of the values at or below it.

    ``counts`` holds, per ``by`` tuple and ``value``, how often it occurs; counts
    of several sources or periods may simply be added up before.
    """
    number = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0)
    group = Window.partitionBy(*by)
    ranked = counts.select(
        *by, value, number.alias("_count"), F.sum(number).over(group).alias("_all"),
        F.sum(number).over(group.orderBy(F.asc_nulls_first(value))).alias("_up_to"))
    return ranked.groupBy(*by).agg(
        F.sum("_count").alias(total),
        *[F.min(F.when(100 * F.col("_up_to") >= p * F.col("_all"), F.col(value))).alias(f"p{p}") for p in percentiles])
