"""Stored monthly summaries that answer the KPIs for any range of months.

One summary row per month and group holds the exact sums behind the spend,
conversion and revenue KPIs, and two ways of counting its customers:

* ``customers``: how many customers bought in this month, by the month in which
  they had last bought before.  Within a period, a customer is counted in the
  first month only: the one before which they last bought outside the period.
  Adding up these counts is exact for any range of months, however many
  customers there are.
* ``customer_sketch``: a sketch of the customers themselves.  Sketches merge over
  months and over groups too, at the price of a small error.

A summary takes at most one entry per earlier month, and a sketch has a fixed
size, so the stored table grows with the calendar and the labels, not with the
purchases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkit.operators.kpis import rolled_measures, star_partials
from starkit.operators.star import StarSchema

MEASURES = ("rows", "spend_sum", "spend_count", "visits_sum", "revenue_sum")
# Sketches of 2**14 registers are off by 0.8 percent (one standard deviation).
SKETCH_BITS = 14


def monthly_summaries(tables: Mapping[str, DataFrame], schema: StarSchema, by: Sequence[str] = (),
                      key: str = "customer_key") -> DataFrame:
    """One summary per month (``month_number``: 12 x year + month - 1) and ``by``
    tuple of the star's wide view.  Rows without a year or month are left out.

    The fact table shrinks to one row per customer, month and group before anything
    else happens.
    """
    by = list(by)
    active = (star_partials(tables, schema, [key, "year", "month", *by], many_groups=True)
              .withColumn("month_number", F.col("year") * 12 + F.col("month") - 1)
              .where("month_number IS NOT NULL"))
    last_bought = F.lag("month_number").over(Window.partitionBy(key, *by).orderBy("month_number"))
    counted = active.withColumn("last_bought", last_bought).groupBy("month_number", *by, "last_bought").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.count(key).alias("number"),
        F.hll_sketch_agg(key, SKETCH_BITS).alias("sketch"))
    return counted.groupBy("month_number", *by).agg(
        *[F.sum(c).alias(c) for c in MEASURES],
        F.collect_list(F.struct("last_bought", "number")).alias("customers"),
        F.hll_union_agg("sketch").alias("customer_sketch"))


def every_period(summaries: DataFrame) -> DataFrame:
    """(first_month, last_month) of every range between two months with a summary."""
    months = summaries.agg(F.collect_set("month_number").alias("months"))
    return (months.select(F.explode("months").alias("first_month"), "months")
            .select("first_month", F.explode(F.filter("months", lambda m: m >= F.col("first_month"))).alias("last_month")))


def _in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    months = periods.select("first_month", "last_month",
                            F.explode(F.sequence("first_month", "last_month")).alias("month_number"))
    return summaries.join(months, "month_number")


def period_kpis(summaries: DataFrame, periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, average spend, conversion, revenue per transaction and the exact
    number of distinct customers for each of ``periods`` (first_month,
    last_month) and each ``by`` tuple, the one of the summaries, with rows in it."""
    new = F.aggregate(
        F.filter("customers", lambda c: c["last_bought"].isNull() | (c["last_bought"] < F.col("first_month"))),
        F.lit(0).cast("long"), lambda total, c: total + c["number"])
    return (_in_periods(summaries, periods).withColumn("new", new).groupBy("first_month", "last_month", *by)
            .agg(*rolled_measures(with_revenue=True), F.sum("new").alias("customers")))


def estimated_period_customers(summaries: DataFrame, periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The estimated number of distinct customers for each of ``periods`` and each
    ``by`` tuple: any of the summaries' grouping columns, or none of them."""
    return (_in_periods(summaries, periods).groupBy("first_month", "last_month", *by)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers")))
