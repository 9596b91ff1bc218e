"""KPI jobs that answer from stored summaries instead of the purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.bitmaps import key_bitmaps, share_cube
from starkit.operators.summaries import (estimated_period_customers, every_period, monthly_summaries,
                                         period_kpis)
from starkit.plans.kpi_queries import CONVERSION_SQL, MEAN_SPEND_SQL
from starkit.plans.retail import RETAIL_STAR, distinct_wide, load_tables, with_wide
from starkit.warehouse import warehouse_for

SUMMARY_TABLE = "monthly_summaries"


def _stored_summaries(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    """Summaries by ``by``, stored anew in place of earlier ones."""
    warehouse = warehouse_for(spark, folder, "retail_summaries")
    name = "_".join([SUMMARY_TABLE, *by])
    warehouse.replace_table(name, monthly_summaries(load_tables(spark, folder), RETAIL_STAR, by))
    return warehouse.table(name)


def _with_dates(by_period: DataFrame, *columns: str) -> DataFrame:
    """``first_month`` and ``last_month`` as years and calendar months."""
    dates = [part.cast("int").alias(f"{end}_{name}") for end, month in (("from", "first_month"), ("to", "last_month"))
             for name, part in (("year", F.floor(F.col(month) / 12)), ("month", F.col(month) % 12 + 1))]
    return by_period.select(*dates, *columns)


def kpi_any_period(spark: SparkSession, folder: str, by: str = "education",
                   periods: DataFrame | None = None) -> DataFrame:
    """Average spend, conversion and distinct customers per ``by`` value for each
    of ``periods`` (first_month, last_month as 12 x year + month - 1), by default
    for every range of months, answered from stored monthly summaries."""
    summaries = _stored_summaries(spark, folder, [by])
    found = period_kpis(summaries, every_period(summaries) if periods is None else periods, [by])
    return _with_dates(found, by, "avg_spend", "conversion_pct", "customers")


PERIODS_SQL = """
, months AS (SELECT DISTINCT year, month FROM w WHERE year IS NOT NULL),
periods AS (
  SELECT a.year AS from_year, a.month AS from_month, b.year AS to_year, b.month AS to_month
  FROM months a JOIN months b ON (a.year, a.month) <= (b.year, b.month))
"""
IN_PERIOD_SQL = "(w.year, w.month) BETWEEN (from_year, from_month) AND (to_year, to_month)"

KPI_ANY_PERIOD_SQL = with_wide(f"""{PERIODS_SQL}
SELECT from_year, from_month, to_year, to_month, education, {MEAN_SPEND_SQL} AS avg_spend,
       {CONVERSION_SQL} AS conversion_pct, COUNT(DISTINCT customer_key) AS customers
FROM periods JOIN w ON {IN_PERIOD_SQL}
GROUP BY ALL
""")


def approx_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct customers in every range of months, whatever their
    education, merged from the sketches of the stored summaries by education."""
    summaries = _stored_summaries(spark, folder, ["education"])
    return _with_dates(estimated_period_customers(summaries, every_period(summaries)), "customers")


# Exact counts; the estimates stay within a few percent of them.
CUSTOMERS_ANY_PERIOD_SQL = with_wide(f"""{PERIODS_SQL}
SELECT from_year, from_month, to_year, to_month, COUNT(DISTINCT customer_key) AS customers
FROM periods JOIN w ON {IN_PERIOD_SQL}
GROUP BY ALL
""")


def customer_share_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and their share by education, age group and sex, with
    every subtotal, rolled up from one set of bitmaps."""
    dims = ["education", "age_group", "sex"]
    return share_cube(key_bitmaps(distinct_wide(spark, folder, ["customer_key", *dims]), "customer_key", dims), dims)


CUSTOMER_SHARE_CUBE_SQL = with_wide("""
SELECT education, age_group, sex,
       CAST(GROUPING(education) + 2 * GROUPING(age_group) + 4 * GROUPING(sex) AS INTEGER) AS rolled_up,
       COUNT(DISTINCT customer_key) AS customers,
       CAST(100.0 AS DOUBLE) * (COUNT(DISTINCT customer_key) + MAX(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END))
         / NULLIF((SELECT COUNT(DISTINCT customer_key) FROM w), 0) AS share_pct
FROM w GROUP BY CUBE (education, age_group, sex)
""")
