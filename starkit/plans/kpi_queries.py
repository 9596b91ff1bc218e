"""KPI jobs over the retail wide view, each a function of (spark, folder).

Each job asks the star join only for the columns it reads, so the Parquet
scans read only those columns and unused unique-key dimensions are not
joined.  Sums and counts use weighted wide rows: a customer or product key
stored k times makes its fact rows count k times without joining the whole
dimension.  Distinct counts skip dimensions they do not read, since repeated
rows cannot change them.  Beside each job is its statement in SQL over tables registered
under their source names; the tests run that SQL in an independent engine
and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.measures import ratio_of, value_count, weighted_sum
from starkit.operators import kpis
from starkit.operators.star import WEIGHT
from starkit.plans.retail import RETAIL_STAR, distinct_wide, load_tables, with_wide

# SQL building blocks, written to give the same doubles as the DataFrame
# expressions: exact sums, one cast to double, then the division.
MEAN_SPEND_SQL = "CAST(SUM(spend_per_txn) AS DOUBLE) / CAST(COUNT(spend_per_txn) AS DOUBLE)"
CONVERSION_SQL = ("CAST(100.0 AS DOUBLE) * CAST(COUNT(*) AS DOUBLE) "
                  "/ CAST(NULLIF(SUM(visits), 0) AS DOUBLE)")
REVENUE_PER_TXN_SQL = "CAST(SUM(revenue) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)"


def _grouped_sql(expr: str, alias: str, by: list[str], order: bool) -> str:
    keys = ", ".join(by)
    select = f"SELECT {keys + ', ' if keys else ''}{expr} AS {alias} FROM w"
    if by:
        select += f" GROUP BY {keys}"
        if order:
            select += " ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in by)
    return with_wide(select)


def _share_sql(by: list[str]) -> str:
    keys = ", ".join(by)
    return with_wide(f"""
, tuples AS (SELECT DISTINCT customer_key, {keys} FROM w),
total AS (SELECT COUNT(DISTINCT customer_key) AS n FROM w)
SELECT {keys},
       CAST(100.0 AS DOUBLE) * CAST(COUNT(*) AS DOUBLE)
         / CAST(NULLIF((SELECT n FROM total), 0) AS DOUBLE) AS share_pct
FROM tuples GROUP BY {keys}
ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in by)}
""")


def _kpi(spark: SparkSession, folder: str, by: list[str], value: str,
         order: bool) -> DataFrame:
    out = kpis.star_kpis(load_tables(spark, folder), RETAIL_STAR, by).select(*by, value)
    return kpis.ordered(out, by) if order else out


def _avg(spark: SparkSession, folder: str, by: list[str], order: bool = False) -> DataFrame:
    return _kpi(spark, folder, by, "avg_spend", order)


def _conversion(spark: SparkSession, folder: str, by: list[str],
                order: bool = False) -> DataFrame:
    return _kpi(spark, folder, by, "conversion_pct", order)


def _revenue(spark: SparkSession, folder: str, by: list[str], order: bool = False) -> DataFrame:
    return _kpi(spark, folder, by, "revenue_per_txn", order)


# ---------------------------------------------------------------- average spend

def avg_spend_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the stored per-row spend over all wide rows (one row)."""
    return _avg(spark, folder, [])


AVG_SPEND_OVERALL_SQL = _grouped_sql(MEAN_SPEND_SQL, "avg_spend", [], False)


def avg_spend_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend per discount-use value; unmatched discounts form NULL."""
    return _avg(spark, folder, ["discount_used"])


AVG_SPEND_BY_DISCOUNT_SQL = _grouped_sql(MEAN_SPEND_SQL, "avg_spend", ["discount_used"], False)


def avg_spend_by_customer_status(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend of new against returning customers."""
    return _avg(spark, folder, ["customer_status"])


AVG_SPEND_BY_CUSTOMER_STATUS_SQL = _grouped_sql(
    MEAN_SPEND_SQL, "avg_spend", ["customer_status"], False)


def avg_spend_by_discount_and_status(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend for each (discount use, customer status) combination."""
    by = ["discount_used", "customer_status"]
    return _avg(spark, folder, by)


AVG_SPEND_BY_DISCOUNT_AND_STATUS_SQL = _grouped_sql(
    MEAN_SPEND_SQL, "avg_spend", ["discount_used", "customer_status"], False)


def avg_spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend per product category."""
    return _avg(spark, folder, ["category"])


AVG_SPEND_BY_CATEGORY_SQL = _grouped_sql(MEAN_SPEND_SQL, "avg_spend", ["category"], False)


def avg_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend per calendar month, in time order."""
    by = ["year", "month"]
    return _avg(spark, folder, by, order=True)


AVG_SPEND_BY_MONTH_SQL = _grouped_sql(MEAN_SPEND_SQL, "avg_spend", ["year", "month"], True)


# ---------------------------------------------------------------- conversion

def conversion_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as a percentage of visits over all wide rows (one row)."""
    return _conversion(spark, folder, [])


CONVERSION_OVERALL_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", [], False)


def conversion_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per discount-use value."""
    return _conversion(spark, folder, ["discount_used"])


CONVERSION_BY_DISCOUNT_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", ["discount_used"], False)


def conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per calendar month, in time order; absent months stay absent."""
    by = ["year", "month"]
    return _conversion(spark, folder, by, order=True)


CONVERSION_BY_MONTH_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", ["year", "month"], True)


def conversion_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per country of purchase."""
    return _conversion(spark, folder, ["country"])


CONVERSION_BY_COUNTRY_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", ["country"], False)


def conversion_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per ISO weekday (1 = Monday)."""
    return _conversion(spark, folder, ["day_of_week"], order=True)


CONVERSION_BY_WEEKDAY_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", ["day_of_week"], True)


def conversion_by_discount_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly conversion trend, separately with and without a discount."""
    by = ["discount_used", "year", "month"]
    return _conversion(spark, folder, by, order=True)


CONVERSION_BY_DISCOUNT_AND_MONTH_SQL = _grouped_sql(
    CONVERSION_SQL, "conversion_pct", ["discount_used", "year", "month"], True)


def conversion_one_year(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Monthly conversion rates of one year; a NULL year never matches.

    The year filter sits above the aggregation on a grouping column, so
    Catalyst pushes it below the join to the calendar and the join becomes
    an inner one.
    """
    monthly = _conversion(spark, folder, ["year", "month"])
    return (monthly.where(F.col("year") == F.lit(year))
                   .select("month", "conversion_pct")
                   .orderBy(F.asc_nulls_last("month")))


CONVERSION_ONE_YEAR_SQL = with_wide(f"""
SELECT month, conversion_pct FROM (
  SELECT year, month, {CONVERSION_SQL} AS conversion_pct FROM w GROUP BY year, month
) m WHERE year = 2023 ORDER BY month ASC NULLS LAST
""")


# ---------------------------------------------------------------- revenue per transaction

def revenue_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue / number of wide rows (one row)."""
    return _revenue(spark, folder, [])


REVENUE_PER_TRANSACTION_SQL = _grouped_sql(REVENUE_PER_TXN_SQL, "revenue_per_txn", [], False)


def revenue_per_transaction_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per transaction for each discount-use value."""
    return _revenue(spark, folder, ["discount_used"])


REVENUE_PER_TRANSACTION_BY_DISCOUNT_SQL = _grouped_sql(
    REVENUE_PER_TXN_SQL, "revenue_per_txn", ["discount_used"], False)


def revenue_per_transaction_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per transaction per calendar month, in time order."""
    by = ["year", "month"]
    return _revenue(spark, folder, by, order=True)


REVENUE_PER_TRANSACTION_BY_MONTH_SQL = _grouped_sql(
    REVENUE_PER_TXN_SQL, "revenue_per_txn", ["year", "month"], True)


# ---------------------------------------------------------------- several KPIs at once

BREAKDOWN_COLUMNS = ("year", "discount_used", "customer_status")


def kpi_breakdown(spark: SparkSession, folder: str,
                  by: Sequence[str] = BREAKDOWN_COLUMNS) -> DataFrame:
    """Rows, spend, conversion and revenue per value of any wide-view columns,
    by default year, discount use and customer status."""
    return kpis.star_kpis(load_tables(spark, folder), RETAIL_STAR, list(by))


KPI_BREAKDOWN_SQL = with_wide(f"""
SELECT year, discount_used, customer_status, COUNT(*) AS rows,
       {MEAN_SPEND_SQL} AS avg_spend, {CONVERSION_SQL} AS conversion_pct,
       {REVENUE_PER_TXN_SQL} AS revenue_per_txn
FROM w GROUP BY year, discount_used, customer_status
""")

CUBE_COLUMNS = ("discount_used", "customer_status", "year")


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and conversion over discount use, status and year, every subtotal."""
    dims = list(CUBE_COLUMNS)
    partials = kpis.star_partials(load_tables(spark, folder), RETAIL_STAR, dims)
    return kpis.cube_of_partials(partials, dims)


KPI_CUBE_SQL = with_wide(f"""
SELECT discount_used, customer_status, year,
       CAST(GROUPING(discount_used) + 2 * GROUPING(customer_status) + 4 * GROUPING(year) AS INTEGER)
         AS rolled_up,
       COUNT(*) AS rows, {MEAN_SPEND_SQL} AS avg_spend, {CONVERSION_SQL} AS conversion_pct
FROM w GROUP BY CUBE (discount_used, customer_status, year)
""")


# ---------------------------------------------------------------- customers

def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL customer keys of the fact rows."""
    return kpis.entity_count(distinct_wide(spark, folder, ["customer_key"]))


CUSTOMER_COUNT_SQL = with_wide("SELECT COUNT(DISTINCT customer_key) AS customers FROM w")


def _share(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    return kpis.entity_share(distinct_wide(spark, folder, ["customer_key"] + by), by=by)


def customer_share_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per education level (shares may sum past 100)."""
    return _share(spark, folder, ["education"])


CUSTOMER_SHARE_BY_EDUCATION_SQL = _share_sql(["education"])


def customer_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per age group."""
    return _share(spark, folder, ["age_group"])


CUSTOMER_SHARE_BY_AGE_SQL = _share_sql(["age_group"])


def customer_share_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per sex; 'Total' is an ordinary member."""
    return _share(spark, folder, ["sex"])


CUSTOMER_SHARE_BY_SEX_SQL = _share_sql(["sex"])


def customer_share_by_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per employment status."""
    return _share(spark, folder, ["employment_status"])


CUSTOMER_SHARE_BY_EMPLOYMENT_SQL = _share_sql(["employment_status"])


def customer_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers buying in each country."""
    return _share(spark, folder, ["country"])


CUSTOMER_SHARE_BY_COUNTRY_SQL = _share_sql(["country"])


def customer_share_by_age_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per (sex, age group)."""
    return _share(spark, folder, ["sex", "age_group"])


CUSTOMER_SHARE_BY_AGE_AND_SEX_SQL = _share_sql(["sex", "age_group"])


def customer_share_by_age_filled(spark: SparkSession, folder: str,
                                 fill_label: str = "Unknown") -> DataFrame:
    """Share per age group with the unknown group under ``fill_label``.

    The order is fixed before the label is filled, so a stored group that
    already reads like the label stays a separate row."""
    shares = customer_share_by_age(spark, folder)
    return shares.select(F.coalesce("age_group", F.lit(fill_label)).alias("age_group"),
                         "share_pct")


CUSTOMER_SHARE_BY_AGE_FILLED_SQL = with_wide("""
, tuples AS (SELECT DISTINCT customer_key, age_group FROM w),
total AS (SELECT COUNT(DISTINCT customer_key) AS n FROM w)
SELECT COALESCE(age_group, 'Unknown') AS age_group,
       CAST(100.0 AS DOUBLE) * CAST(COUNT(*) AS DOUBLE)
         / CAST(NULLIF((SELECT n FROM total), 0) AS DOUBLE) AS share_pct
FROM tuples GROUP BY age_group
""")


def distinct_customer_education_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (customer, education) pairs the education share counts."""
    return kpis.distinct_tuples(distinct_wide(spark, folder, ["customer_key", "education"]),
                                "customer_key", ["education"])


DISTINCT_CUSTOMER_EDUCATION_PAIRS_SQL = with_wide(
    "SELECT DISTINCT customer_key, education FROM w")


def years_present(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct years of the wide view, NULL included when a row has no date."""
    return distinct_wide(spark, folder, ["year"]).distinct()


YEARS_PRESENT_SQL = with_wide("SELECT DISTINCT year FROM w")


# ---------------------------------------------------------------- estimates

def approx_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the distinct-customer count (about 1% error)."""
    return kpis.approx_entity_count(distinct_wide(spark, folder, ["customer_key"]))


def approx_customer_share_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the customer share per education level."""
    return kpis.approx_entity_share(
        distinct_wide(spark, folder, ["customer_key", "education"]), by=["education"])


def approx_customer_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the customer share per age group."""
    return kpis.approx_entity_share(
        distinct_wide(spark, folder, ["customer_key", "age_group"]), by=["age_group"])


# ---------------------------------------------------------------- further breakdowns

def conversion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per product category; when the product dimension is
    too big to broadcast it is joined after the purchases are aggregated per
    product."""
    return _conversion(spark, folder, ["category"], order=True)


CONVERSION_BY_CATEGORY_SQL = _grouped_sql(CONVERSION_SQL, "conversion_pct", ["category"], True)


def avg_spend_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend per transaction for each age group."""
    return _avg(spark, folder, ["age_group"], order=True)


AVG_SPEND_BY_AGE_GROUP_SQL = _grouped_sql(MEAN_SPEND_SQL, "avg_spend", ["age_group"], True)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored return rate (share of the row's goods returned) per
    product category, over the non-null rates of the wide rows."""
    sums = kpis.star_sums(load_tables(spark, folder), RETAIL_STAR, ["category"], ["return_rate"],
                          {"total": weighted_sum("return_rate", WEIGHT),
                           "rated": value_count("return_rate", WEIGHT)})
    return kpis.ordered(sums.select("category", ratio_of("total", "rated").alias("avg_return_rate")),
                        "category")


RETURN_RATE_BY_CATEGORY_SQL = _grouped_sql(
    "SUM(return_rate) / CAST(COUNT(return_rate) AS DOUBLE)", "avg_return_rate", ["category"], True)
