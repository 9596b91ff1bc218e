"""Questions about customers: do they come back, do discounts and loyalty change
what they spend beyond chance, what moves the conversion rate, and what do
typical and exceptional purchases amount to?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions.measures import percent_of, ratio_of, row_count, value_count, weighted_sum
from starkit.operators.kpis import star_partials, star_sums
from starkit.operators.percentiles import leading_digits, value_percentiles
from starkit.operators.star import WEIGHT
from starkit.plans.kpi_queries import CONVERSION_SQL, MEAN_SPEND_SQL
from starkit.plans.retail import RETAIL_STAR, distinct_wide, load_tables, with_wide


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For customers by month of first purchase: how many buy again in every
    later month, as a number and as a share of the cohort.

    Purchases without a customer or a known date are left out.  A customer
    shrinks to the set of their months, at most one per calendar month, before
    anything is shuffled.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    bought = (distinct_wide(spark, folder, ["customer_key", "year", "month"])
              .select("customer_key", month.alias("at")).where("customer_key IS NOT NULL AND at IS NOT NULL"))
    customers = bought.groupBy("customer_key").agg(F.collect_set("at").alias("months"))
    active = (customers.select(F.array_min("months").alias("first"), F.explode("months").alias("at"))
              .groupBy("first", (F.col("at") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return (active.withColumn("cohort_size", size)
            .select(F.floor(F.col("first") / 12).cast("int").alias("cohort_year"),
                    (F.col("first") % 12 + 1).cast("int").alias("cohort_month"), "months_since",
                    "cohort_size", "customers", percent_of("customers", "cohort_size").alias("retention_pct")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT f.customer_key, d.year * 12 + d.month - 1 AS bought_in
  FROM fact_purchases f JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.customer_key IS NOT NULL),
started AS (SELECT customer_key, MIN(bought_in) AS cohort FROM bought GROUP BY customer_key),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM started GROUP BY cohort)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(bought_in - cohort AS INTEGER) AS months_since, cohort_size, COUNT(*) AS customers,
       CAST(100.0 AS DOUBLE) * COUNT(*) / cohort_size AS retention_pct
FROM bought JOIN started USING (customer_key) JOIN sizes USING (cohort)
GROUP BY cohort, bought_in, cohort_size
"""

# (KPI, grouping column, group a, group b)
COMPARISONS = (("avg_spend", "discount_used", "Yes", "No"),
               ("conversion_pct", "discount_used", "Yes", "No"),
               ("avg_spend", "customer_status", "Returning", "New"))

# 95 percent of a normal distribution lies within this many standard errors.
NORMAL_95 = 1.96


def _value_and_error(kpi: str, group: Column) -> tuple[Column, Column]:
    """A group's KPI and its squared standard error, from exact sums."""
    count, value = ("spend_count", "spend") if kpi == "avg_spend" else ("rows", "visits")
    n, total, squares = (F.sum(F.when(group, F.col(c))) for c in (count, f"{value}_sum", f"{value}_squares"))
    # The sample variance over n: (n * sum of squares - square of the sum) / (n * n * (n - 1)).
    spread = (n * squares - total * total).cast("double")
    size = n.cast("double")
    error = F.try_divide(spread, size * size * (size - 1))
    if kpi == "avg_spend":
        return ratio_of(total, n), error
    # The ratio's error follows from the error of the mean visits, m: its
    # slope there is -100 / m^2.
    slope = F.try_divide(F.lit(100.0) * size * size, (total * total).cast("double"))
    return ratio_of(n, total, 100.0), slope * slope * error


def kpi_difference_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in spend and conversion between purchases with and without a
    discount, and in spend between returning and new customers, with their
    standard errors and 95 percent intervals.

    An interval without zero speaks for a real difference.  A group of fewer
    than two values has no error, and an absent group no value.
    """
    spend = F.col("spend_per_txn")
    visits = F.coalesce("visits", F.lit(0)).cast("decimal(12,0)")
    groups = star_sums(load_tables(spark, folder), RETAIL_STAR, ["discount_used", "customer_status"],
                       ["spend_per_txn", "visits"],
                       {"rows": row_count(WEIGHT), "spend_count": value_count(spend, WEIGHT),
                        "spend_sum": weighted_sum(spend, WEIGHT),
                        "spend_squares": weighted_sum(spend * spend, WEIGHT),
                        "visits_sum": weighted_sum(visits, WEIGHT),
                        "visits_squares": weighted_sum(visits * visits, WEIGHT)})
    tests = []
    for kpi, grouping, a, b in COMPARISONS:
        (value_a, error_a), (value_b, error_b) = (_value_and_error(kpi, F.col(grouping) == x) for x in (a, b))
        tests.append(F.struct(F.lit(kpi).alias("kpi"), F.lit(grouping).alias("grouping"),
                              value_a.alias("value_a"), value_b.alias("value_b"),
                              (value_a - value_b).alias("difference"),
                              F.sqrt(error_a + error_b).alias("std_error")))
    margin = NORMAL_95 * F.col("std_error")
    return (groups.agg(F.array(*tests).alias("tests")).select(F.inline("tests"))
            .select("*", (F.col("difference") - margin).alias("low"), (F.col("difference") + margin).alias("high")))


KPI_DIFFERENCE_TESTS_SQL = with_wide(f"""
, groups AS (
  SELECT 'avg_spend' AS kpi, 'discount_used' AS by_column, discount_used AS label, {MEAN_SPEND_SQL} AS v,
         VAR_SAMP(spend_per_txn) / COUNT(spend_per_txn) AS e FROM w GROUP BY discount_used
  UNION ALL
  SELECT 'avg_spend', 'customer_status', customer_status, {MEAN_SPEND_SQL},
         VAR_SAMP(spend_per_txn) / COUNT(spend_per_txn) FROM w GROUP BY customer_status
  UNION ALL
  SELECT 'conversion_pct', 'discount_used', discount_used, {CONVERSION_SQL},
         POWER(100 / POWER(NULLIF(AVG(COALESCE(visits, 0)), 0), 2), 2) * VAR_SAMP(COALESCE(visits, 0)) / COUNT(*)
  FROM w GROUP BY discount_used),
tests(kpi, by_column, a, b) AS (VALUES {", ".join(map(str, COMPARISONS))}),
compared AS (
  SELECT t.kpi, t.by_column, x.v AS value_a, y.v AS value_b, x.v - y.v AS difference, SQRT(x.e + y.e) AS std_error
  FROM tests t
  LEFT JOIN groups x ON x.kpi = t.kpi AND x.by_column = t.by_column AND x.label = t.a
  LEFT JOIN groups y ON y.kpi = t.kpi AND y.by_column = t.by_column AND y.label = t.b)
SELECT kpi, by_column AS "grouping", value_a, value_b, difference, std_error,
       difference - {NORMAL_95} * std_error AS low, difference + {NORMAL_95} * std_error AS high
FROM compared
""")


def conversion_change_drivers(spark: SparkSession, folder: str, by: str = "discount_used") -> DataFrame:
    """What each ``by`` group contributed to a month's change in conversion: by
    its share of the visits (``mix_effect``) and by its own rate (``rate_effect``).

    Both effects of all groups add up to the change.  Months are compared with
    the calendar month before, if it had visits.  A group without visits in
    either month has no rate, and counts as a shift of visits.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    now = (star_partials(load_tables(spark, folder), RETAIL_STAR, ["year", "month", by]).where("year IS NOT NULL")
           .select(month.alias("at"), by, F.col("rows").alias("n"), F.coalesce("visits_sum", F.lit(0)).alias("v")))
    # Each group appears in its own month and, as the state before, in the next.
    sides = now.select("at", by, "n", "v", F.lit(0).alias("n0"), F.lit(0).alias("v0"), F.lit(1).alias("seen"), F.lit(0).alias("seen0"))
    before = now.select(F.col("at") + 1, by, F.lit(0), F.lit(0), "n", "v", F.lit(0), F.lit(1))
    names = ["n", "v", "n0", "v0", "seen", "seen0"]
    groups = sides.union(before).groupBy("at", by).agg(*[F.sum(c).cast("double").alias(c) for c in names])
    all_groups = Window.partitionBy("at")
    totals = {total: F.sum(c).over(all_groups) for total, c in
              (("total", "v"), ("total0", "v0"), ("months", "seen"), ("months0", "seen0"))}
    known = groups.withColumns(totals).where("months > 0 AND months0 > 0 AND total != 0 AND total0 != 0")
    share, share0 = F.col("v") / F.col("total"), F.col("v0") / F.col("total0")
    rate, rate0 = (F.try_divide(100 * F.col(n), F.col(v)) for n, v in (("n", "v"), ("n0", "v0")))
    has_rates = (F.col("v") != 0) & (F.col("v0") != 0)
    moved = 100 * F.col("n") / F.col("total") - 100 * F.col("n0") / F.col("total0")
    return known.select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), by,
        F.when(has_rates, (share - share0) * (rate + rate0) / 2).otherwise(moved).alias("mix_effect"),
        F.when(has_rates, (rate - rate0) * (share + share0) / 2).otherwise(0.0).alias("rate_effect"))


CONVERSION_CHANGE_DRIVERS_SQL = with_wide("""
, cells AS (
  SELECT year * 12 + month - 1 AS mon, discount_used, COUNT(*) AS n, COALESCE(SUM(visits), 0) AS v
  FROM w WHERE year IS NOT NULL GROUP BY ALL),
totals AS (SELECT mon, SUM(v) AS total FROM cells GROUP BY mon),
pairs AS (
  SELECT t.mon, t.total, b.total AS total0 FROM totals t JOIN totals b ON b.mon = t.mon - 1
  WHERE t.total != 0 AND b.total != 0),
labels AS (SELECT DISTINCT p.mon, c.discount_used FROM pairs p JOIN cells c ON c.mon IN (p.mon, p.mon - 1)),
both_months AS (
  SELECT l.mon, l.discount_used, total, total0, CAST(COALESCE(c.n, 0) AS DOUBLE) AS n, CAST(COALESCE(c.v, 0) AS DOUBLE) AS v,
         CAST(COALESCE(b.n, 0) AS DOUBLE) AS n0, CAST(COALESCE(b.v, 0) AS DOUBLE) AS v0
  FROM labels l JOIN pairs p USING (mon)
  LEFT JOIN cells c ON c.mon = l.mon AND c.discount_used IS NOT DISTINCT FROM l.discount_used
  LEFT JOIN cells b ON b.mon = l.mon - 1 AND b.discount_used IS NOT DISTINCT FROM l.discount_used)
SELECT CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month, discount_used,
       CASE WHEN v != 0 AND v0 != 0 THEN (v / total - v0 / total0) * (100 * n / v + 100 * n0 / v0) / 2
            ELSE 100 * n / total - 100 * n0 / total0 END AS mix_effect,
       CASE WHEN v != 0 AND v0 != 0 THEN (100 * n / v - 100 * n0 / v0) * (v / total + v0 / total0) / 2
            ELSE 0 END AS rate_effect
FROM both_months
""")


# Values that share three leading digits lie within half a percent of their rounded value.
PERCENTILE_DIGITS = 3
PERCENTILES = (10, 50, 90, 99)


def spend_percentiles(spark: SparkSession, folder: str,
                      by: Sequence[str] = ("year", "discount_used", "customer_status")) -> DataFrame:
    """Typical and extreme spend per transaction of every ``by`` tuple, each
    percentile within half a percent of the exact one.

    Spend is first rounded to three leading digits.  A group then has a few
    thousand different values at most, however many purchases, and its counts
    per value are combined map-side, merge like sums and are ranked exactly.
    """
    by, tables = list(by), load_tables(spark, folder)
    purchases = tables[RETAIL_STAR.fact]
    rounded = purchases.withColumn("spend_per_txn", leading_digits("spend_per_txn", PERCENTILE_DIGITS))
    counts = star_sums({**tables, RETAIL_STAR.fact: rounded}, RETAIL_STAR, [*by, "spend_per_txn"], [],
                       {"rows": row_count(WEIGHT)})
    return value_percentiles(counts, by, "spend_per_txn", "rows", PERCENTILES, "spend_rows")


# The exact percentiles: the smallest value with at least p percent of all at or below it.
SPEND_PERCENTILES_SQL = with_wide(f"""
, groups AS (SELECT DISTINCT year, discount_used, customer_status FROM w),
ranked AS (
  SELECT year, discount_used, customer_status, spend_per_txn,
         ROW_NUMBER() OVER (PARTITION BY year, discount_used, customer_status ORDER BY spend_per_txn) AS k,
         COUNT(*) OVER (PARTITION BY year, discount_used, customer_status) AS n
  FROM w WHERE spend_per_txn IS NOT NULL)
SELECT g.year, g.discount_used, g.customer_status, COUNT(spend_per_txn) AS spend_rows,
       {", ".join(f"CAST(MIN(CASE WHEN 100 * k >= {p} * n THEN spend_per_txn END) AS DOUBLE) AS p{p}" for p in PERCENTILES)}
FROM groups g LEFT JOIN ranked r ON g.year IS NOT DISTINCT FROM r.year
  AND g.discount_used IS NOT DISTINCT FROM r.discount_used AND g.customer_status IS NOT DISTINCT FROM r.customer_status
GROUP BY ALL
""")


def discount_effect_same_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, what discounted purchases spend and what the same products
    would have without a discount (``spend_without``): each discounted purchase
    is compared with the mean of its own product's others.

    Products sold only with or only without a discount say nothing and are left
    out.  Purchases shrink to sums per product before they are compared.
    """
    sums = star_sums(load_tables(spark, folder), RETAIL_STAR, ["category", "product_code", "discount_used"],
                     ["spend_per_txn"], {"n": value_count("spend_per_txn", WEIGHT),
                                         "spend": weighted_sum("spend_per_txn", WEIGHT)})

    def total(column: str, discount: str) -> Column:
        return F.sum(F.when(F.col("discount_used") == discount, F.col(column)))
    products = (sums.where("product_code IS NOT NULL AND n > 0").groupBy("category", "product_code")
                .agg(total("n", "Yes").alias("n_with"), total("spend", "Yes").alias("with"),
                     ratio_of(total("spend", "No"), total("n", "No")).alias("mean_without"))
                .where("n_with > 0 AND mean_without IS NOT NULL"))
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("n_with").alias("discounted_rows"),
        ratio_of(F.sum("with"), F.sum("n_with")).alias("spend_with"),
        ratio_of(F.sum(F.col("n_with") * F.col("mean_without")), F.sum("n_with")).alias("spend_without"),
    ).withColumn("effect", F.col("spend_with") - F.col("spend_without"))


DISCOUNT_EFFECT_SAME_PRODUCT_SQL = with_wide(f"""
, sold AS (
  SELECT category, product_code, discount_used, spend_per_txn FROM w
  WHERE product_code IS NOT NULL AND spend_per_txn IS NOT NULL AND discount_used IN ('Yes', 'No')),
usual AS (
  SELECT category, product_code, {MEAN_SPEND_SQL} AS usual_spend FROM sold WHERE discount_used = 'No' GROUP BY ALL)
SELECT s.category, COUNT(DISTINCT s.product_code) AS products, COUNT(*) AS discounted_rows,
       {MEAN_SPEND_SQL} AS spend_with, AVG(usual_spend) AS spend_without,
       {MEAN_SPEND_SQL} - AVG(usual_spend) AS effect
FROM sold s JOIN usual u ON s.product_code = u.product_code AND s.category IS NOT DISTINCT FROM u.category
WHERE discount_used = 'Yes' GROUP BY s.category
""")
