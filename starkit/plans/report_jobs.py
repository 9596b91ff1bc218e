"""Report jobs: chart tables, headline text and the long KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators import reports
from starkit.plans import kpi_queries as kq
from starkit.operators.kpis import star_kpis, star_partials
from starkit.operators.star import star_join
from starkit.plans.retail import RETAIL_STAR, SOURCE_TABLES, load_tables, with_wide
from starkit.plans.warehouse_jobs import define_wide_view
from starkit.warehouse import Warehouse, warehouse_for

# Label of the unknown education level on the education chart.
EDUCATION_FILL_LABEL = "Nepojasnjena izobrazba"
MISSING_LABEL = "Unknown"


def report_spend_by_discount(spark: SparkSession, folder: str,
                             missing_label: str = MISSING_LABEL) -> DataFrame:
    """One labelled bar per discount group; the unknown group is kept."""
    return reports.category_series(kq.avg_spend_by_discount(spark, folder),
                                   "discount_used", "avg_spend", missing_label)


REPORT_SPEND_BY_DISCOUNT_SQL = with_wide(f"""
SELECT COALESCE(discount_used, 'Unknown') AS label, {kq.MEAN_SPEND_SQL} AS value
FROM w GROUP BY discount_used
""")


def report_conversion_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """One series per year on a January-to-December axis (m01..m12)."""
    return reports.yearly_series(kq.conversion_by_month(spark, folder), "conversion_pct")


REPORT_CONVERSION_BY_YEAR_SQL = with_wide(f"""
, m AS (SELECT year, month, {kq.CONVERSION_SQL} AS v FROM w GROUP BY year, month)
SELECT year,
""" + ",\n".join(f"  MAX(CASE WHEN month = {i} THEN v END) AS m{i:02d}" for i in range(1, 13)) + """
FROM m WHERE year IS NOT NULL GROUP BY year
""")


def report_education_known(spark: SparkSession, folder: str) -> DataFrame:
    """Customer share by education without the unknown level, not rescaled."""
    return _known_levels(kq.customer_share_by_education(spark, folder))


def _known_levels(shares: DataFrame) -> DataFrame:
    return shares.where(F.col("education").isNotNull() & F.col("share_pct").isNotNull())


REPORT_EDUCATION_KNOWN_SQL = (
    f"SELECT * FROM ({kq.CUSTOMER_SHARE_BY_EDUCATION_SQL}) s "
    "WHERE education IS NOT NULL AND share_pct IS NOT NULL ORDER BY education")


def report_education_filled(spark: SparkSession, folder: str,
                            fill: str = EDUCATION_FILL_LABEL) -> DataFrame:
    """Customer share by education, the unknown level under a fixed label
    (kept last, where the NULL level sorts)."""
    return reports.fill_label(kq.customer_share_by_education(spark, folder), "education", fill)


REPORT_EDUCATION_FILLED_SQL = (
    f"SELECT COALESCE(education, '{EDUCATION_FILL_LABEL}') AS education, share_pct "
    f"FROM ({kq.CUSTOMER_SHARE_BY_EDUCATION_SQL}) s")


def headline_kpi_text(spark: SparkSession, folder: str) -> DataFrame:
    """The two headline KPIs with their values as two-decimal text."""
    overall = star_kpis(load_tables(spark, folder), RETAIL_STAR, [])
    return reports.headline_text([("avg_spend_overall", overall, "avg_spend"),
                                  ("conversion_overall", overall, "conversion_pct")])


HEADLINE_KPI_TEXT_SQL = f"""
WITH v AS (
  SELECT 'avg_spend_overall' AS kpi, ({kq.AVG_SPEND_OVERALL_SQL}) AS value
  UNION ALL
  SELECT 'conversion_overall', ({kq.CONVERSION_OVERALL_SQL})
)
SELECT kpi, value, CASE WHEN value IS NULL THEN NULL ELSE printf('%.2f', value) END AS text FROM v
"""


def report_from_tables(tables) -> DataFrame:
    """The eight KPI results from one set of star tables (sources or a
    warehouse snapshot), planned by :func:`starkit.operators.kpis.star_partials`."""
    partials = star_partials(tables, RETAIL_STAR, list(reports.REPORT_GRAIN))
    tuples = star_join(tables, RETAIL_STAR, ["customer_key", "education"], "ignore")
    return reports.kpi_report(tuples, partials=partials)


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight KPI results over the source tables as one long table."""
    return report_from_tables(load_tables(spark, folder))


def warehouse_kpi_report(warehouse: Warehouse) -> DataFrame:
    """The eight KPI results over the stored tables of a warehouse that was
    loaded earlier, from files or from a database.  The sources are not read."""
    return report_from_tables(warehouse.tables(SOURCE_TABLES))


def kpi_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, define the wide view over it, and compute the
    eight KPI results from that one snapshot: the refreshed warehouse tables
    the view reads."""
    warehouse = warehouse_for(spark, folder)
    warehouse.refresh(load_tables(spark, folder))
    define_wide_view(spark, warehouse)
    return warehouse_kpi_report(warehouse)


KPI_REPORT_SQL = with_wide(f"""
, tuples AS (SELECT DISTINCT customer_key, education FROM w),
total AS (SELECT COUNT(DISTINCT customer_key) AS n FROM w)
SELECT 'avg_spend_overall' AS kpi, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS month, {kq.MEAN_SPEND_SQL} AS value FROM w
UNION ALL
SELECT 'avg_spend_by_discount', discount_used, NULL, NULL, {kq.MEAN_SPEND_SQL} FROM w GROUP BY discount_used
UNION ALL
SELECT 'avg_spend_by_customer_status', customer_status, NULL, NULL, {kq.MEAN_SPEND_SQL}
FROM w GROUP BY customer_status
UNION ALL
SELECT 'conversion_overall', NULL, NULL, NULL, {kq.CONVERSION_SQL} FROM w
UNION ALL
SELECT 'conversion_by_discount', discount_used, NULL, NULL, {kq.CONVERSION_SQL} FROM w GROUP BY discount_used
UNION ALL
SELECT 'conversion_by_month', NULL, year, month, {kq.CONVERSION_SQL} FROM w GROUP BY year, month
UNION ALL
SELECT 'customer_count', NULL, NULL, NULL, CAST((SELECT n FROM total) AS DOUBLE)
UNION ALL
SELECT 'customer_share_by_education', education, NULL, NULL,
       CAST(100.0 AS DOUBLE) * CAST(COUNT(*) AS DOUBLE) / CAST(NULLIF((SELECT n FROM total), 0) AS DOUBLE)
FROM tuples GROUP BY education
""")

KPI_REPORT_RUN_SQL = KPI_REPORT_SQL

# Stored chart tables and the report name each appears under.
CHART_TABLES = ("spend_by_discount", "conversion_by_year", "education_known", "education_filled")


def _chart_points(spark: SparkSession, folder: str, shares: DataFrame) -> dict[str, DataFrame]:
    """(label, year, month, value) points of each chart; ``shares`` are the
    customer shares by education."""
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    spend = report_spend_by_discount(spark, folder)
    monthly = kq.conversion_by_month(spark, folder).where(F.col("year").isNotNull())
    known = _known_levels(shares)
    filled = reports.fill_label(shares, "education", EDUCATION_FILL_LABEL)
    return {
        "spend_by_discount": spend.select("label", none_i.alias("year"), none_i.alias("month"),
                                          "value"),
        "conversion_by_year": monthly.select(none_s.alias("label"), "year", "month",
                                             F.col("conversion_pct").alias("value")),
        "education_known": known.select(F.col("education").alias("label"), none_i.alias("year"),
                                        none_i.alias("month"), F.col("share_pct").alias("value")),
        "education_filled": filled.select(F.col("education").alias("label"),
                                          none_i.alias("year"), none_i.alias("month"),
                                          F.col("share_pct").alias("value")),
    }


def report_tables_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write one stored table per chart (replacing earlier ones) and return
    all chart points read back from those tables.  Both education charts are
    drawn from one stored table of shares."""
    marts = warehouse_for(spark, folder, "retail_reports")
    marts.replace_table("education_shares", kq.customer_share_by_education(spark, folder))
    out = None
    for report, points in _chart_points(spark, folder, marts.table("education_shares")).items():
        name = f"report_{report}"
        marts.replace_table(name, points)
        stored = marts.table(name).select(F.lit(report).alias("report"), "label", "year",
                                          "month", F.col("value").cast("double").alias("value"))
        out = stored if out is None else out.unionByName(stored)
    return out


REPORT_TABLES_REFRESH_SQL = f"""
SELECT 'spend_by_discount' AS report, label, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS month, value FROM ({REPORT_SPEND_BY_DISCOUNT_SQL}) a
UNION ALL
SELECT 'conversion_by_year', NULL, year, month, conversion_pct
FROM ({kq.CONVERSION_BY_MONTH_SQL}) b WHERE year IS NOT NULL
UNION ALL
SELECT 'education_known', education, NULL, NULL, share_pct FROM ({REPORT_EDUCATION_KNOWN_SQL}) c
UNION ALL
SELECT 'education_filled', education, NULL, NULL, share_pct FROM ({REPORT_EDUCATION_FILLED_SQL}) d
"""
