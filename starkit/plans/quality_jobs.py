"""Checks of the source tables that explain surprising KPI values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.operators import quality
from starkit.plans.retail import FACT_TABLE, RETAIL_STAR, load_tables
from starkit.sources.files import read_table


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys stored more than once and the fact rows they multiply."""
    return quality.duplicate_keys(load_tables(spark, folder), RETAIL_STAR)


DIMENSION_DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{d.name}' AS dimension, k.key_value, k.copies,
       CAST((SELECT COUNT(*) FROM fact_purchases f WHERE f.{d.fact_key} = k.key_value) AS BIGINT)
         AS fact_rows
FROM (SELECT CAST({d.key} AS BIGINT) AS key_value, COUNT(*) AS copies FROM {d.name}
      WHERE {d.key} IS NOT NULL GROUP BY {d.key} HAVING COUNT(*) > 1) k"""
    for d in RETAIL_STAR.dimensions)


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key: NULL rows, rows without a dimension row, such keys."""
    return quality.orphan_keys(load_tables(spark, folder), RETAIL_STAR)


FACT_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{d.fact_key}' AS key_column,
       COUNT(*) FILTER (WHERE f.{d.fact_key} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE f.{d.fact_key} IS NOT NULL AND f.{d.fact_key} NOT IN
                        (SELECT {d.key} FROM {d.name} WHERE {d.key} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT f.{d.fact_key}) FILTER (WHERE f.{d.fact_key} NOT IN
                        (SELECT {d.key} FROM {d.name} WHERE {d.key} IS NOT NULL)) AS orphan_keys
FROM fact_purchases f""" for d in RETAIL_STAR.dimensions)


def fact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once: totals, distinct rows, repeated ids."""
    return quality.repeated_rows(read_table(spark, folder, FACT_TABLE))


FACT_REPEATED_ROWS_SQL = """
SELECT (SELECT COUNT(*) FROM fact_purchases) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_purchases) d) AS distinct_rows,
       (SELECT COUNT(*) FROM fact_purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_purchases) d)
         AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT fact_id FROM fact_purchases GROUP BY fact_id HAVING COUNT(*) > 1) r)
         AS repeated_ids
"""


def wide_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows against wide rows, and the fact rows the view repeats."""
    return quality.fanout(load_tables(spark, folder), RETAIL_STAR)


WIDE_FANOUT_CHECK_SQL = """
WITH m AS (
  SELECT f.fact_id,
         GREATEST(1, (SELECT COUNT(*) FROM dim_date x WHERE x.date_key = f.date_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_location x WHERE x.location_key = f.location_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_customer x WHERE x.customer_key = f.customer_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_product x WHERE x.product_key = f.product_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_discount x WHERE x.discount_key = f.discount_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_socio x WHERE x.socio_key = f.socio_key))
       * GREATEST(1, (SELECT COUNT(*) FROM dim_demo x WHERE x.demo_key = f.demo_key)) AS k
  FROM fact_purchases f
)
SELECT CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(SUM(k) AS BIGINT) AS wide_rows,
       CAST(COUNT(*) FILTER (WHERE k > 1) AS BIGINT) AS fanned_rows FROM m
"""

