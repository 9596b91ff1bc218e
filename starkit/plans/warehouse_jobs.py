"""Warehouse jobs: copy the sources in, define the wide view, inspect and
keep tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.operators import quality
from starkit.operators.cleaning import agreed_values, rows_of_repeated_keys, split_copies
from starkit.plans.retail import (FACT_TABLE, RETAIL_STAR, SOURCE_TABLES, WIDE_VIEW_NAME,
                                  load_tables, wide_view, wide_view_sql, with_wide)
from starkit.sources.files import read_table
from starkit.warehouse import Warehouse, warehouse_for


def source_table_scan(spark: SparkSession, folder: str, name: str = FACT_TABLE) -> DataFrame:
    """One source table whole, every row and column, with its own schema."""
    return read_table(spark, folder, name)


SOURCE_TABLE_SCAN_SQL = "SELECT * FROM fact_purchases"


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and type of every column the wide view reads."""
    return quality.schema_check(spark, load_tables(spark, folder), RETAIL_STAR)


def _spark_type_sql(duck_type: str) -> str:
    """SQL mapping an engine-neutral type name to Spark's simple-string form."""
    return (f"CASE {duck_type} WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
            f"WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' "
            f"WHEN 'BOOLEAN' THEN 'boolean' ELSE lower({duck_type}) END")


SOURCE_SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, v.column_name, d.column_name IS NOT NULL AS present,
       {_spark_type_sql("d.column_type")} AS data_type
FROM (VALUES {", ".join(f"('{c}')" for c in columns)}) v(column_name)
LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE {table})) d
  ON d.column_name = v.column_name"""
    for table, columns in RETAIL_STAR.required_columns().items())


def warehouse_full_refresh(spark: SparkSession, folder: str,
                           location: str | None = None) -> DataFrame:
    """Copy the eight source tables into the warehouse at ``location`` (see
    :func:`warehouse_for`); rows read per table."""
    return warehouse_for(spark, folder, location=location).refresh(load_tables(spark, folder))


WAREHOUSE_FULL_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SOURCE_TABLES)


def define_wide_view(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Validate the stored tables' columns, then create or replace the wide
    view over them."""
    tables = {t: warehouse.table(t) for t in SOURCE_TABLES}
    missing = quality.missing_columns(spark, tables, RETAIL_STAR)
    if missing:
        raise ValueError(f"the wide view needs columns the tables lack: {missing}")
    return warehouse.define_view(WIDE_VIEW_NAME, wide_view_sql(warehouse.qualified))


def refreshed_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from ``folder`` and return its wide view."""
    warehouse = warehouse_for(spark, folder)
    warehouse.refresh(load_tables(spark, folder))
    return define_wide_view(spark, warehouse)


def fact_with_dim_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored wide view fact_with_dim over freshly copied tables."""
    return refreshed_wide_view(spark, folder)


def warehouse_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each relation of the refreshed warehouse with kind, columns and rows."""
    warehouse = warehouse_for(spark, folder)
    warehouse.refresh(load_tables(spark, folder))
    define_wide_view(spark, warehouse)
    return warehouse.inventory()


WAREHOUSE_INVENTORY_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS name, 'table' AS kind, "
     f"(SELECT list(column_name) FROM (DESCRIBE {t})) AS column_names, "
     f"COUNT(*) AS row_count FROM {t}" for t in SOURCE_TABLES]
    + [f"SELECT '{WIDE_VIEW_NAME}', 'view', "
       f"{[c for c in RETAIL_STAR.wide_columns]}, COUNT(*) FROM ({wide_view_sql()}) w"])


def stored_table_rescan(spark: SparkSession, folder: str, name: str = FACT_TABLE) -> DataFrame:
    """Refresh the warehouse, then read ``name`` back by its warehouse name
    from a separate session (its own catalog state and temporary views)."""
    warehouse_for(spark, folder).refresh(load_tables(spark, folder))
    later = spark.newSession()
    return warehouse_for(later, folder).table(name)


def replace_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_customer to a warehouse table twice in replace mode and
    return what the table holds: the source rows once each."""
    copies = warehouse_for(spark, folder, "retail_copies")
    source = read_table(spark, folder, "dim_customer")
    copies.replace_table("dim_customer", source)
    copies.replace_table("dim_customer", source)
    return copies.table("dim_customer")


REPLACE_TABLE_WRITE_SQL = "SELECT * FROM dim_customer"


def wide_table_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide view's rows as a table that later KPI runs can read
    without joining again; a re-run replaces it."""
    marts = warehouse_for(spark, folder, "retail_marts")
    marts.replace_table("fact_with_dim_rows", wide_view(spark, folder))
    return marts.table("fact_with_dim_rows")


# Exact monthly sums from which spend and conversion of any coarser grouping follow.
MONTHLY_SALES = """
SELECT year, month, category, country, COUNT(*) AS purchases,
       CAST(SUM(quantity) AS BIGINT) AS quantity, SUM(revenue) AS revenue,
       SUM(discount_amount) AS discount_amount, CAST(SUM(visits) AS BIGINT) AS visits,
       SUM(spend_per_txn) AS spend, COUNT(spend_per_txn) AS spend_rows
FROM {source} GROUP BY year, month, category, country
"""


def sql_table_build(spark: SparkSession, folder: str, name: str = "monthly_sales",
                    statement: str = MONTHLY_SALES) -> DataFrame:
    """Store the result of an SQL statement over the wide view, which it reads
    as ``{source}``, as table ``name``; by default monthly sales by category
    and country.  A re-run replaces the table."""
    marts = warehouse_for(spark, folder, "retail_sql")
    marts.replace_table_with_sql(name, wide_view(spark, folder), statement)
    return marts.table(name)


SQL_TABLE_BUILD_SQL = with_wide(MONTHLY_SALES.format(source="w"))


def clean_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse in which every purchase and every dimension key occurs
    once, and return its wide view: each purchase counts once in every KPI.

    Attributes on which the rows of a repeated key disagree become NULL.
    Surplus purchases and all rows of repeated dimension keys are stored under
    the same table names in a warehouse of their own.
    """
    clean, aside = (warehouse_for(spark, folder, name) for name in ("retail_clean", "retail_set_aside"))
    tables = load_tables(spark, folder)
    purchases, surplus = split_copies(tables[FACT_TABLE], "fact_id")
    clean.replace_table(FACT_TABLE, purchases)
    aside.replace_table(FACT_TABLE, surplus)
    for dimension in RETAIL_STAR.dimensions:
        stored = tables[dimension.name]
        clean.replace_table(dimension.name, agreed_values(stored, dimension.key))
        aside.replace_table(dimension.name, rows_of_repeated_keys(stored, dimension.key))
    return wide_view(spark, clean.tables(SOURCE_TABLES))


def _agreed_sql(key: str, table: str, columns: tuple[str, ...]) -> str:
    agreed = ", ".join(f"CASE WHEN COUNT({c}) = COUNT(*) AND MIN({c}) = MAX({c}) THEN MIN({c}) END AS {c}"
                       for c in columns)
    return f"(SELECT {key}, {agreed} FROM {table} GROUP BY {key})"


CLEAN_WAREHOUSE_LOAD_SQL = wide_view_sql(
    ({FACT_TABLE: f"(SELECT DISTINCT * FROM {FACT_TABLE})"}
     | {d.name: _agreed_sql(d.key, d.name, d.columns) for d in RETAIL_STAR.dimensions}).get)


def wide_view_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few rows of the wide view; which rows is left open."""
    return wide_view(spark, folder).limit(n)
