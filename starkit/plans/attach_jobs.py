"""Single-dimension attach jobs: the purchase rows with one dimension's
attributes, every fact row kept, a key stored k times giving k rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.operators.star import attach
from starkit.plans.retail import FACT_TABLE, RETAIL_STAR
from starkit.sources.files import read_table


def _attach(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    dim = RETAIL_STAR.dimension(dimension)
    return attach(read_table(spark, folder, FACT_TABLE), read_table(spark, folder, dimension), dim)


def _attach_sql(dimension: str) -> str:
    dim = RETAIL_STAR.dimension(dimension)
    cols = ", ".join(f"d.{c}" for c in dim.columns)
    return (f"SELECT f.*, {cols} FROM {FACT_TABLE} f "
            f"LEFT JOIN {dimension} d ON f.{dim.fact_key} = d.{dim.key}")


def attach_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of each purchase's date."""
    return _attach(spark, folder, "dim_date")


def attach_location(spark: SparkSession, folder: str) -> DataFrame:
    """Country and city of each purchase."""
    return _attach(spark, folder, "dim_location")


def attach_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer status and transaction count of each purchase's customer."""
    return _attach(spark, folder, "dim_customer")


def attach_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product code, name, category and price of each purchase."""
    return _attach(spark, folder, "dim_product")


def attach_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Discount-use flag of each purchase."""
    return _attach(spark, folder, "dim_discount")


def attach_socio(spark: SparkSession, folder: str) -> DataFrame:
    """Education and employment status of each purchase's profile."""
    return _attach(spark, folder, "dim_socio")


def attach_demo(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and age group of each purchase's demographic segment."""
    return _attach(spark, folder, "dim_demo")


ATTACH_DATE_SQL = _attach_sql("dim_date")
ATTACH_LOCATION_SQL = _attach_sql("dim_location")
ATTACH_CUSTOMER_SQL = _attach_sql("dim_customer")
ATTACH_PRODUCT_SQL = _attach_sql("dim_product")
ATTACH_DISCOUNT_SQL = _attach_sql("dim_discount")
ATTACH_SOCIO_SQL = _attach_sql("dim_socio")
ATTACH_DEMO_SQL = _attach_sql("dim_demo")
