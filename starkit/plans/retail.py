"""The retail star: one purchase fact table and seven dimensions.

Key uniqueness is declared for the five small dimensions (calendar, location,
discount, socio-economic profile, demographics), whose keys the source
guarantees to be stored once.  Customer and product keys can be stored more
than once (re-inserted rows), so those joins always stay in the plan and a
repeated key multiplies the fact rows that carry it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starkit.operators.star import Dimension, StarSchema, star_join
from starkit.sources.files import read_tables

FACT_TABLE = "fact_purchases"

# The 17 columns of the purchase fact table, in stored order.
FACT_COLUMNS = (
    "fact_id", "date_key", "location_key", "customer_key", "product_key",
    "discount_key", "socio_key", "demo_key", "quantity", "revenue",
    "spend_per_txn", "views_before_purchase", "discount_amount", "visits",
    "membership_txn_count", "demo_customer_count", "return_rate",
)

FOREIGN_KEYS = ("date_key", "location_key", "customer_key", "product_key",
                "discount_key", "socio_key", "demo_key")

FACT_MEASURES = ("quantity", "revenue", "spend_per_txn", "views_before_purchase",
                 "discount_amount", "visits", "membership_txn_count",
                 "demo_customer_count", "return_rate")

RETAIL_STAR = StarSchema(
    fact=FACT_TABLE,
    fact_columns=FACT_COLUMNS,
    dimensions=(
        Dimension("dim_date", "date_key", "date_key",
                  ("full_date", "day_of_week", "week", "month", "year"), unique_key=True),
        Dimension("dim_location", "location_key", "location_key",
                  ("country", "city"), unique_key=True),
        Dimension("dim_customer", "customer_key", "customer_key",
                  ("customer_status", "customer_txn_count")),
        Dimension("dim_product", "product_key", "product_key",
                  ("product_code", "product_name", "category", "product_price")),
        Dimension("dim_discount", "discount_key", "discount_key",
                  ("discount_used",), unique_key=True),
        Dimension("dim_socio", "socio_key", "socio_key",
                  ("education", "employment_status"), unique_key=True),
        Dimension("dim_demo", "demo_key", "demo_key",
                  ("sex", "age_group"), unique_key=True),
    ),
    # The wide view: fact id and the fact's own customer key, the dimension
    # attributes in join order, then the nine measures.
    wide_columns=(
        "fact_id", "customer_key",
        "full_date", "day_of_week", "week", "month", "year",
        "country", "city",
        "customer_status", "customer_txn_count",
        "product_code", "product_name", "category", "product_price",
        "discount_used",
        "education", "employment_status",
        "sex", "age_group",
    ) + FACT_MEASURES,
)

WIDE_VIEW_NAME = "fact_with_dim"

SOURCE_TABLES = RETAIL_STAR.table_names


def load_tables(spark: SparkSession, folder: str | Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The eight source tables in ``folder``, each opened on first use.  Tables
    that are open already, as a warehouse gives them, are taken as they are."""
    return folder if isinstance(folder, Mapping) else read_tables(spark, folder, SOURCE_TABLES)


def wide_view(spark: SparkSession, folder: str,
              columns: Iterable[str] | None = None,
              multiplicity: str = "fan_out") -> DataFrame:
    """The wide view over the source tables in ``folder``, limited to
    ``columns``; see :func:`starkit.operators.star.star_join` for how
    dimensions without requested columns are handled."""
    return star_join(load_tables(spark, folder), RETAIL_STAR, columns, multiplicity)


def distinct_wide(spark: SparkSession, folder: str, columns: Iterable[str]) -> DataFrame:
    """Wide rows for distinct counts, where repeated rows make no difference."""
    return wide_view(spark, folder, columns, "ignore")


# The wide view in SQL, over tables named by the placeholders.  Stored views
# in the warehouse are defined from it; the tests also run it, with plain
# source names, in an independent engine as a statement of what the view is.
WIDE_VIEW_TEMPLATE = """
SELECT
  f.fact_id, f.customer_key,
  d.full_date, d.day_of_week, d.week, d.month, d.year,
  l.country, l.city,
  c.customer_status, c.customer_txn_count,
  p.product_code, p.product_name, p.category, p.product_price,
  dc.discount_used,
  s.education, s.employment_status,
  dm.sex, dm.age_group,
  f.quantity, f.revenue, f.spend_per_txn, f.views_before_purchase,
  f.discount_amount, f.visits, f.membership_txn_count,
  f.demo_customer_count, f.return_rate
FROM {fact_purchases} f
LEFT JOIN {dim_date} d ON f.date_key = d.date_key
LEFT JOIN {dim_location} l ON f.location_key = l.location_key
LEFT JOIN {dim_customer} c ON f.customer_key = c.customer_key
LEFT JOIN {dim_product} p ON f.product_key = p.product_key
LEFT JOIN {dim_discount} dc ON f.discount_key = dc.discount_key
LEFT JOIN {dim_socio} s ON f.socio_key = s.socio_key
LEFT JOIN {dim_demo} dm ON f.demo_key = dm.demo_key
"""


def wide_view_sql(qualify=lambda name: name) -> str:
    """The wide view's SELECT with each table name passed through ``qualify``."""
    return WIDE_VIEW_TEMPLATE.format(**{t: qualify(t) for t in SOURCE_TABLES})


WIDE_VIEW_SQL = wide_view_sql()


def with_wide(select_sql: str) -> str:
    """Prefix a query over ``w`` with the wide view as a named subquery."""
    return f"WITH w AS ({WIDE_VIEW_SQL})\n{select_sql.strip()}\n"
