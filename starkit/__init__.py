"""starkit: star-schema retail KPIs as composable Spark DataFrame jobs.

The package loads a purchase fact table and its dimensions (from Parquet or
over JDBC), joins them into one wide view, and computes spend, conversion and
customer-share KPIs overall or broken down by any wide-view column.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters to the scan and picks
join strategies; nothing is collected to the driver.
"""

from starkit.operators.star import Dimension, StarSchema, attach, star_join
from starkit.operators.kpis import (
    average,
    conversion_rate,
    distinct_tuples,
    entity_count,
    entity_share,
    kpi_breakdown,
    kpi_cube,
    revenue_per_txn,
)

__all__ = [
    "Dimension",
    "StarSchema",
    "attach",
    "star_join",
    "average",
    "conversion_rate",
    "distinct_tuples",
    "entity_count",
    "entity_share",
    "kpi_breakdown",
    "kpi_cube",
    "revenue_per_txn",
]
