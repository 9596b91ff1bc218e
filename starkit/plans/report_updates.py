"""A stored KPI report that follows the changes between snapshots.

Sums can be taken back as well as added, and so can the number of purchases that
speak for a customer at an education level.  These are stored with the report,
and the next snapshot changes them only by the purchases that were added,
removed or corrected.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.operators.kpis import measure_sums, star_sums
from starkit.operators.reports import REPORT_GRAIN, kpi_report
from starkit.operators.snapshots import row_changes
from starkit.operators.star import WEIGHT
from starkit.plans.retail import FACT_TABLE, FOREIGN_KEYS, RETAIL_STAR
from starkit.warehouse import Warehouse

# What the report reads of a purchase.
PURCHASE_COLUMNS = [*FOREIGN_KEYS, "spend_per_txn", "visits", "revenue"]
# Stored sums and what they are grouped by.
GROUPINGS = {"report_measures": list(REPORT_GRAIN), "report_customers": ["customer_key", "education"]}
PURCHASES, CHANGES, REPORT = "report_purchases", "report_changes", "kpi_report"
SUMS = ["rows", "spend_sum", "spend_count", "visits_sum", "revenue_sum"]
# The star of purchases that carry how often they count.
COUNTED_STAR = replace(RETAIL_STAR, wide_columns=(*RETAIL_STAR.wide_columns, "more"))


def _sums(tables: Mapping[str, DataFrame], purchases: DataFrame, by: list[str]) -> DataFrame:
    """Partial measures in which a purchase counts ``more`` times, or is taken back."""
    measures = ["spend_per_txn", "visits", "revenue"]
    return star_sums({**tables, FACT_TABLE: purchases}, COUNTED_STAR, by, [*measures, "more"],
                     measure_sums(*measures, F.col(WEIGHT) * F.col("more"))).select(*by, *SUMS)


def _described(warehouse: Warehouse) -> str | None:
    """The snapshot that all stored parts of the report describe, or None if they
    are missing, empty, or left apart by a stopped update."""
    names = [*GROUPINGS, PURCHASES]
    if not all(warehouse.has_copy(n) for n in names):
        return None
    found = {None if row is None else row[0] for row in (warehouse.table(n).select("snapshot").first() for n in names)}
    return found.pop() if len(found) == 1 else None


def update_report(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the report stored in ``warehouse`` up to the purchases in ``tables``
    and return it: (kpi, label, year, month, value), as a full run gives it.

    The first run stores everything.  Later ones compare the purchases with those
    the report describes and join only the differing rows to the dimensions,
    which must not have changed.  An update that stopped part-way is noticed by
    the next one, which then starts afresh.
    """
    purchases = tables[FACT_TABLE].select(*PURCHASE_COLUMNS)
    snapshot = F.lit(uuid.uuid4().hex).alias("snapshot")
    if _described(warehouse) is None:
        new = {name: _sums(tables, purchases.withColumn("more", F.lit(1)), by) for name, by in GROUPINGS.items()}
    else:
        changes = row_changes(warehouse.table(PURCHASES).select(*PURCHASE_COLUMNS), purchases)
        warehouse.replace_table(CHANGES, changes)
        changes = warehouse.table(CHANGES)
        new = {name: warehouse.table(name).select(*by, *SUMS).unionByName(_sums(tables, changes, by))
               .groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS]).where("rows != 0") for name, by in GROUPINGS.items()}
    for name, sums in new.items():
        warehouse.replace_table(name, sums.select("*", snapshot))
    warehouse.replace_table(PURCHASES, purchases.select("*", snapshot))
    report = kpi_report(warehouse.table("report_customers"), partials=warehouse.table("report_measures").drop("snapshot"))
    warehouse.replace_table(REPORT, report)
    return warehouse.table(REPORT)
