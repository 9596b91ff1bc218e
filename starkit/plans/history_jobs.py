"""Purchases seen with what was known of their customers on the day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starkit.operators.history import attach_version
from starkit.operators.star import attach
from starkit.plans.retail import FACT_TABLE, RETAIL_STAR


def purchase_status(tables: Mapping[str, DataFrame], versions: DataFrame) -> DataFrame:
    """(fact_id, customer_status, valid_from, valid_to): each purchase once, with
    the version of its customer that held on its day.  All three are NULL if the
    day or the customer is unknown, or the day precedes the first version."""
    purchases = tables[FACT_TABLE].select("fact_id", "date_key", "customer_key").distinct()
    dated = attach(purchases, tables["dim_date"], RETAIL_STAR.dimension("dim_date"), ["full_date"])
    return attach_version(dated, versions, "customer_key", "full_date").select(
        "fact_id", "customer_status", "valid_from", "valid_to")
