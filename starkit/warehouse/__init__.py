"""A Parquet-backed warehouse registered in the Spark catalog."""

from starkit.warehouse.catalog import Warehouse, temporary_view, warehouse_for

__all__ = ["Warehouse", "temporary_view", "warehouse_for"]
