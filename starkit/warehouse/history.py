"""Histories of changing attributes kept in a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starkit.operators.history import last_changes, versions_of
from starkit.warehouse.catalog import Warehouse


def load_changes(warehouse: Warehouse, name: str, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add a log of changes (``key``, ``changed_on``, ``change_no``, ``columns``) to
    history ``name`` and return its versions, stored under that name.

    The last change of each key and day is kept beside the versions.  A log may
    therefore come late, in parts or again: the versions are always those of all
    changes seen so far.
    """
    log = f"{name}_changes"
    changes = changes.select(key, "changed_on", "change_no", *columns)
    if warehouse.has_copy(log):
        changes = warehouse.table(log).unionByName(changes)
    warehouse.replace_table(log, last_changes(changes, key))
    warehouse.replace_table(name, versions_of(warehouse.table(log), key, columns))
    return warehouse.table(name)
