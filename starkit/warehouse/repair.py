"""Finds the parts of a stored table that differ from its source, and reloads those."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.operators.broadcast import broadcast_if_small
from starkit.warehouse.catalog import Warehouse


def _slice(key: str, width: int) -> Column:
    return (F.floor(F.col(key) / width) * width).alias("first_id")


def _digests(df: DataFrame, key: str, width: int, side: str) -> DataFrame:
    """Rows and the sum of their hashes per slice, added up map-side.  Hashes
    skip NULLs, so each row's hash also covers which columns are NULL."""
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    return df.groupBy(_slice(key, width)).agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(row).alias(f"{side}_sum"))


def differing_slices(source: DataFrame, stored: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """(first_id, source_rows, stored_rows) of every slice of ``width`` integer
    keys whose rows differ between two tables of the same columns, compared as
    bags of whole rows; NULL equals NULL, and rows without a key form a slice."""
    a = _digests(source, key, width, "source")
    b = _digests(stored.select(*source.columns), key, width, "stored").withColumnRenamed("first_id", "_id")
    rows = [F.coalesce(c, F.lit(0)).alias(c) for c in ("source_rows", "stored_rows")]
    return (a.join(b, F.col("first_id").eqNullSafe(F.col("_id")), "full")
            .where("NOT (source_rows <=> stored_rows AND source_sum <=> stored_sum)")
            .select(F.coalesce("first_id", "_id").alias("first_id"), *rows))


def repair_slices(warehouse: Warehouse, name: str, source: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """Make table ``name`` equal to ``source`` and return the slices that differed,
    stored as table ``<name>_repairs``.

    Only those slices are taken from the source, of which just their range of
    keys is read; the rest of the new copy comes from the stored table.  Nothing
    is written to a table that has no differences.
    """
    report = f"{name}_repairs"
    found = warehouse.replace_table(report, differing_slices(source, warehouse.table(name), key, width))
    repairs = warehouse.table(report)
    if not found:
        return repairs
    # Two slices without keys never meet: a NULL slice is compared null-safe.
    slices = broadcast_if_small(repairs.select(F.col("first_id").alias("_slice")), scan=True)

    def belongs(df: DataFrame) -> Column:
        return (F.floor(df[key] / width) * width).eqNullSafe(F.col("_slice"))
    low, high, without_key = repairs.agg(F.min("first_id"), F.max("first_id"), F.bool_or(F.col("first_id").isNull())).first()
    in_range = F.lit(False) if low is None else F.col(key).between(low, high + width - 1)
    fresh = source.where(in_range | F.col(key).isNull() if without_key else in_range)
    stored = warehouse.table(name)
    kept = stored.join(slices, belongs(stored), "left_anti")
    warehouse.replace_table(name, kept.unionByName(fresh.join(slices, belongs(fresh), "left_semi")))
    return repairs
