"""Comparison of two snapshots of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` for every key that differs.

    ``change`` is 'added', 'removed' or 'changed'; for 'changed' the differing
    columns are listed in table order.  NULL equals NULL and differs from any
    value.  Identical copies of a row count once.  Rows are dealt out by key before
    both snapshots meet in one aggregation: nearly every key is on its own, so that
    combining rows any earlier would only fill the memory of the tasks that read them.
    """
    columns = [c for c in earlier.columns if c != key]
    both = (earlier.withColumn("_later", F.lit(False))
            .unionByName(later.withColumn("_later", F.lit(True))))
    is_later = F.col("_later")
    sides = both.repartition(key).groupBy(key).agg(
        F.bool_or(~is_later).alias("_in_earlier"), F.bool_or(is_later).alias("_in_later"),
        *[F.max(F.when(~is_later, F.col(c))).alias(f"_old_{i}") for i, c in enumerate(columns)],
        *[F.max(F.when(is_later, F.col(c))).alias(f"_new_{i}") for i, c in enumerate(columns)])
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old_{i}").eqNullSafe(F.col(f"_new_{i}")), F.lit(c))
        for i, c in enumerate(columns)]))
    change = (F.when(~F.col("_in_earlier"), "added").when(~F.col("_in_later"), "removed")
              .when(F.size("_differing") > 0, "changed"))
    return (sides.withColumn("_differing", differing).withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(key, "change",
                    F.when(F.col("change") == "changed", F.col("_differing")).alias("changed_columns")))


def row_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every distinct row that the two snapshots do not hold equally often, with
    ``more``: how many more times the later one holds it, negative for fewer.

    A corrected row appears twice: as it was, and as it is.  Rows are counted
    map-side, so one that is held very often leaves each task once.
    """
    both = earlier.withColumn("more", F.lit(-1)).unionByName(later.withColumn("more", F.lit(1)))
    return both.groupBy(*earlier.columns).agg(F.sum("more").alias("more")).where("more != 0")
