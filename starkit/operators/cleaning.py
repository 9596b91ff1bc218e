"""Tables in which every key occurs once, and the rows set aside for that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.operators.broadcast import measure_side


def split_copies(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row per ``key``, and the surplus copies, for a table whose rows of
    one key are identical.

    Keys alone are counted first.  While those with copies are few, all other rows
    stay where they are, and only the copies are shuffled.  Copies are counted
    map-side, so a row delivered very often leaves each task once.
    """
    others = [c for c in df.columns if c != key]
    repeated = repeated_keys(df, key).persist()
    once, copied = None, df
    if measure_side(repeated).bounded:
        is_repeated = F.col(key).eqNullSafe(F.col("_repeated"))
        once, copied = (df.join(F.broadcast(repeated), is_repeated, how) for how in ("left_anti", "left_semi"))
    counted = copied.groupBy(key).agg(*[F.first(c).alias(c) for c in others],
                                      F.count(F.lit(1)).alias("_copies"))
    surplus = (counted.where(F.col("_copies") > 1)
               .withColumn("_copies", F.explode(F.sequence(F.lit(2), F.col("_copies")))))
    kept = counted.select(*df.columns)
    return kept if once is None else once.unionByName(kept), surplus.select(*df.columns)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(_repeated): each ``key`` that is stored more than once."""
    return (df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1).select("_repeated"))


def agreed_values(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: a column keeps its value if all rows of the key
    agree on it, NULL only with NULL, and is NULL otherwise."""
    def agreed(column: str):
        complete = F.count(column) == F.count(F.lit(1))
        return F.when(complete & (F.min(column) == F.max(column)), F.min(column)).alias(column)
    return df.groupBy(key).agg(*[agreed(c) for c in df.columns if c != key]).select(*df.columns)


def rows_of_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Every row of each ``key`` that is stored more than once."""
    return df.join(repeated_keys(df, key), F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")
