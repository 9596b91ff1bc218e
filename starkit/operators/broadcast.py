"""Broadcast a join side only when its size is known to be small.

A side that only selects from stored tables is sized by Spark's own plan
statistics: the stored bytes of its files, as listed when the table was opened,
with a margin for compression.  That starts no job and never outlives a
rewritten file.  Any other side is counted, over at most ``max_rows + 1`` rows
(a ``limit`` stops each task early).  A side over either limit is joined the
ordinary way: Spark shuffles both sides and AQE splits skewed partitions at run
time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 64 * 1024 * 1024
# How much larger than its stored columns a table may be in memory.
COMPRESSION_MARGIN = 4


@dataclass(frozen=True)
class SideSize:
    rows: int
    bytes: int
    bounded: bool


def _row_bytes(df: DataFrame) -> Column:
    """Rough in-memory size of one row: strings by their UTF-8 length,
    fixed-width types by their width."""
    parts: list[Column] = [F.lit(16)]
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 4)
        elif isinstance(dt, T.DecimalType):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def _planned_size(df: DataFrame, max_rows: int, max_bytes: int) -> SideSize:
    """Size by the optimised plan's statistics; -1 rows, as none is counted."""
    size = COMPRESSION_MARGIN * int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # At 8 bytes a column, the fewest that a column of keys takes.
    return SideSize(-1, size, size <= max_bytes and size <= 8 * COMPRESSION_MARGIN * len(df.columns) * max_rows)


def measure_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                 max_bytes: int = DEFAULT_MAX_BYTES, scan: bool = False) -> SideSize:
    """Size of ``df``: planned with ``scan`` (``df`` only selects and filters
    stored tables), else counted over at most ``max_rows + 1`` rows."""
    if scan:
        return _planned_size(df, max_rows, max_bytes)
    row = (df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes"))
             .first())
    rows, size = int(row["rows"]), int(row["bytes"])
    return SideSize(rows, size, rows <= max_rows and size <= max_bytes)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                       max_bytes: int = DEFAULT_MAX_BYTES, scan: bool = False) -> DataFrame:
    """``F.broadcast(df)`` when it is within both limits, else ``df``."""
    if measure_side(df, max_rows, max_bytes, scan).bounded:
        return F.broadcast(df)
    return df
