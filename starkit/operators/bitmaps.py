"""Exact distinct counts that roll up over any grouping, kept as bitmaps.

Distinct counts do not add up: a customer seen in two groups counts once in
their union.  A bitmap with one bit per key can be merged exactly.  Keys are cut
into buckets of 32,768, each with a bitmap of 4 kB, so the bitmaps of a bucket
merge apart from all others and no task ever holds all keys.

This suits keys dealt out by a sequence, which fill their buckets.  Keys that are
spread far apart are counted just as exactly, but take 4 kB each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.functions.measures import percent_of


def key_bitmaps(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """(*by, bucket, bitmap): the ``key`` values of every ``by`` tuple.

    A tuple whose key is NULL somewhere has a row with a NULL bucket.  Keys are
    made distinct first, combined map-side, and meet by bucket before bitmaps are
    built, so that each bitmap is built once.
    """
    bucket = F.bitmap_bucket_number(F.col(key)).alias("bucket")
    tuples = df.select(*by, key).distinct().select("*", bucket).repartition("bucket")
    return tuples.groupBy(*by, "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))).alias("bitmap"))


def _counts() -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("bitmap"))), F.lit(0)).alias("keys"),
            F.max(F.col("bucket").isNull().cast("int")).alias("null_key")]


def merged_counts(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """(*by, keys, null_key): the number of distinct non-NULL keys per ``by``
    tuple, some or none of the bitmaps' grouping columns, and whether a NULL key
    occurs (1 or 0)."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return merged.groupBy(*by).agg(*_counts())


def share_cube(bitmaps: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Distinct keys and their share of all keys for every subset of ``dims``.

    ``rolled_up`` adds 2**i when ``dims[i]`` is rolled up.  As in
    :func:`starkit.operators.kpis.entity_share`, a NULL key counts as one in the
    numerator of a share and never in its total.
    """
    dims = list(dims)
    subsets = [[d for i, d in enumerate(dims) if not rolled >> i & 1] for rolled in range(2 ** len(dims))]
    rolled_up = sum((F.grouping(d).cast("int") * 2 ** i for i, d in enumerate(dims)), F.lit(0)).cast("int")
    merged = bitmaps.groupingSets([[F.col(c) for c in [*s, "bucket"]] for s in subsets], *dims, "bucket").agg(
        rolled_up.alias("rolled_up"), F.bitmap_or_agg("bitmap").alias("bitmap"))
    counts = merged.groupBy(*dims, "rolled_up").agg(*_counts())
    # One row per label tuple is left, so that the total needs no second count.
    total = F.max(F.when(F.col("rolled_up") == 2 ** len(dims) - 1, F.col("keys"))).over(Window.partitionBy())
    return counts.select(*dims, "rolled_up", F.col("keys").alias("customers"),
                         percent_of(F.col("keys") + F.col("null_key"), total).alias("share_pct"))
