"""Versions of changing attributes, and facts joined to the version of their day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_changes(changes: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` and day (``changed_on``): the change with the highest
    ``change_no``.  Repeated changes make no difference, nor does their order."""
    columns = [c for c in changes.columns if c not in (key, "changed_on")]
    ranked = F.struct("change_no", *[c for c in columns if c != "change_no"])
    return (changes.groupBy(key, "changed_on").agg(F.max(ranked).alias("_last"))
            .select(key, "changed_on", *[F.col(f"_last.{c}").alias(c) for c in columns]))


def versions_of(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, *columns, valid_from, valid_to): the versions that ``changes`` led to.

    A version holds from ``valid_from`` until the day before ``valid_to``; the
    latest has none.  A change to the same values starts no version.
    """
    by_key = Window.partitionBy(key).orderBy("changed_on")
    values = F.struct(*columns)
    starts = F.lag("changed_on").over(by_key).isNull() | ~values.eqNullSafe(F.lag(values).over(by_key))
    return (last_changes(changes, key).withColumn("_starts", starts).where("_starts")
            .select(key, *columns, F.col("changed_on").alias("valid_from"), F.lead("changed_on").over(by_key).alias("valid_to")))


def attach_version(facts: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Every row of ``facts`` with the version of its ``key`` that held on its
    ``day``: the columns of ``versions``, NULL where no version did.

    The versions of a key are gathered first, so that the join never repeats a
    fact: each meets one row.  Spark can therefore split a key with very many
    facts, and the work per fact follows the changes of its own key.
    """
    columns = [c for c in versions.columns if c != key]
    histories = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(F.struct(*columns)).alias("_history"))
    held = F.filter("_history", lambda v: (v["valid_from"] <= F.col(day)) & (v["valid_to"].isNull() | (F.col(day) < v["valid_to"])))
    return (facts.join(histories, key, "left").withColumn("_held", F.get(held, F.lit(0)))
            .select(*facts.columns, *[F.col(f"_held.{c}").alias(c) for c in columns]))
