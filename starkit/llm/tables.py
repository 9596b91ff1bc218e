"""Helpers shared by the corpus operators: work per document in Arrow batches,
and tables stored in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starkit.session import new_work_folder


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_documents(docs: DataFrame, columns: list[str], schema: str,
                  rows_of: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Apply ``rows_of(*values)`` to every document, where ``values`` are its
    ``columns``, and return all the tuples it yields under ``schema``."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    # As Arrow values, integers stay exact beside nulls; pandas would turn them
    # into floating-point numbers.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for values in zip(*(batch.column(c).to_pylist() for c in columns)) for row in rows_of(*values)]
            found = zip(*rows) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(found, fields)], schema=fields)

    return docs.select(*columns).mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back: later uses
    neither repeat the work nor depend on any one executor."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key of a row's doc_id and text that is never null.  Only repeated rows
    share it."""
    return F.xxhash64("doc_id", "text")


def keyed_by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row as its doc_id, so that results can be
    traced to rows whose own doc_id is missing or not unique."""
    return docs.withColumn("doc_id", row_key())


def without_rows(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a doc_id of ``removed``, a result
    for ``keyed_by_row(docs)``."""
    gone = removed.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(gone, "_row", "left_anti").select(*docs.columns)


def first_rows(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for every ``component_id`` of ``groups``, a result for
    ``keyed_by_row(docs)``: the one with the smallest doc_id, and of repeated
    rows a single one."""
    keyed = docs.withColumn("_row", row_key())
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (keyed.select("_row", "doc_id").distinct().join(members, "_row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return keyed.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(*docs.columns)
