"""Checks of a star's inputs: what the wide view would multiply, lose or miss.

Each check scans the fact table once.  The fact's foreign keys are
pre-aggregated to (key column, key value, rows) before anything is joined,
so a hot key (one customer holding a large share of all rows) collapses to
one row per map task instead of travelling through a shuffle row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.operators.broadcast import broadcast_if_small
from starkit.operators.star import StarSchema

SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("present", T.BooleanType(), False),
    T.StructField("data_type", T.StringType(), True),
])


def schema_check(spark: SparkSession, tables: Mapping[str, DataFrame],
                 schema: StarSchema) -> DataFrame:
    """One row per (table, column) the wide view reads: whether a column of
    exactly that name exists, and its type in simple-string form.  Reads only
    the tables' schemas."""
    rows = []
    for table, columns in schema.required_columns().items():
        fields = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for column in columns:
            rows.append((table, column, column in fields, fields.get(column)))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def missing_columns(spark: SparkSession, tables: Mapping[str, DataFrame],
                    schema: StarSchema) -> list[str]:
    """``table.column`` names the wide view needs but the tables lack."""
    out = []
    for table, columns in schema.required_columns().items():
        present = set(tables[table].columns)
        out += [f"{table}.{c}" for c in columns if c not in present]
    return out


def _fact_key_counts(fact: DataFrame, schema: StarSchema) -> DataFrame:
    """(key_column, key_value, rows): fact rows per value of every foreign
    key, NULL values included, in one pass over the fact."""
    keys = [d.fact_key for d in schema.dimensions]
    long = fact.select(*[F.col(k).cast("long").alias(k) for k in keys]).unpivot(
        ids=[], values=keys, variableColumnName="key_column", valueColumnName="key_value")
    return long.groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows"))


def _dimension_key_copies(tables: Mapping[str, DataFrame], schema: StarSchema) -> DataFrame:
    """(key_column, dimension, key_value, copies) over every dimension's
    non-NULL keys."""
    parts = []
    for d in schema.dimensions:
        parts.append(tables[d.name].where(F.col(d.key).isNotNull())
                     .groupBy(F.col(d.key).cast("long").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .select(F.lit(d.fact_key).alias("key_column"),
                             F.lit(d.name).alias("dimension"), "key_value", "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: Mapping[str, DataFrame], schema: StarSchema) -> DataFrame:
    """Dimension keys stored more than once: (dimension, key_value, copies,
    fact_rows), where fact_rows counts the fact rows carrying that key, each
    of which the wide view repeats ``copies`` times."""
    dups = _dimension_key_copies(tables, schema).where(F.col("copies") > 1)
    facts = _fact_key_counts(tables[schema.fact], schema).where(F.col("key_value").isNotNull())
    return (dups.join(facts, on=["key_column", "key_value"], how="left")
                .select("dimension", "key_value", "copies",
                        F.coalesce("rows", F.lit(0)).cast("long").alias("fact_rows")))


def orphan_keys(tables: Mapping[str, DataFrame], schema: StarSchema) -> DataFrame:
    """Per foreign key: fact rows with a NULL key, fact rows whose key has no
    dimension row, and the number of such distinct keys."""
    facts = _fact_key_counts(tables[schema.fact], schema)
    known = _dimension_key_copies(tables, schema).select("key_column", "key_value",
                                                          F.lit(True).alias("known"))
    joined = facts.join(known, on=["key_column", "key_value"], how="left")
    orphan = F.col("key_value").isNotNull() & F.col("known").isNull()
    per_key = joined.groupBy("key_column").agg(
        F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("rows"))), F.lit(0))
         .cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_keys"))
    # Every key has its row, also when there are no facts.
    keys = F.array(*[F.lit(d.fact_key) for d in schema.dimensions])
    every = tables[schema.fact].sparkSession.range(1).select(F.posexplode(keys).alias("_order", "key_column"))
    counts = ("null_rows", "orphan_rows", "orphan_keys")
    return (every.join(per_key, "key_column", "left").orderBy("_order")
            .select("key_column", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]))


def repeated_rows(fact: DataFrame, key: str = "fact_id") -> DataFrame:
    """How many rows were delivered more than once: total rows, distinct rows
    over all columns (NULLs equal), their difference, and the number of
    ``key`` values found on more than one row."""
    distinct = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(key).agg(F.sum("_copies").alias("_rows"))
    repeated_ids = per_key.where(F.col("_rows") > 1).agg(F.count(F.lit(1)))
    return distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select("total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
             repeated_ids.scalar().cast("long").alias("repeated_ids"))


def fanout(tables: Mapping[str, DataFrame], schema: StarSchema) -> DataFrame:
    """Fact rows, wide-view rows and fact rows that the wide view repeats.

    Each fact row yields the product over dimensions of max(1, copies of its
    key).  Only keys stored more than once matter, so just those (usually a
    small set, broadcast when measured small) are joined to the fact.
    """
    fact = tables[schema.fact]
    multiplicity = F.lit(1).cast("long")
    out = fact.select(*[d.fact_key for d in schema.dimensions])
    for i, d in enumerate(schema.dimensions):
        col = f"_copies_{i}"
        dups = (tables[d.name].where(F.col(d.key).isNotNull())
                .groupBy(F.col(d.key).alias(d.fact_key))
                .agg(F.count(F.lit(1)).alias(col))
                .where(F.col(col) > 1))
        out = out.join(broadcast_if_small(dups), on=d.fact_key, how="left")
        multiplicity = multiplicity * F.coalesce(F.col(col), F.lit(1))
    m = out.select(multiplicity.alias("m"))
    return m.agg(F.count(F.lit(1)).cast("long").alias("fact_rows"),
                 F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("wide_rows"),
                 F.count(F.when(F.col("m") > 1, F.lit(1))).cast("long").alias("fanned_rows"))
