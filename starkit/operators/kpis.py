"""The KPI operators, each over any DataFrame and any list of grouping columns.

* :func:`average` - plain mean of a stored per-row value (average spend).
* :func:`conversion_rate` - 100 x rows / total visits, a ratio of totals.
* :func:`revenue_per_txn` - total revenue / number of rows.
* :func:`kpi_breakdown` and :func:`kpi_cube` - several of these in one pass.
* :func:`star_partials` and :func:`star_kpis` - the same measures straight
  from a star's tables, planned so the fact table is never shuffled row by
  row to meet a large dimension.
* :func:`entity_count` and :func:`entity_share` - distinct customers and the
  share of them per attribute value, exact or sketched.

Every row of the input counts with its multiplicity; with ``weight`` (an
integer column, as :func:`starkit.operators.star.star_join` produces in
``weight`` mode) a row counts as that many identical rows.  A NULL grouping value
is a group of its own.  Grouped outputs that carry an order are sorted
ascending with NULLs last (Spark compares strings by code point).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.functions.measures import (conversion_pct, exact_mean, percent_of, ratio_of,
                                        revenue_per_row, row_count, value_count, weighted_sum)
from starkit.operators.broadcast import DEFAULT_MAX_BYTES, DEFAULT_MAX_ROWS, measure_side
from starkit.operators.star import WEIGHT, StarSchema, star_join

Cols = str | Sequence[str] | None
ROWS_PER_TASK = 500_000


def _names(by: Cols) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def ordered(df: DataFrame, by: Cols) -> DataFrame:
    """Sort ascending on ``by`` with NULLs last."""
    cols = _names(by)
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols]) if cols else df


def _aggregate(df: DataFrame, by: Cols, *exprs: Column) -> DataFrame:
    cols = _names(by)
    return df.groupBy(*cols).agg(*exprs) if cols else df.agg(*exprs)


def average(df: DataFrame, value: str = "spend_per_txn", by: Cols = None,
            name: str = "avg_spend", order: bool = False,
            weight: str | None = None) -> DataFrame:
    """Exact mean of the non-null ``value``s per group (one row when
    ungrouped, also for empty input)."""
    out = _aggregate(df, by, exact_mean(value, weight).alias(name))
    return ordered(out, by) if order else out


def conversion_rate(df: DataFrame, visits: str = "visits", by: Cols = None,
                    name: str = "conversion_pct", order: bool = False,
                    weight: str | None = None) -> DataFrame:
    """100 x rows / sum of visits per group; NULL for a zero or NULL total."""
    out = _aggregate(df, by, conversion_pct(visits, weight).alias(name))
    return ordered(out, by) if order else out


def revenue_per_txn(df: DataFrame, revenue: str = "revenue", by: Cols = None,
                    name: str = "revenue_per_txn", order: bool = False,
                    weight: str | None = None) -> DataFrame:
    """Exact revenue total / rows per group; rows without revenue still count."""
    out = _aggregate(df, by, revenue_per_row(revenue, weight).alias(name))
    return ordered(out, by) if order else out


def kpi_breakdown(df: DataFrame, by: Cols, spend: str = "spend_per_txn",
                  visits: str = "visits", revenue: str = "revenue",
                  weight: str | None = None) -> DataFrame:
    """Rows, average spend, conversion and revenue per transaction for each
    distinct ``by`` tuple, in a single aggregation."""
    return _aggregate(
        df, by,
        row_count(weight).alias("rows"),
        exact_mean(spend, weight).alias("avg_spend"),
        conversion_pct(visits, weight).alias("conversion_pct"),
        revenue_per_row(revenue, weight).alias("revenue_per_txn"))


def partial_measures(df: DataFrame, by: Sequence[str], spend: str = "spend_per_txn",
                     visits: str = "visits", revenue: str | None = None,
                     weight: str | None = None) -> DataFrame:
    """Decomposable partial aggregates per ``by`` tuple: rows, exact spend
    sum and count, visit sum (and revenue sum).  Coarser groupings are
    exact roll-ups of these."""
    sums = measure_sums(spend, visits, revenue, weight)
    return df.groupBy(*by).agg(*[sums[c].alias(c) for c in sums])


def measure_sums(spend: str, visits: str, revenue: str | None, weight: str | Column | None) -> dict[str, Column]:
    """The aggregates of :func:`partial_measures` by name."""
    sums = {"rows": row_count(weight), "spend_sum": weighted_sum(spend, weight),
            "spend_count": value_count(spend, weight), "visits_sum": weighted_sum(visits, weight)}
    return sums if revenue is None else sums | {"revenue_sum": weighted_sum(revenue, weight)}


def rolled_measures(with_revenue: bool = False) -> list[Column]:
    """KPIs of a group of partial-measure rows (see :func:`partial_measures`),
    with the same arithmetic as the direct aggregates."""
    exprs = [F.sum("rows").cast("long").alias("rows"),
             ratio_of(F.sum("spend_sum"), F.sum("spend_count")).alias("avg_spend"),
             ratio_of(F.sum("rows"), F.sum("visits_sum"), 100.0).alias("conversion_pct")]
    if with_revenue:
        exprs.append(ratio_of(F.sum("revenue_sum"), F.sum("rows")).alias("revenue_per_txn"))
    return exprs


def kpi_cube(df: DataFrame, dims: Sequence[str], spend: str = "spend_per_txn",
             visits: str = "visits", weight: str | None = None) -> DataFrame:
    """Spend and conversion for every subset of ``dims`` (an OLAP cube).

    ``rolled_up`` adds 2**i when ``dims[i]`` is rolled up, which tells a
    subtotal from a genuine NULL group.  The rows are first aggregated to
    partial measures per full ``dims`` tuple (map-side combined), and the
    cube expands only those few partial rows, not every input row.
    """
    return cube_of_partials(partial_measures(df, list(dims), spend, visits, weight=weight), dims)


def star_partials(tables: Mapping[str, DataFrame], schema: StarSchema, by: Cols,
                  spend: str = "spend_per_txn", visits: str = "visits",
                  revenue: str = "revenue",
                  max_broadcast_rows: int = DEFAULT_MAX_ROWS,
                  max_broadcast_bytes: int = DEFAULT_MAX_BYTES, many_groups: bool = False) -> DataFrame:
    """Partial measures of the star's wide view per ``by`` tuple (see
    :func:`partial_measures`), planned by :func:`star_sums`."""
    return star_sums(tables, schema, by, [spend, visits, revenue],
                     measure_sums(spend, visits, revenue, WEIGHT), max_broadcast_rows, max_broadcast_bytes,
                     many_groups)


def star_sums(tables: Mapping[str, DataFrame], schema: StarSchema, by: Cols,
              columns: Sequence[str], sums: Mapping[str, Column],
              max_broadcast_rows: int = DEFAULT_MAX_ROWS,
              max_broadcast_bytes: int = DEFAULT_MAX_BYTES, many_groups: bool = False) -> DataFrame:
    """Sums and counts over the star's wide view per ``by`` tuple, planned for
    a fact table far larger than any dimension.  ``sums`` names the aggregates
    over the wide-view ``columns``, in which a row counts ``WEIGHT`` times.

    Dimensions whose needed columns are measured small are broadcast into
    the fact scan.  A dimension that provides a ``by`` column but is too
    big to broadcast is joined only after aggregation: the fact rows are
    first reduced to partial measures per (its key, the other ``by``
    columns), combined map-side, so a hot key (one customer with a third of
    all purchases) leaves each map task as one row; only those partial rows
    are shuffled to the join and summed up afterwards.  The measures are
    sums and counts, so the result is exact, a repeated dimension key
    multiplying its partials just as it multiplies rows.

    With ``many_groups``, about as many as there are rows, combining map-side would
    only fill the memory of the tasks that read the facts.  Rows are then dealt out
    by group first, to more tasks the more facts there are.
    """
    cols = _names(by)
    deferred = []
    for d in schema.dimensions:
        needed = [c for c in d.columns if c in cols]
        if needed:
            side = tables[d.name].select(d.key, *needed)
            if not measure_side(side, max_broadcast_rows, max_broadcast_bytes, scan=True).bounded:
                deferred.append(d)
    early = [c for c in cols if all(c not in d.columns for d in deferred)]
    exprs = [sums[c].alias(c) for c in sums]
    wide = star_join(tables, schema, early + list(columns), "weight",
                     max_broadcast_rows, max_broadcast_bytes,
                     deferred=[d.name for d in deferred])
    keys = [d.fact_key for d in deferred if d.fact_key not in early]
    if many_groups:
        wide = wide.repartition(1 + tables[schema.fact].count() // ROWS_PER_TASK, *early, *keys)
    if not deferred:
        return wide.groupBy(*cols).agg(*exprs)
    partial = wide.groupBy(*early, *keys).agg(*exprs)
    for d in deferred:
        needed = [c for c in d.columns if c in cols]
        side = tables[d.name].select(F.col(d.key).alias(d.fact_key), *needed)
        partial = partial.join(side, on=d.fact_key, how="left")
    return partial.groupBy(*cols).agg(*[F.sum(c).alias(c) for c in sums])


def kpis_of_partials(partials: DataFrame, by: Cols) -> DataFrame:
    """Rows, average spend, conversion and revenue per transaction from
    partial measures already at the ``by`` grain."""
    return partials.select(
        *_names(by), F.col("rows").cast("long").alias("rows"),
        ratio_of("spend_sum", "spend_count").alias("avg_spend"),
        ratio_of("rows", "visits_sum", 100.0).alias("conversion_pct"),
        ratio_of("revenue_sum", "rows").alias("revenue_per_txn"))


def star_kpis(tables: Mapping[str, DataFrame], schema: StarSchema, by: Cols,
              max_broadcast_rows: int = DEFAULT_MAX_ROWS,
              max_broadcast_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Rows, average spend, conversion and revenue per transaction of the
    star's wide view per ``by`` tuple (one row when ``by`` is empty), via
    :func:`star_partials`."""
    partials = star_partials(tables, schema, by, max_broadcast_rows=max_broadcast_rows,
                             max_broadcast_bytes=max_broadcast_bytes)
    return kpis_of_partials(partials, by)


def cube_of_partials(partials: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The cube of :func:`kpi_cube` from partial measures at the ``dims`` grain."""
    dims = list(dims)
    rolled: Column = F.lit(0)
    for i, c in enumerate(dims):
        rolled = rolled + F.grouping(c).cast("int") * F.lit(2 ** i)
    return (partials.cube(*dims)
                    .agg(rolled.cast("int").alias("rolled_up"), *rolled_measures())
                    .select(*dims, "rolled_up", "rows", "avg_spend", "conversion_pct"))


def entity_count(df: DataFrame, key: str = "customer_key",
                 name: str = "customers") -> DataFrame:
    """Number of distinct non-NULL ``key`` values; 0 for empty input."""
    return df.agg(F.count_distinct(F.col(key)).alias(name))


def distinct_tuples(df: DataFrame, key: str = "customer_key",
                    by: Cols = ("education",)) -> DataFrame:
    """Each distinct (key, *by) tuple once; NULLs compare equal."""
    return df.select(key, *_names(by)).distinct()


def entity_share(df: DataFrame, key: str = "customer_key",
                 by: Cols = ("education",), name: str = "share_pct") -> DataFrame:
    """Share of distinct entities per ``by`` value, as a percentage of all
    distinct non-NULL entities.

    The numerator counts distinct (key, *by) tuples, where a NULL key is one
    value like any other; the denominator counts distinct non-NULL keys.  So
    an entity seen under several values counts in each, shares may add up to
    more than 100, and a NULL key adds to a numerator but never to the total.
    Ordered by ``by`` ascending, NULLs last.

    Tuples and keys are made distinct in one pass over ``df``, combined map-side.
    """
    cols = _names(by)
    distinct = df.groupingSets([[F.col(c) for c in (key, *cols)], [F.col(key)]], key, *cols).agg(
        F.grouping_id(key, *cols).alias("_keys_only"))
    counts = distinct.groupBy(*cols, "_keys_only").agg(F.count(F.lit(1)).alias("_tuples"), F.count(key).alias("_keys"))
    # One row per group is left, and one that counts all keys.
    total = F.max(F.when(F.col("_keys_only") > 0, F.col("_keys"))).over(Window.partitionBy())
    return ordered(counts.select(*cols, "_keys_only", percent_of("_tuples", total).alias(name))
                   .where("_keys_only = 0").select(*cols, name), cols)


def approx_entity_count(df: DataFrame, key: str = "customer_key",
                        name: str = "customers", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`entity_count` (relative standard
    deviation ``rsd``); exact 0 for no keys.  Sketches merge map-side, so no
    key-level shuffle is needed."""
    return df.agg(F.approx_count_distinct(F.col(key), rsd).cast("long").alias(name))


def approx_entity_share(df: DataFrame, key: str = "customer_key",
                        by: Cols = ("education",), name: str = "share_pct",
                        rsd: float = 0.01) -> DataFrame:
    """Estimate of :func:`entity_share`: per group, the sketched count of
    distinct keys plus one when a NULL key occurs, over the sketched total.
    The groups and their order are exact; only the shares are estimates."""
    cols = _names(by)
    has_null_key = F.max(F.when(F.col(key).isNull(), 1).otherwise(0))
    counts = df.groupBy(*cols).agg(
        (F.approx_count_distinct(F.col(key), rsd) + has_null_key).alias("_tuples"))
    total = df.agg(F.approx_count_distinct(F.col(key), rsd))
    return ordered(
        counts.select(*cols, percent_of("_tuples", total.scalar()).alias(name)), cols)
