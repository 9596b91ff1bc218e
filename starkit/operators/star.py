"""Star schema description and the star join that builds the wide view.

A :class:`StarSchema` names the fact table, its dimensions and the wide
view's column order.  :func:`star_join` left-joins the fact to every
dimension, so unmatched and NULL keys keep their fact row with NULL
attributes, and a dimension key stored k times yields k rows (nothing is
de-duplicated silently).

A dimension may be declared ``unique_key``: its key is known to appear at
most once, so a join to it can neither multiply nor drop fact rows and is
left out of the plan when none of its columns is requested.  Dimensions
without that declaration are always joined, because their repeated keys
change every count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.operators.broadcast import (DEFAULT_MAX_BYTES, DEFAULT_MAX_ROWS,
                                         broadcast_if_small, measure_side)


@dataclass(frozen=True)
class Dimension:
    name: str                      # table name
    key: str                       # key column in the dimension
    fact_key: str                  # foreign key column in the fact table
    columns: tuple[str, ...]       # attributes carried into the wide view
    unique_key: bool = False       # key stored at most once (declared)


@dataclass(frozen=True)
class StarSchema:
    fact: str
    fact_columns: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    wide_columns: tuple[str, ...]

    @property
    def table_names(self) -> tuple[str, ...]:
        return (self.fact,) + tuple(d.name for d in self.dimensions)

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    def dimension_of(self, column: str) -> Dimension | None:
        for d in self.dimensions:
            if column in d.columns:
                return d
        return None

    def required_columns(self) -> dict[str, tuple[str, ...]]:
        """Columns the wide view reads, per table."""
        out = {self.fact: self.fact_columns}
        for d in self.dimensions:
            out[d.name] = (d.key,) + d.columns
        return out


def attach(fact: DataFrame, dim: DataFrame, dimension: Dimension,
           columns: Sequence[str] | None = None,
           max_broadcast_rows: int = DEFAULT_MAX_ROWS,
           max_broadcast_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Left-join one dimension's attributes onto every fact row.

    Output: the fact's columns unchanged, then the requested attributes.
    Matching is plain equality, so a NULL key matches nothing.  The
    dimension side is broadcast only when measured small; otherwise both
    sides are shuffled on the key and AQE splits skewed partitions.
    """
    cols = list(dimension.columns if columns is None else columns)
    side = dim.select(F.col(dimension.key).alias(dimension.fact_key), *cols)
    side = broadcast_if_small(side, max_broadcast_rows, max_broadcast_bytes, scan=True)
    return fact.join(side, on=dimension.fact_key, how="left").select(
        *[fact[c] for c in fact.columns], *[side[c] for c in cols])


MULTIPLICITY_MODES = ("fan_out", "weight", "ignore")
WEIGHT = "_weight"


def star_join(tables: Mapping[str, DataFrame], schema: StarSchema,
              columns: Iterable[str] | None = None,
              multiplicity: str = "fan_out",
              max_broadcast_rows: int = DEFAULT_MAX_ROWS,
              max_broadcast_bytes: int = DEFAULT_MAX_BYTES,
              deferred: Iterable[str] = ()) -> DataFrame:
    """The wide view: the fact left-joined to its dimensions, projected to
    ``columns`` (default: all wide columns, in order).

    Dimensions that provide a requested column are joined whole, so their
    repeated keys multiply rows as in the full view.  A dimension none of
    whose columns is requested is handled by ``multiplicity``:

    * ``fan_out`` - joined on its key alone, reproducing the view's rows;
    * ``weight`` - the output gets an integer ``_weight`` column, the
      number of view rows each output row stands for.  While the key column
      is measured small it is broadcast and joined, repeating rows as the
      view does (weight 1).  Beyond that only the keys stored more than
      once are joined, as (key, copies), and multiply the weight; that side
      holds just the repeated keys, so it stays small enough to broadcast
      long after the dimension itself has outgrown that, and otherwise it
      is shuffled like any large join side;
    * ``ignore`` - left out, for consumers that count distinct values and
      are unaffected by repeated rows.

    Unique-key dimensions without requested columns are always left out.
    Dimensions named in ``deferred`` are not joined at all; their foreign
    key is kept in the output instead, for a caller that joins them after
    aggregating (see :func:`starkit.operators.kpis.star_partials`).
    """
    if multiplicity not in MULTIPLICITY_MODES:
        raise ValueError(f"multiplicity must be one of {MULTIPLICITY_MODES}")
    wanted = list(schema.wide_columns if columns is None else columns)
    unknown = [c for c in wanted if c not in schema.wide_columns]
    if unknown:
        raise ValueError(f"not wide-view columns: {unknown}")
    deferred = set(deferred)
    out = tables[schema.fact]
    weight = None
    kept_keys = []
    shuffled, broadcast = [], []
    for i, dimension in enumerate(schema.dimensions):
        if dimension.name in deferred:
            kept_keys.append(dimension.fact_key)
            continue
        needed = [c for c in dimension.columns if c in wanted]
        if not needed and (dimension.unique_key or multiplicity == "ignore"):
            continue
        dim = tables[dimension.name]
        if not needed and multiplicity == "weight":
            keys = dim.select(F.col(dimension.key).alias(dimension.fact_key))
            if measure_side(keys, max_broadcast_rows, max_broadcast_bytes, scan=True).bounded:
                # The key column alone is small: joining it reproduces the
                # repeated rows directly, with no aggregation stage.
                broadcast.append((F.broadcast(keys), dimension.fact_key))
                continue
            copies = f"_copies_{i}"
            side = (dim.where(F.col(dimension.key).isNotNull())
                       .groupBy(F.col(dimension.key).alias(dimension.fact_key))
                       .agg(F.count(F.lit(1)).alias(copies))
                       .where(F.col(copies) > 1))
            bounded = measure_side(side, max_broadcast_rows, max_broadcast_bytes).bounded
            (broadcast if bounded else shuffled).append((F.broadcast(side) if bounded else side, dimension.fact_key))
            factor = F.coalesce(F.col(copies), F.lit(1)).cast("long")
            weight = factor if weight is None else weight * factor
            continue
        side = dim.select(F.col(dimension.key).alias(dimension.fact_key), *needed)
        bounded = measure_side(side, max_broadcast_rows, max_broadcast_bytes, scan=True).bounded
        (broadcast if bounded else shuffled).append((F.broadcast(side) if bounded else side, dimension.fact_key))
    # Rows are shuffled while they are narrow: before the attributes of small dimensions join them.
    for side, fact_key in shuffled + broadcast:
        out = out.join(side, on=fact_key, how="left")
    keys = [k for k in kept_keys if k not in wanted]
    if multiplicity == "weight":
        return out.select(*wanted, *keys,
                          (weight if weight is not None else F.lit(1).cast("long")).alias(WEIGHT))
    return out.select(*wanted, *keys)
