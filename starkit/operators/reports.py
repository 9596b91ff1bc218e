"""Shaping KPI results into the tables behind report charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.functions.measures import label_or, percent_of, two_decimal_text
from starkit.operators.kpis import partial_measures, rolled_measures

MONTHS = list(range(1, 13))


def category_series(df: DataFrame, label: str, value: str, missing_label: str | None = "Unknown",
                    drop_missing: bool = False) -> DataFrame:
    """(label, value) chart points from a grouped KPI.

    With ``drop_missing`` the rows whose label or value is NULL are left out
    (the other values are not rescaled).  Otherwise a NULL label is shown as
    ``missing_label``; a stored label equal to it stays a separate row.
    """
    if drop_missing:
        df = df.where(F.col(label).isNotNull() & F.col(value).isNotNull())
    text = (F.col(label).cast("string") if missing_label is None
            else label_or(label, missing_label))
    return df.select(text.alias("label"), F.col(value).alias("value"))


def fill_label(df: DataFrame, column: str, label: str) -> DataFrame:
    """Show NULLs of ``column`` under ``label``, other columns unchanged."""
    return df.select(*[F.coalesce(F.col(c), F.lit(label)).alias(c) if c == column else F.col(c)
                       for c in df.columns])


def yearly_series(monthly: DataFrame, value: str, year: str = "year",
                  month: str = "month") -> DataFrame:
    """One row per non-NULL year with columns m01..m12 holding that month's
    value; a month without a row or with a NULL value is NULL, never 0.

    The pivot values are listed up front, so Spark needs no extra job to
    discover them and the output schema is fixed.
    """
    pivoted = (monthly.where(F.col(year).isNotNull())
                      .groupBy(year).pivot(month, MONTHS).agg(F.first(F.col(value))))
    return pivoted.select(year, *[F.col(str(m)).alias(f"m{m:02d}") for m in MONTHS])


def headline_text(named_values: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(kpi, value, text) from one-row KPI frames: ``(name, frame, column)``.
    Values taken from the same frame are read from one row of it, so a
    frame holding several KPIs is computed once."""
    by_frame: dict[int, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for name, df, col in named_values:
        by_frame.setdefault(id(df), (df, []))[1].append((name, col))
    parts = []
    for df, pairs in by_frame.values():
        entries = F.array(*[F.struct(F.lit(name).alias("kpi"),
                                     F.col(col).cast("double").alias("value"))
                            for name, col in pairs])
        parts.append(df.select(F.explode(entries).alias("r")).select("r.kpi", "r.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kpi", "value", two_decimal_text("value").alias("text"))


REPORT_GRAIN = ("discount_used", "customer_status", "year", "month")


def kpi_report(wide: DataFrame, key: str = "customer_key", share_by: str = "education",
               spend: str = "spend_per_txn", visits: str = "visits",
               weight: str | None = None, distinct_rows: DataFrame | None = None,
               partials: DataFrame | None = None, customers: DataFrame | None = None,
               tuple_counts: DataFrame | None = None) -> DataFrame:
    """The eight KPI results as one long table (kpi, label, year, month, value).

    Spend and conversion are aggregated once to partial measures per
    (discount use, status, year, month), combined map-side; the six spend
    and conversion results are roll-ups of those few rows over grouping
    sets.  The customer count and share come from the distinct (customer,
    ``share_by``) tuples of ``distinct_rows`` (default: ``wide``).  Partial
    measures already at the report grain may be passed as ``partials``, and
    finished counts as ``customers`` (one number) and ``tuple_counts``
    (``share_by``, number of distinct tuples).
    """
    grain = list(REPORT_GRAIN)
    if partials is None:
        partials = partial_measures(wide, grain, spend, visits, weight=weight)
    fine = partials
    sets = [["discount_used"], ["customer_status"], ["year", "month"]]
    grouped = fine.groupingSets([[F.col(c) for c in g] for g in sets], *grain).agg(
        F.grouping_id(*grain).alias("_gid"), *rolled_measures())
    # A global aggregate gives the overall row even for empty input.
    total = fine.agg(*rolled_measures())

    def gid(members: list[str]) -> int:
        return sum(1 << (len(grain) - 1 - i) for i, c in enumerate(grain) if c not in members)

    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")

    def results(*pairs: tuple[str, str]) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(v).cast("double").alias("value"))
                         for k, v in pairs])

    # Each grouping set yields the KPIs read from it; one pass over the
    # grouped rows (a filter per KPI would be pushed below the aggregation
    # and make Spark aggregate once per KPI).
    discount, status, month = (gid(m) for m in sets)
    g = F.col("_gid")
    per_set = (F.when(g == discount, results(("avg_spend_by_discount", "avg_spend"),
                                             ("conversion_by_discount", "conversion_pct")))
                .when(g == status, results(("avg_spend_by_customer_status", "avg_spend")))
                .when(g == month, results(("conversion_by_month", "conversion_pct"))))
    label = (F.when(g == discount, F.col("discount_used"))
              .when(g == status, F.col("customer_status")).cast("string"))
    dated = g == month
    measures = grouped.select(
        F.explode(per_set).alias("r"), label.alias("label"),
        F.when(dated, F.col("year")).cast("int").alias("year"),
        F.when(dated, F.col("month")).cast("int").alias("month"),
    ).select(F.col("r.kpi").alias("kpi"), "label", "year", "month",
             F.col("r.value").alias("value"))
    overall = total.select(
        F.explode(results(("avg_spend_overall", "avg_spend"),
                          ("conversion_overall", "conversion_pct"))).alias("r")
    ).select(F.col("r.kpi").alias("kpi"), none_s.alias("label"), none_i.alias("year"),
             none_i.alias("month"), F.col("r.value").alias("value"))

    source = wide if distinct_rows is None else distinct_rows
    if customers is None or tuple_counts is None:
        tuples = source.select(key, share_by).distinct()
        customers = tuples.agg(F.count_distinct(F.col(key)).alias("n"))
        tuple_counts = tuples.groupBy(share_by).agg(F.count(F.lit(1)).alias("_tuples"))
    shares = (tuple_counts.toDF(share_by, "_tuples")
                    .select(F.lit(f"customer_share_by_{share_by}").alias("kpi"),
                            F.col(share_by).cast("string").alias("label"),
                            none_i.alias("year"), none_i.alias("month"),
                            percent_of("_tuples", customers.scalar()).alias("value")))
    # Both uses of the customer count are the same scalar subquery, which
    # Spark evaluates once.
    one_row = source.sparkSession.range(1)
    count_row = one_row.select(F.lit("customer_count").alias("kpi"), none_s.alias("label"),
                               none_i.alias("year"), none_i.alias("month"),
                               customers.scalar().cast("double").alias("value"))
    return overall.unionByName(measures).unionByName(count_row).unionByName(shares)

