"""Physical plans: pruned scans, pushed filters, broadcast only when
measured small, no Python in the row path."""

import contextlib
import re

import pytest

from starkit.operators.broadcast import broadcast_if_small, measure_side
from starkit.operators.star import star_join
from starkit.plans import kpi_queries as kq
from starkit.plans import report_jobs as rj
from starkit.plans.retail import load_tables, RETAIL_STAR, wide_view

from tests.conftest import as_bag, data_folder, plan_text

FOLDER = data_folder("sf0.01")


@contextlib.contextmanager
def spark_conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def fact_read_schema(df) -> set[str]:
    """Columns read from the fact table, over all its scans in the plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    columns: set[str] = set()
    for scan in re.findall(r"FileScan parquet[^\n]*", text):
        if "fact_purchases" in scan:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
            columns |= set(re.findall(r"(\w+):", schema))
    assert columns, "no fact scan in plan"
    return columns


@pytest.mark.parametrize("job,columns", [
    (kq.avg_spend_by_discount, {"discount_key", "customer_key", "product_key", "spend_per_txn"}),
    (kq.conversion_by_month, {"date_key", "customer_key", "product_key", "visits"}),
    (kq.customer_share_by_education, {"customer_key", "socio_key"}),
    (kq.customer_count, {"customer_key"}),
])
def test_fact_scan_reads_only_needed_columns(spark, job, columns):
    assert fact_read_schema(job(spark, FOLDER)) == columns


@pytest.mark.parametrize("job", [kq.avg_spend_by_discount, kq.kpi_cube, kq.customer_share_by_age,
                                 rj.kpi_report, kq.conversion_one_year])
def test_no_python_in_the_plan(spark, job):
    text = plan_text(job(spark, FOLDER))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_one_year_filter_reaches_the_calendar_scan(spark):
    text = plan_text(kq.conversion_one_year(spark, FOLDER))
    assert re.search(r"dim_date[^\n]*PushedFilters: \[[^\]]*EqualTo\(year,2023\)", text)


def test_small_dimensions_are_broadcast(spark):
    text = plan_text(kq.avg_spend_by_discount(spark, FOLDER))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_broadcast_only_within_limits(spark):
    dim = spark.read.parquet(f"{FOLDER}/dim_socio.parquet")
    size = measure_side(dim)
    assert size.rows == 29 and size.bounded
    assert not measure_side(dim, max_rows=10).bounded
    assert "broadcast" not in broadcast_if_small(dim, max_rows=10)._jdf.queryExecution() \
        .analyzed().toString().lower()
    assert "broadcast" in broadcast_if_small(dim)._jdf.queryExecution().analyzed() \
        .toString().lower()


def test_cube_aggregates_before_expanding(spark):
    text = plan_text(kq.kpi_cube(spark, FOLDER))
    assert text.index("Expand") < text.rindex("HashAggregate")


def test_large_dimensions_are_joined_after_aggregation(spark):
    from starkit.operators.kpis import star_kpis
    from starkit.plans.retail import RETAIL_STAR, load_tables

    from tests.conftest import as_bag

    tables = load_tables(spark, data_folder("odd"))
    by = ["customer_status", "category", "discount_used"]
    expected = as_bag(star_kpis(tables, RETAIL_STAR, by).collect())
    # limits below the customer and product dimensions' sizes force the large-table plan,
    # and Spark's own size-based broadcast is switched off as it would be for huge tables
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        large = star_kpis(tables, RETAIL_STAR, by, max_broadcast_rows=100)
        text = plan_text(large)
        got = as_bag(large.collect())
    joins = [i for i in (text.find("SortMergeJoin"), text.find("ShuffledHashJoin")) if i >= 0]
    assert joins, "expected a shuffled join"
    assert "HashAggregate" in text[min(joins):]
    assert got == expected


def test_weights_stand_for_repeated_keys_of_large_dimensions(spark):
    from starkit.operators import kpis
    from starkit.operators.star import WEIGHT, star_join
    from starkit.plans.retail import RETAIL_STAR, load_tables

    from tests.conftest import as_bag

    tables = load_tables(spark, data_folder("odd"))
    cols = ["year", "spend_per_txn", "visits", "revenue"]
    fanned = star_join(tables, RETAIL_STAR, cols)
    weighted = star_join(tables, RETAIL_STAR, cols, "weight", max_broadcast_rows=100)
    assert "_copies_" in " ".join(weighted._jdf.queryExecution().analyzed().toString().split())
    assert as_bag(kpis.kpi_breakdown(weighted, ["year"], weight=WEIGHT).collect()) == \
        as_bag(kpis.kpi_breakdown(fanned, ["year"]).collect())


def test_stored_sides_are_sized_without_a_job(spark, tmp_path):
    fact = spark.read.parquet(f"{FOLDER}/fact_purchases.parquet")
    refused = measure_side(fact, max_bytes=1024, scan=True)
    assert not refused.bounded and refused.bytes > 4 * 1024
    assert measure_side(fact.select("fact_id"), max_bytes=1 << 30, scan=True).bounded
    spark.sparkContext.setJobGroup("sizing", "building a KPI over small dimensions")
    try:
        opened = load_tables(spark, FOLDER)
        for name in opened:  # opening a Parquet table reads a footer, in a job of its own
            opened[name]
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("sizing"))
        kq.avg_spend_by_discount(spark, opened)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("sizing")) == before
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_rewritten_dimension_in_a_folder_with_a_space_is_sized_afresh(spark, tmp_path):
    folder = f"{tmp_path}/my data"
    for name, table in load_tables(spark, FOLDER).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    assert kq.avg_spend_overall(spark, folder).count() == 1
    small = measure_side(spark.read.parquet(f"{folder}/dim_socio.parquet"), scan=True)
    spark.range(200_000).write.mode("overwrite").parquet(f"{folder}/dim_socio.parquet")
    assert measure_side(spark.read.parquet(f"{folder}/dim_socio.parquet"), scan=True).bytes > 10 * small.bytes


def test_customer_share_reads_the_facts_once(spark):
    plan = plan_text(kq.customer_share_by_education(spark, FOLDER))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "fact_purchases" in line]) == 1


def test_rows_are_shuffled_before_small_dimensions_widen_them(spark):
    tables, columns = load_tables(spark, FOLDER), ["fact_id", "country", "customer_status"]
    limit = measure_side(tables["dim_location"].select("location_key", "country"), scan=True).bytes
    wide = star_join(tables, RETAIL_STAR, columns, max_broadcast_bytes=limit)
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        text = plan_text(wide)
    assert text.index("BroadcastHashJoin") < text.index("SortMergeJoin")
    assert as_bag(wide.collect()) == as_bag(wide_view(spark, FOLDER, columns).collect())
