"""Snapshot comparison, tables with unique keys, and streaming and stored
versions of the KPI report."""

import pytest

from starkit.operators import cleaning
from starkit.operators.broadcast import SideSize
from starkit.operators.cleaning import agreed_values, rows_of_repeated_keys, split_copies
from starkit.operators.snapshots import snapshot_changes
from starkit.plans import kpi_queries as kq
from starkit.plans.report_jobs import kpi_report, warehouse_kpi_report
from starkit.plans.retail import FACT_TABLE, SOURCE_TABLES, load_tables
from starkit.streaming import StreamFolders, stream_kpi_cube
from starkit.warehouse import warehouse_for

from tests.conftest import as_bag, data_folder, plan_text

SCHEMA = "id long, name string, size long"


def test_snapshot_changes(spark):
    earlier = spark.createDataFrame([(1, "a", 1), (2, "b", None), (2, "b", None), (3, None, 3), (4, "d", 4),
                                     (None, "n", 1)], SCHEMA)
    later = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", None), (5, "e", 5), (None, "n", 1)], SCHEMA)
    forth = {r[0]: (r[1], r[2]) for r in snapshot_changes(earlier, later, "id").collect()}
    assert forth == {2: ("changed", ["size"]), 3: ("changed", ["name", "size"]),
                     4: ("removed", None), 5: ("added", None)}
    back = {r[0]: r[1] for r in snapshot_changes(later, earlier, "id").collect()}
    assert back == {2: "changed", 3: "changed", 4: "added", 5: "removed"}
    assert snapshot_changes(earlier, earlier, "id").isEmpty()


def test_repeated_keys_keep_what_their_rows_agree_on(spark):
    rows = [(1, "a", 1), (1, "a", 2), (2, None, None), (2, None, 5), (3, "c", 3), (None, "x", 1), (None, "y", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert as_bag(agreed_values(df, "id").collect()) == as_bag(
        [(1, "a", None), (2, None, None), (3, "c", 3), (None, None, 1)])
    assert as_bag(rows_of_repeated_keys(df, "id").collect()) == as_bag([r for r in rows if r[0] != 3])


def test_surplus_copies_are_set_aside(spark):
    df = spark.createDataFrame([(1, "a", 1)] * 3 + [(2, None, 2)], SCHEMA)
    kept, surplus = split_copies(df, "id")
    assert as_bag(kept.collect()) == as_bag([(1, "a", 1), (2, None, 2)])
    assert as_bag(surplus.collect()) == as_bag([(1, "a", 1)] * 2)


def test_report_from_a_warehouse_loaded_earlier(spark, scratch_dir):
    folder = data_folder("sf0.001")
    warehouse_for(spark, folder, "loaded", scratch_dir).refresh(load_tables(spark, folder))
    later = warehouse_for(spark.newSession(), folder, "loaded", scratch_dir)
    assert as_bag(warehouse_kpi_report(later).collect()) == as_bag(kpi_report(spark, folder).collect())


def test_streaming_cube(spark, scratch_dir):
    tables = load_tables(spark, data_folder("odd"))
    dims = {t: tables[t] for t in SOURCE_TABLES if t != FACT_TABLE}
    for wave in range(2):
        tables[FACT_TABLE].where(f"pmod(hash(fact_id), 2) = {wave}").write.mode("append").parquet(f"{scratch_dir}/in")
        cube = stream_kpi_cube(spark, f"{scratch_dir}/in", dims, StreamFolders(f"{scratch_dir}/job"))
    assert as_bag(cube.collect()) == as_bag(kq.kpi_cube(spark, tables).collect())


@pytest.mark.parametrize("few", [True, False])
def test_only_copies_are_shuffled_while_they_are_few(spark, monkeypatch, few):
    monkeypatch.setattr(cleaning, "measure_side", lambda df: SideSize(0, 0, few))
    rows = [(1, "a")] * 3 + [(2, None), (3, "c"), (None, "n"), (None, "n")]
    kept, surplus = split_copies(spark.createDataFrame(rows, "id long, name string"), "id")
    assert ("LeftAnti" in plan_text(kept)) == few
    assert as_bag(kept.collect()) == as_bag([(1, "a"), (2, None), (3, "c"), (None, "n")])
    assert as_bag(surplus.collect()) == as_bag([(1, "a")] * 2 + [(None, "n")])


def test_snapshots_are_combined_after_the_shuffle_only(spark):
    rows = [(1, "a", 1), (2, "b", None), (2, "b", None)]
    earlier = spark.createDataFrame(rows, "id long, name string, size long")
    text = plan_text(snapshot_changes(earlier, earlier, "id"))
    assert text.rindex("Aggregate") < text.index("Exchange")
