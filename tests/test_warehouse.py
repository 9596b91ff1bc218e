"""Warehouse tables: full refresh, replace, rescan, view, inventory,
restart after a stopped refresh, incremental append and merge by key."""

import pytest
from pyspark.sql import functions as F

from starkit.plans.report_jobs import kpi_report
from starkit.plans.retail import FACT_TABLE, SOURCE_TABLES, WIDE_VIEW_NAME, load_tables
from starkit.plans.warehouse_jobs import define_wide_view
from starkit.warehouse import Warehouse

from tests.conftest import as_bag, data_folder


@pytest.fixture()
def warehouse(spark, scratch_dir):
    name = "wh_" + scratch_dir.rsplit("-", 1)[-1].lower().replace("-", "_")
    return Warehouse(spark, f"{scratch_dir}/warehouse", name)


def test_refresh_copies_tables_whole_and_rerun_replaces(spark, warehouse):
    sources = load_tables(spark, data_folder("odd"))
    first = {r.table_name: r.row_count for r in warehouse.refresh(sources).collect()}
    second = {r.table_name: r.row_count for r in warehouse.refresh(sources).collect()}
    assert first == second
    assert set(first) == set(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        stored = warehouse.table(name)
        assert stored.schema == sources[name].schema
        assert first[name] == sources[name].count()
        assert as_bag(stored.collect()) == as_bag(sources[name].collect())


def test_table_is_found_by_name_in_a_new_session(spark, warehouse):
    source = load_tables(spark, data_folder("sf0.001"))["dim_customer"]
    warehouse.replace_table("dim_customer", source)
    later = spark.newSession()
    again = Warehouse(later, warehouse.location, warehouse.database).table("dim_customer")
    assert as_bag(again.collect()) == as_bag(source.collect())


def test_wide_view_and_inventory(spark, warehouse):
    sources = load_tables(spark, data_folder("sf0.001"))
    warehouse.refresh(sources)
    view = define_wide_view(spark, warehouse)
    define_wide_view(spark, warehouse)
    sources["dim_demo"].createOrReplaceTempView("loading_scratch")
    inventory = {r.name: r for r in warehouse.inventory().collect()}
    assert set(inventory) == set(SOURCE_TABLES) | {WIDE_VIEW_NAME}
    assert inventory[WIDE_VIEW_NAME].kind == "view"
    assert inventory[WIDE_VIEW_NAME].row_count == view.count()
    assert inventory[FACT_TABLE].kind == "table"
    assert inventory[FACT_TABLE].column_names == sources[FACT_TABLE].columns
    assert inventory[FACT_TABLE].row_count == sources[FACT_TABLE].count()


def test_view_is_refused_when_a_column_is_missing(spark, warehouse):
    sources = dict(load_tables(spark, data_folder("sf0.001")))
    sources["dim_demo"] = sources["dim_demo"].drop("age_group")
    warehouse.refresh(sources)
    with pytest.raises(ValueError, match="dim_demo.age_group"):
        define_wide_view(spark, warehouse)


def test_restart_after_a_stopped_refresh(spark, warehouse):
    sources = load_tables(spark, data_folder("odd"))
    warehouse.refresh(sources)
    names = list(SOURCE_TABLES)
    warehouse.replace_table(names[0], sources[names[0]])
    # an interrupted write leaves half a copy, which the table never points at
    half = sources[names[1]].where(F.pmod(F.xxhash64(*sources[names[1]].columns), F.lit(2)) == 0)
    half.write.parquet(warehouse.new_copy(names[1]))
    assert warehouse.table(names[1]).count() == sources[names[1]].count()
    warehouse.refresh(sources)
    for name in names:
        assert as_bag(warehouse.table(name).collect()) == as_bag(sources[name].collect())


def test_incremental_append_adds_each_missing_row_once(spark, warehouse):
    source = load_tables(spark, data_folder("odd"))[FACT_TABLE]
    cut = source.agg(F.median("fact_id")).first()[0]
    warehouse.replace_table(FACT_TABLE, source.where(F.col("fact_id") <= cut))
    added = warehouse.append_new_rows(FACT_TABLE, source, "fact_id")
    assert added == source.where(F.col("fact_id") > cut).count()
    assert warehouse.append_new_rows(FACT_TABLE, source, "fact_id") == 0
    assert as_bag(warehouse.table(FACT_TABLE).collect()) == as_bag(source.collect())


def test_incremental_append_after_a_stop_fills_the_gaps(spark, warehouse):
    source = load_tables(spark, data_folder("odd"))[FACT_TABLE]
    # a stopped load left whole keys scattered over the id range
    loaded = source.where(F.pmod(F.col("fact_id"), F.lit(3)) == 0)
    warehouse.replace_table(FACT_TABLE, loaded)
    warehouse.append_new_rows(FACT_TABLE, source, "fact_id")
    assert as_bag(warehouse.table(FACT_TABLE).collect()) == as_bag(source.collect())


def test_merge_by_key_replaces_rows_of_changed_keys(spark, warehouse):
    customers = load_tables(spark, data_folder("odd"))["dim_customer"]
    counts = customers.groupBy("customer_key").count()
    repeated = customers.join(counts.where("count > 1").select("customer_key"), "customer_key")
    single = customers.join(counts.where("count = 1").select("customer_key"), "customer_key")
    one_each = repeated.dropDuplicates(["customer_key"])
    warehouse.replace_table("dim_customer", single.unionByName(one_each))
    warehouse.merge_by_key("dim_customer", repeated, "customer_key")
    merged = warehouse.merge_by_key("dim_customer", repeated, "customer_key")
    assert as_bag(merged.collect()) == as_bag(customers.collect())


def test_replace_with_sql_through_a_temporary_name(spark, warehouse):
    source = load_tables(spark, data_folder("sf0.001"))["dim_discount"]
    rows = warehouse.replace_table_with_sql(
        "discounts", source, "SELECT * FROM {source} WHERE discount_used IS NOT NULL")
    assert rows == source.count()
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary and
            t.name.startswith("tmp_")] == []
    assert as_bag(warehouse.table("discounts").collect()) == as_bag(source.collect())


def test_incremental_append_with_a_load_mark(spark, warehouse):
    source = load_tables(spark, data_folder("odd"))[FACT_TABLE]
    ids = source.agg(F.percentile_approx("fact_id", [0.3, 0.6]).alias("q")).first().q
    warehouse.replace_table(FACT_TABLE, source.where(F.col("fact_id") <= ids[0]))
    assert warehouse.loaded_through(FACT_TABLE) is None
    # the source grows in id order between runs
    warehouse.append_new_rows(FACT_TABLE, source.where(F.col("fact_id") <= ids[1]), "fact_id",
                              keys_increase=True)
    first_mark = warehouse.loaded_through(FACT_TABLE)
    assert first_mark == source.where(F.col("fact_id") <= ids[1]).agg(F.max("fact_id")).first()[0]
    warehouse.append_new_rows(FACT_TABLE, source, "fact_id", keys_increase=True)
    assert warehouse.append_new_rows(FACT_TABLE, source, "fact_id", keys_increase=True) == 0
    assert as_bag(warehouse.table(FACT_TABLE).collect()) == as_bag(source.collect())
    plan = warehouse.table(FACT_TABLE).where(F.col("fact_id") > first_mark)
    assert plan.count() == source.where(F.col("fact_id") > first_mark).count()


def test_a_replaced_table_ignores_its_old_load_mark(spark, warehouse):
    source = load_tables(spark, data_folder("odd"))[FACT_TABLE]
    cut = source.agg(F.median("fact_id")).first()[0]
    warehouse.replace_table(FACT_TABLE, source.where(F.col("fact_id") <= cut))
    warehouse.append_new_rows(FACT_TABLE, source, "fact_id", keys_increase=True)
    assert warehouse.loaded_through(FACT_TABLE) is not None
    # a later full replace with fewer rows must not be trusted to be complete
    warehouse.replace_table(FACT_TABLE, source.where(F.col("fact_id") <= cut))
    assert warehouse.loaded_through(FACT_TABLE) is None
    warehouse.append_new_rows(FACT_TABLE, source, "fact_id", keys_increase=True)
    assert as_bag(warehouse.table(FACT_TABLE).collect()) == as_bag(source.collect())


def test_frames_outlive_later_refreshes(spark, warehouse):
    sources = load_tables(spark, data_folder("sf0.001"))
    warehouse.refresh(sources)
    view, table, inventory = define_wide_view(spark, warehouse), warehouse.table("dim_demo"), warehouse.inventory()
    warehouse.refresh({**sources, "dim_demo": sources["dim_demo"].limit(0)})
    assert view.where("sex is not null").count() > 0
    assert as_bag(table.collect()) == as_bag(sources["dim_demo"].collect())
    assert inventory.count() == len(SOURCE_TABLES) + 1
    assert warehouse.table("dim_demo").count() == 0


def test_a_failed_replace_leaves_the_old_rows(spark, warehouse):
    source = load_tables(spark, data_folder("sf0.001"))["dim_discount"]
    warehouse.replace_table("dim_discount", source)
    broken = source.withColumn("discount_key", F.raise_error(F.lit("stopped on purpose")).cast("long"))
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.replace_table("dim_discount", broken)
    assert as_bag(warehouse.table("dim_discount").collect()) == as_bag(source.collect())


def test_a_new_catalog_finds_the_newest_complete_copy(spark, warehouse):
    source = load_tables(spark, data_folder("sf0.001"))["dim_socio"]
    warehouse.replace_table("dim_socio", source.limit(3))
    warehouse.replace_table("dim_socio", source)
    source.limit(1).write.parquet(warehouse.new_copy("dim_socio"))
    # another database over the same folder knows none of its tables yet
    later = Warehouse(spark, warehouse.location, f"{warehouse.database}_later")
    assert as_bag(later.table("dim_socio").collect()) == as_bag(source.collect())
    with pytest.raises(ValueError, match="no table 'dim_date'"):
        later.table("dim_date")


def test_null_keys_are_appended_and_merged_once(spark, warehouse):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    warehouse.replace_table("keyed", rows.limit(0))
    assert [warehouse.append_new_rows("keyed", rows, "k") for _ in range(2)] == [2, 0]
    for _ in range(2):
        merged = warehouse.merge_by_key("keyed", rows.where("k is null"), "k")
    assert as_bag(merged.collect()) == as_bag(rows.collect())


def test_kpis_are_computed_from_a_loaded_warehouse(spark, warehouse):
    folder = data_folder("sf0.001")
    warehouse.refresh(load_tables(spark, folder))
    stored = warehouse.tables(SOURCE_TABLES)
    assert as_bag(kpi_report(spark, stored).collect()) == as_bag(kpi_report(spark, folder).collect())
