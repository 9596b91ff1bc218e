"""Input checks on the hand-checked star."""

from starkit.operators import quality
from starkit.plans.retail import RETAIL_STAR

from tests.conftest import fixture_tables


def test_duplicate_keys_report_copies_and_fact_rows(spark):
    tables = fixture_tables(spark, duplicate_discount=True)
    rows = [tuple(r) for r in quality.duplicate_keys(tables, RETAIL_STAR).collect()]
    assert rows == [("dim_discount", 1, 2, 3)]


def test_orphan_keys(spark):
    rows = {r.key_column: (r.null_rows, r.orphan_rows, r.orphan_keys)
            for r in quality.orphan_keys(fixture_tables(spark), RETAIL_STAR).collect()}
    assert rows["date_key"] == (1, 0, 0)
    assert rows["customer_key"] == (1, 1, 1)
    assert rows["discount_key"] == (0, 1, 1)
    assert rows["socio_key"] == (1, 0, 0)
    assert rows["demo_key"] == (1, 0, 0)
    assert rows["location_key"] == (0, 0, 0)


def test_repeated_rows(spark):
    fact = fixture_tables(spark)["fact_purchases"]
    doubled = fact.unionByName(fact.where("fact_id IN (2, 7)"))
    row = quality.repeated_rows(doubled).first()
    assert tuple(row) == (9, 7, 2, 2)


def test_fanout(spark):
    plain = quality.fanout(fixture_tables(spark), RETAIL_STAR).first()
    assert tuple(plain) == (7, 7, 0)
    doubled = quality.fanout(fixture_tables(spark, duplicate_discount=True), RETAIL_STAR).first()
    assert tuple(doubled) == (7, 10, 3)


def test_schema_check_lists_every_needed_column(spark):
    tables = dict(fixture_tables(spark))
    tables["dim_demo"] = tables["dim_demo"].drop("sex")
    rows = {(r.table_name, r.column_name): r for r in
            quality.schema_check(spark, tables, RETAIL_STAR).collect()}
    assert len(rows) == 42
    assert rows[("dim_demo", "sex")].present is False and rows[("dim_demo", "sex")].data_type is None
    assert rows[("fact_purchases", "revenue")].data_type == "decimal(12,2)"


def test_orphan_keys_without_facts(spark):
    tables = fixture_tables(spark, empty_fact=True)
    found = quality.orphan_keys(tables, RETAIL_STAR).collect()
    assert [tuple(r) for r in found] == [(d.fact_key, 0, 0, 0) for d in RETAIL_STAR.dimensions]
