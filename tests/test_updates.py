"""Warehouse tables that follow their source: reports, damaged copies, histories."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starkit.operators.history import attach_version
from starkit.operators.snapshots import row_changes
from starkit.plans.report_jobs import report_from_tables
from starkit.plans.report_updates import PURCHASES, update_report
from starkit.plans.retail import FACT_TABLE, load_tables
from starkit.warehouse import Warehouse
from starkit.warehouse.history import load_changes
from starkit.warehouse.repair import repair_slices

from tests.conftest import as_bag, data_folder

FOLDER = data_folder("odd")


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return Warehouse(spark, f"{scratch_dir}/store", "w" + scratch_dir[-8:].lower().replace("-", "_"))


def snapshots(spark):
    """Three states of the purchases: rows come, go, repeat and change."""
    tables = load_tables(spark, FOLDER)
    purchases, part = tables[FACT_TABLE], F.pmod("fact_id", F.lit(7))
    corrected = purchases.withColumn("customer_key", F.when(part == 3, F.lit(None)).otherwise(F.col("customer_key")))
    states = [purchases.where(part != 1), corrected.where(part != 2).unionByName(corrected.where(part == 4)),
              purchases.limit(0)]
    return [{**tables, FACT_TABLE: s} for s in states]


# ------------------------------------------------------------------ report
def test_an_updated_report_equals_a_full_run(spark, warehouse):
    first, second, empty = snapshots(spark)
    for tables in (first, second, second, first, empty, second):
        assert as_bag(update_report(warehouse, tables).collect()) == as_bag(report_from_tables(tables).collect())


def test_a_stopped_update_is_noticed(spark, warehouse):
    first, second, _ = snapshots(spark)
    update_report(warehouse, first)
    # Stopped before the purchases were stored: the sums describe another snapshot.
    warehouse.replace_table(PURCHASES, warehouse.table(PURCHASES).withColumn("snapshot", F.lit("other")))
    assert as_bag(update_report(warehouse, second).collect()) == as_bag(report_from_tables(second).collect())


def test_row_changes_count_copies(spark):
    earlier = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, v string")
    later = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (4, None)], "id long, v string")
    assert as_bag(row_changes(earlier, later).collect()) == as_bag([(1, "a", -1), (3, "c", -1), (3, "d", 1), (4, None, 1)])


# ------------------------------------------------------------------ repair
def test_only_differing_slices_are_reported_and_repaired(spark, warehouse):
    rows = [(k, k % 5, None if k % 3 else 2.5) for k in range(-50, 500)] + [(None, 1, None), (7, 2, None)]
    source = spark.createDataFrame(rows, "id long, n long, x double")
    damaged = [r for r in rows if r[0] != 123] + [(301, 1, None), (None, 1, None), (9000, 0, None)]
    # A value that moved to another column of the same type must be noticed too.
    damaged = [(250, None, 0.0) if r[0] == 250 else r for r in damaged]
    warehouse.replace_table("t", spark.createDataFrame(damaged, "id long, n long, x double"))
    found = repair_slices(warehouse, "t", source, "id", width=100)
    assert as_bag(found.collect()) == as_bag([(100, 100, 99), (200, 100, 100), (300, 100, 101), (9000, 0, 1), (None, 1, 2)])
    assert as_bag(warehouse.table("t").collect()) == as_bag(source.collect())
    assert repair_slices(warehouse, "t", source, "id", width=100).count() == 0


def test_columns_that_swapped_a_null_differ(spark, warehouse):
    source = spark.createDataFrame([(1, 5, None)], "id long, a long, b long")
    warehouse.replace_table("t", spark.createDataFrame([(1, None, 5)], "id long, a long, b long"))
    assert repair_slices(warehouse, "t", source, "id").count() == 1
    assert warehouse.table("t").first() == (1, 5, None)


# ------------------------------------------------------------------ history
def random_log(rng):
    start = date(2024, 1, 1)
    return [(rng.randrange(6), start + timedelta(rng.randrange(20)), no, rng.choice(["New", "Returning", None]))
            for no in range(60)]


LOG = "customer_key long, changed_on date, change_no long, customer_status string"


def status_on(log, key, day):
    """The status after the last change up to ``day``, and whether there is one."""
    past = [(on, no, status) for k, on, no, status in log if k == key and on <= day]
    return max(past, key=lambda c: c[:2])[2] if past else "none"


def test_history_is_the_same_however_the_log_arrives(spark, warehouse):
    rng = random.Random(9)
    log = random_log(rng)
    whole = load_changes(warehouse, "whole", spark.createDataFrame(log, LOG), "customer_key", ["customer_status"])
    expected = as_bag(whole.collect())
    rng.shuffle(log)
    for part in (log[:20], log[15:50], log[40:], log):
        parts = load_changes(warehouse, "parts", spark.createDataFrame(part, LOG), "customer_key", ["customer_status"])
    assert as_bag(parts.collect()) == expected
    days = [date(2023, 12, 31) + timedelta(k) for k in range(25)]
    facts = spark.createDataFrame([(k, d, "x") for k in [*range(7), None] for d in [*days, None]],
                                  "customer_key long, day date, _other string")
    for row in attach_version(facts, whole, "customer_key", "day").collect():
        known = row["customer_key"] is not None and row["day"] is not None
        status = status_on(log, row["customer_key"], row["day"]) if known else "none"
        assert row["customer_status"] == (None if status == "none" else status)
        assert (row["valid_from"] is None) == (status == "none")


def test_neighbouring_versions_differ(spark, warehouse):
    log = random_log(random.Random(3))
    found = load_changes(warehouse, "h", spark.createDataFrame(log, LOG), "customer_key", ["customer_status"])
    rows = sorted(found.collect(), key=lambda r: (r["customer_key"], r["valid_from"]))
    for a, b in zip(rows, rows[1:]):
        if a["customer_key"] == b["customer_key"]:
            assert a["valid_to"] == b["valid_from"] and a["customer_status"] != b["customer_status"]
        else:
            assert a["valid_to"] is None
