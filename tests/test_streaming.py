"""Streaming KPIs: rows arrive as files in two waves with a stop and a
restart in between; the result equals the batch KPI over all rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starkit.operators import kpis
from starkit.plans import kpi_queries as kq
from starkit.plans import report_jobs as rj
from starkit.plans.retail import FACT_TABLE, SOURCE_TABLES, load_tables, wide_view
from starkit.session import GROWING_STATE_CONF
from starkit.streaming import (StreamFolders, stream_conversion_by_month, stream_customer_count,
                               stream_customer_profiles, stream_customer_share, stream_kpi_report, stream_wide_rows)
from starkit.streaming.profiles import customer_profiles

from tests.conftest import as_bag, data_folder, normalized

PARTS = 4
FOLDER = data_folder("odd")


def deliver(spark, input_folder, parts):
    fact = load_tables(spark, FOLDER)[FACT_TABLE]
    part = F.pmod(F.xxhash64(*fact.columns), F.lit(PARTS))
    for p in parts:
        fact.where(part == p).coalesce(1).write.mode("append").parquet(input_folder)


@pytest.fixture()
def dims(spark):
    tables = load_tables(spark, FOLDER)
    return {t: tables[t] for t in SOURCE_TABLES if t != FACT_TABLE}


def two_waves(spark, scratch_dir, run):
    inp = f"{scratch_dir}/input"
    deliver(spark, inp, range(PARTS // 2))
    run(inp)
    deliver(spark, inp, range(PARTS // 2, PARTS))
    return run(inp)


def test_conversion_by_month(spark, scratch_dir, dims):
    folders = StreamFolders(f"{scratch_dir}/job")
    got = two_waves(spark, scratch_dir, lambda inp: stream_conversion_by_month(
        spark, inp, dims, folders, max_files_per_trigger=1)).collect()
    assert normalized(got) == normalized(kq.conversion_by_month(spark, FOLDER).collect())


def test_customer_count_and_share(spark, scratch_dir, dims):
    folders = StreamFolders(f"{scratch_dir}/job")
    count = two_waves(spark, scratch_dir, lambda inp: stream_customer_count(
        spark, inp, folders, max_files_per_trigger=1)).collect()
    assert count[0].customers == kq.customer_count(spark, FOLDER).first().customers
    share = stream_customer_share(spark, f"{scratch_dir}/input", dims, folders,
                                  max_files_per_trigger=1).collect()
    assert normalized(share) == normalized(kq.customer_share_by_education(spark, FOLDER).collect())


def test_kpi_report(spark, scratch_dir, dims):
    folders = StreamFolders(f"{scratch_dir}/job")
    got = two_waves(spark, scratch_dir, lambda inp: stream_kpi_report(
        spark, inp, dims, folders, max_files_per_trigger=1)).collect()
    assert as_bag(got) == as_bag(rj.kpi_report(spark, FOLDER).collect())


def test_wide_rows_sink(spark, scratch_dir, dims):
    got = two_waves(spark, scratch_dir, lambda inp: stream_wide_rows(
        spark, inp, dims, f"{scratch_dir}/wide", f"{scratch_dir}/checkpoint",
        max_files_per_trigger=1))
    assert as_bag(got.collect()) == as_bag(wide_view(spark, FOLDER).collect())


def test_shuffled_wide_rows_are_written_by_several_tasks_a_core(spark, scratch_dir, dims):
    cores = spark.sparkContext.defaultParallelism
    fact = load_tables(spark, FOLDER)[FACT_TABLE]
    many = fact.limit(1).crossJoin(spark.range(200 * cores)).withColumn("customer_key", F.col("id")).drop("id")
    many.coalesce(1).write.parquet(f"{scratch_dir}/input")
    # Spark does not know the size of such a table, so it is not broadcast.
    unsized = {**dims, "dim_customer": spark.createDataFrame(dims["dim_customer"].rdd, dims["dim_customer"].schema)}
    changed = {"spark.sql.shuffle.partitions": str(8 * cores),
               "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        wide = stream_wide_rows(spark, f"{scratch_dir}/input", unsized, f"{scratch_dir}/wide", f"{scratch_dir}/checkpoint")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert wide.count() == 200 * cores
    assert len(wide.inputFiles()) > 2 * cores


def test_nothing_arrived_twice_after_a_rerun(spark, scratch_dir, dims):
    folders = StreamFolders(f"{scratch_dir}/job")
    inp = f"{scratch_dir}/input"
    deliver(spark, inp, range(PARTS))
    first = stream_customer_count(spark, inp, folders).first().customers
    again = stream_customer_count(spark, inp, folders).first().customers
    assert first == again == kpis.entity_count(wide_view(spark, FOLDER, ["customer_key"])).first()[0]


def test_purchases_delivered_again_count_once(spark, scratch_dir):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    counts = []
    for _ in range(2):
        deliver(spark, inp, range(PARTS))
        counts.append(stream_customer_count(spark, inp, folders).first().customers)
    assert counts[0] == counts[1] == kq.customer_count(spark, FOLDER).first().customers


def test_a_replayed_batch_counts_once(spark, scratch_dir, dims):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    for wave in range(PARTS):
        deliver(spark, inp, [wave])
        stream_customer_share(spark, inp, dims, folders, max_files_per_trigger=1)
        # As after a failure between the result and its commit: the batch runs once more.
        commits = Path(folders.checkpoint("customers_by_education"), "commits")
        for log in (f"{wave}", f".{wave}.crc"):
            (commits / log).unlink(missing_ok=True)
    share = stream_customer_share(spark, inp, dims, folders, max_files_per_trigger=1).collect()
    assert normalized(share) == normalized(kq.customer_share_by_education(spark, FOLDER).collect())


def test_stored_totals_stay_small(spark, scratch_dir, dims):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    deliver(spark, inp, range(PARTS))
    groups = stream_customer_share(spark, inp, dims, folders, max_files_per_trigger=1).count()
    stored = spark.read.parquet(*[f"{folders.result('customers_by_education')}/{k}" for k in ("even", "odd")])
    assert stored.count() <= 2 * (groups + 1)


def test_an_empty_stream_has_no_customers(spark, scratch_dir):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    load_tables(spark, FOLDER)[FACT_TABLE].limit(0).write.parquet(inp)
    assert stream_customer_count(spark, inp, folders).first().customers == 0


def test_an_unreadable_result_is_an_error(spark, scratch_dir):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    deliver(spark, inp, range(1))
    stream_customer_count(spark, inp, folders)
    # made up for the test: a file that is no Parquet file
    with open(f"{folders.result('customer_count')}/even/part-broken.parquet", "w") as broken:
        broken.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        stream_customer_count(spark, inp, folders).collect()


def test_customer_profiles_follow_new_purchases_only(spark, scratch_dir, dims):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"

    def run():
        return stream_customer_profiles(spark, inp, dims, folders, max_files_per_trigger=1)
    expected = as_bag(customer_profiles(load_tables(spark, FOLDER)[FACT_TABLE], dims["dim_date"]).collect())
    assert as_bag(two_waves(spark, scratch_dir, lambda _: run()).collect()) == expected
    # Everything is delivered once more: no customer changes, so nothing is written.
    batches = spark.read.parquet(folders.result("customer_profiles")).count()
    deliver(spark, inp, range(PARTS))
    assert as_bag(run().collect()) == expected
    assert spark.read.parquet(folders.result("customer_profiles")).count() == batches
    assert len(expected) == kq.customer_count(spark, FOLDER).first().customers


def test_state_that_grows_with_the_stream_is_kept_on_disk(spark, scratch_dir, dims):
    folders, inp = StreamFolders(f"{scratch_dir}/job"), f"{scratch_dir}/input"
    deliver(spark, inp, range(PARTS))
    before = {k: spark.conf.get(k, None) for k in GROWING_STATE_CONF}
    stream_customer_count(spark, inp, folders)
    stream_customer_profiles(spark, inp, dims, folders)
    for part in ("customer_count", "customer_profiles"):
        assert "RocksDBStateStoreProvider" in Path(folders.checkpoint(part), "offsets", "0").read_text()
    assert before == {k: spark.conf.get(k, None) for k in GROWING_STATE_CONF}
