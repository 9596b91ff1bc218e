"""Stored summaries, bitmaps and percentiles against exact answers."""

import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starkit.operators import kpis
from starkit.operators.bitmaps import key_bitmaps, merged_counts
from starkit.operators.percentiles import leading_digits, value_percentiles
from starkit.operators.summaries import monthly_summaries, period_kpis
from starkit.plans import research_jobs as sj
from starkit.plans import summary_jobs as mj
from starkit.plans.retail import RETAIL_STAR, distinct_wide, load_tables

from tests.conftest import as_bag, data_folder, duck_over, fixture_tables, plan_text

FOLDER = data_folder("odd")


def test_estimates_for_any_period_are_close(spark):
    exact = {r[:4]: r[4] for r in duck_over(FOLDER).execute(mj.CUSTOMERS_ANY_PERIOD_SQL).fetchall()}
    found = {tuple(r)[:4]: r[4] for r in mj.approx_customers_any_period(spark, FOLDER).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - exact[p]) <= 0.04 * exact[p] for p in exact)


def test_summaries_of_the_fixture(spark):
    summaries = monthly_summaries(fixture_tables(spark), RETAIL_STAR)
    start = 2023 * 12
    periods = spark.createDataFrame([(start, start + 1), (start + 1, start + 12), (start + 3, start + 4)],
                                    "first_month int, last_month int")
    found = {r["first_month"]: (r["rows"], r["customers"]) for r in period_kpis(summaries, periods).collect()}
    # Customer 2 buys in January and in February 2023.
    assert found == {start: (4, 2), start + 1: (4, 3)}


def test_summaries_without_purchases(spark):
    summaries = monthly_summaries(fixture_tables(spark, empty_fact=True), RETAIL_STAR, ["education"])
    assert summaries.count() == 0


def test_bitmaps_count_exactly_for_every_grouping(spark):
    dims = ["education", "employment_status", "country"]
    wide = distinct_wide(spark, FOLDER, ["customer_key", *dims]).cache()
    bitmaps = key_bitmaps(wide, "customer_key", dims).cache()
    for n in range(len(dims) + 1):
        for by in combinations(dims, n):
            exact = wide.groupBy(*by).agg(F.count_distinct("customer_key"),
                                          F.max(F.col("customer_key").isNull().cast("int")))
            assert set(merged_counts(bitmaps, by).collect()) == set(exact.collect())


def test_bitmaps_of_keys_far_apart(spark):
    keys = [0, 1, -1, 32_767, 32_768, 32_769, -32_768, 2**40, None, 1, None]
    df = spark.createDataFrame([("a" if i % 2 else "b", k) for i, k in enumerate(keys)], "label string, id long")
    bitmaps = key_bitmaps(df, "id", ["label"])
    assert merged_counts(bitmaps, []).first() == (8, 1)
    assert merged_counts(key_bitmaps(df.limit(0), "id", ["label"]), ["label"]).count() == 0


def test_percentiles_lie_within_one_percent(spark):
    columns = ["p10", "p50", "p90", "p99"]
    exact = {r[:3]: r[3:] for r in duck_over(FOLDER).execute(sj.SPEND_PERCENTILES_SQL).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sj.spend_percentiles(spark, FOLDER).collect()}
    assert found.keys() == exact.keys()
    for group, (rows, *values) in exact.items():
        assert found[group][0] == rows
        assert found[group][1:] == tuple(pytest.approx(v, rel=0.01) if v is not None else None for v in values), columns


def test_leading_digits_keep_sign_order_and_zero(spark):
    rng = random.Random(2)
    values = sorted([Decimal(0), Decimal("0.01"), Decimal("-0.01"), Decimal("999.99"), Decimal("1000.00")]
                    + [Decimal(rng.randrange(-10**9, 10**9) // 10**rng.randrange(9)) / 100 for _ in range(500)])
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    rounded = [r[0] for r in df.select(leading_digits("v", 3)).collect()]
    assert rounded == sorted(rounded)
    assert all(abs(r - float(v)) <= 0.00501 * abs(float(v)) for v, r in zip(values, rounded))


def test_percentiles_of_few_values(spark):
    counts = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 1), ("a", None, 5), ("b", None, 2), (None, 7.0, 3)],
                                   "label string, v double, n long")
    found = {r["label"]: tuple(r)[1:] for r in value_percentiles(counts, ["label"], "v", "n", [50, 51]).collect()}
    assert found == {"a": (2, 1.0, 2.0), "b": (0, None, None), None: (3, 7.0, 7.0)}


def test_many_groups_give_the_same_sums(spark, monkeypatch):
    monkeypatch.setattr(kpis, "ROWS_PER_TASK", 1_000)
    tables, by = load_tables(spark, FOLDER), ["customer_key", "year", "education"]
    spread = kpis.star_partials(tables, RETAIL_STAR, by, many_groups=True)
    text = plan_text(spread)
    assert text.rindex("HashAggregate") < text.index("Exchange hashpartitioning")
    assert as_bag(spread.collect()) == as_bag(kpis.star_partials(tables, RETAIL_STAR, by).collect())
