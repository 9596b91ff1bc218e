"""Random small stars with NULL, orphan and repeated keys: weighted and
fanned-out wide rows give identical KPIs, and so does any partitioning."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starkit.operators import kpis
from starkit.operators.star import WEIGHT, star_join
from starkit.plans.retail import RETAIL_STAR

from tests.conftest import FACT_SCHEMA, as_bag, fixture_tables

keys = st.one_of(st.none(), st.integers(0, 4))
money = st.one_of(st.none(), st.integers(0, 10_000).map(lambda c: Decimal(c) / 100))
fact_rows = st.lists(st.tuples(keys, keys, keys, money, st.one_of(st.none(), st.integers(0, 9))),
                     min_size=0, max_size=25)
customer_rows = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["New", "Returning", None])),
                         min_size=0, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=fact_rows, customers=customer_rows)
def test_weighted_equals_fanned_out(spark, facts, customers):
    tables = dict(fixture_tables(spark))
    tables["fact_purchases"] = spark.createDataFrame(
        [(i, 20230115, 1, ck, 1, dk, sk, 1, 1, sp, sp, 0, Decimal("0.00"), v, 1, 1, 0.0)
         for i, (ck, dk, sk, sp, v) in enumerate(facts)], FACT_SCHEMA)
    tables["dim_customer"] = spark.createDataFrame(
        [(k, s, 1) for k, s in customers],
        "customer_key long, customer_status string, customer_txn_count long")
    by = ["discount_used"]
    cols = by + ["spend_per_txn", "visits", "revenue"]
    fanned = star_join(tables, RETAIL_STAR, cols)
    weighted = star_join(tables, RETAIL_STAR, cols, multiplicity="weight")
    expected = as_bag(kpis.kpi_breakdown(fanned, by).collect())
    assert as_bag(kpis.kpi_breakdown(weighted, by, weight=WEIGHT).collect()) == expected
    assert as_bag(kpis.kpi_breakdown(fanned.repartition(3), by).collect()) == expected
    share = kpis.entity_share(star_join(tables, RETAIL_STAR, ["customer_key", "education"]),
                              by="education").collect()
    ignored = kpis.entity_share(star_join(tables, RETAIL_STAR, ["customer_key", "education"],
                                          multiplicity="ignore"), by="education").collect()
    assert share == ignored
