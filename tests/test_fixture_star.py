"""KPIs of the hand-checked seven-row star, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from starkit.operators import kpis, reports
from starkit.operators.star import star_join
from starkit.plans.retail import RETAIL_STAR

from tests.conftest import fixture_tables


@pytest.fixture(scope="module")
def wide(spark):
    return star_join(fixture_tables(spark), RETAIL_STAR)


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_wide_view_keeps_every_fact_row(wide):
    assert wide.count() == 7
    assert len(wide.columns) == 29
    assert wide.columns[:3] == ["fact_id", "customer_key", "full_date"]


def test_average_spend(wide):
    assert kpis.average(wide).first()["avg_spend"] == pytest.approx(35)
    assert by_key(kpis.average(wide, by="discount_used"), "discount_used", "avg_spend") == \
        pytest.approx({"No": 40, "Yes": 30, None: 40})
    status = by_key(kpis.average(wide, by="customer_status"), "customer_status", "avg_spend")
    assert status == pytest.approx({"New": 10, "Returning": 100 / 3, None: 50})


def test_conversion(wide):
    assert kpis.conversion_rate(wide).first()["conversion_pct"] == pytest.approx(28)
    disc = by_key(kpis.conversion_rate(wide, by="discount_used"), "discount_used", "conversion_pct")
    assert disc["No"] == pytest.approx(15) and disc["Yes"] == pytest.approx(60)
    assert disc[None] is None
    monthly = kpis.conversion_rate(wide, by=["year", "month"], order=True).collect()
    assert [(r.year, r.month) for r in monthly] == [(2023, 1), (2023, 2), (2024, 1), (None, None)]
    values = [r.conversion_pct for r in monthly]
    assert values[0] == pytest.approx(20) and values[1] is None
    assert values[2] == pytest.approx(200) and values[3] == pytest.approx(100 / 14)


def test_customer_count_and_share(wide):
    assert kpis.entity_count(wide).first()["customers"] == 4
    share = kpis.entity_share(wide, by="education").collect()
    assert [r.education for r in share] == ["Primary", "Tertiary", None]
    assert [r.share_pct for r in share] == pytest.approx([50, 75, 25])


def test_share_by_age_and_sex(wide):
    age = by_key(kpis.entity_share(wide, by="age_group"), "age_group", "share_pct")
    assert age == pytest.approx({"18-24": 50, "25-34": 50, None: 25})
    sex = by_key(kpis.entity_share(wide, by="sex"), "sex", "share_pct")
    assert sex == pytest.approx({"F": 50, "M": 50, "Total": 25, None: 25})


def test_revenue_per_transaction(wide):
    assert kpis.revenue_per_txn(wide).first()["revenue_per_txn"] == pytest.approx(50)


def test_report_series(wide):
    monthly = kpis.conversion_rate(wide, by=["year", "month"])
    yearly = {r.year: r for r in reports.yearly_series(monthly, "conversion_pct").collect()}
    assert set(yearly) == {2023, 2024}
    assert yearly[2023].m01 == pytest.approx(20) and yearly[2023].m02 is None
    assert yearly[2024].m01 == pytest.approx(200)
    assert all(yearly[y][f"m{m:02d}"] is None for y in yearly for m in range(3, 13))
    share = kpis.entity_share(wide, by="education")
    known = reports.category_series(share, "education", "share_pct", drop_missing=True).collect()
    assert [(r.label, r.value) for r in known] == [("Primary", 50.0), ("Tertiary", 75.0)]
    filled = reports.fill_label(share, "education", "Unknown level").collect()
    assert [r.education for r in filled] == ["Primary", "Tertiary", "Unknown level"]


def test_duplicate_dimension_key_multiplies_rows(spark):
    wide = star_join(fixture_tables(spark, duplicate_discount=True), RETAIL_STAR)
    assert wide.count() == 10
    assert kpis.average(wide).first()["avg_spend"] == pytest.approx(100 / 3)
    assert kpis.conversion_rate(wide).first()["conversion_pct"] == pytest.approx(100 / 3)
    assert kpis.entity_count(wide).first()["customers"] == 4


def test_empty_fact_table(spark):
    wide = star_join(fixture_tables(spark, empty_fact=True), RETAIL_STAR)
    assert kpis.average(wide).collect()[0]["avg_spend"] is None
    assert kpis.conversion_rate(wide).collect()[0]["conversion_pct"] is None
    assert kpis.entity_count(wide).first()["customers"] == 0
    assert kpis.entity_share(wide, by="education").count() == 0
    assert kpis.approx_entity_count(wide).first()["customers"] == 0


def test_cube_rolled_up_flags(wide):
    cube = kpis.kpi_cube(wide, ["discount_used", "customer_status", "year"])
    top = cube.where(F.col("rolled_up") == 7).collect()
    assert len(top) == 1 and top[0].rows == 7
    assert top[0].avg_spend == pytest.approx(35) and top[0].conversion_pct == pytest.approx(28)
    genuine_null = cube.where((F.col("rolled_up") == 6) & F.col("discount_used").isNull()).collect()
    assert len(genuine_null) == 1 and genuine_null[0].rows == 1


def test_headline_text(spark):
    frames = [("a", spark.createDataFrame([(1234.5678,)], "v double"), "v"),
              ("b", spark.createDataFrame([(None,)], "v double"), "v"),
              ("c", spark.createDataFrame([(-0.004,)], "v double"), "v"),
              ("d", spark.createDataFrame([(1e7,)], "v double"), "v")]
    texts = {r.kpi: r.text for r in reports.headline_text(frames).collect()}
    assert texts == {"a": "1234.57", "b": None, "c": "-0.00", "d": "10000000.00"}


def test_kpi_report_rows(spark, wide):
    from starkit.operators.reports import kpi_report

    rows = {(r.kpi, r.label, r.year, r.month): r.value for r in kpi_report(wide).collect()}
    assert rows[("avg_spend_overall", None, None, None)] == pytest.approx(35)
    assert rows[("conversion_overall", None, None, None)] == pytest.approx(28)
    assert rows[("avg_spend_by_discount", "No", None, None)] == pytest.approx(40)
    assert rows[("conversion_by_month", None, 2024, 1)] == pytest.approx(200)
    assert rows[("customer_count", None, None, None)] == 4.0
    assert rows[("customer_share_by_education", "Tertiary", None, None)] == pytest.approx(75)
    assert len(rows) == 2 + 3 + 3 + 3 + 4 + 1 + 3


def test_kpi_report_on_empty_input_keeps_the_single_rows(spark):
    from starkit.operators.reports import kpi_report

    empty = star_join(fixture_tables(spark, empty_fact=True), RETAIL_STAR)
    rows = {r.kpi: r.value for r in kpi_report(empty).collect()}
    assert rows == {"avg_spend_overall": None, "conversion_overall": None, "customer_count": 0.0}
