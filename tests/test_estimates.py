"""Sketch estimates stay within 5 percent of the exact values and keep the
exact groups and order."""

import pytest

from starkit.plans import kpi_queries as kq

from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, folder):
    f = data_folder(folder)
    exact = kq.customer_count(spark, f).first().customers
    approx = kq.approx_customer_count(spark, f).first().customers
    assert abs(approx - exact) <= 0.05 * exact
    for exact_job, approx_job, key in [
            (kq.customer_share_by_education, kq.approx_customer_share_by_education, "education"),
            (kq.customer_share_by_age, kq.approx_customer_share_by_age, "age_group")]:
        e = exact_job(spark, f).collect()
        a = approx_job(spark, f).collect()
        assert [r[key] for r in a] == [r[key] for r in e]
        for x, y in zip(e, a):
            assert (x.share_pct is None) == (y.share_pct is None)
            if x.share_pct is not None:
                assert y.share_pct == pytest.approx(x.share_pct, rel=0.05)
