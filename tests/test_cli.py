"""The command-line runner lists and runs jobs."""

from starkit.__main__ import available_jobs, main

from tests.conftest import data_folder


def test_jobs_are_discovered_by_signature():
    jobs = available_jobs()
    assert {"avg_spend_by_discount", "kpi_report", "warehouse_inventory",
            "attach_date", "fact_orphan_keys"} <= set(jobs)
    assert "report_from_tables" not in jobs and "define_wide_view" not in jobs


def test_runs_a_job(spark, capsys):
    assert main(["conversion_overall", data_folder("sf0.001"), "--rows", "5"]) == 0
    assert "conversion_pct" in capsys.readouterr().out
