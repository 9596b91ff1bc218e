"""Structured Streaming versions of the KPI jobs: purchase rows stream in,
the dimensions are static tables, and results stay current."""

from starkit.streaming.kpis import (
    StreamFolders,
    fact_stream,
    stream_conversion_by_month,
    stream_customer_count,
    stream_customer_share,
    stream_kpi_cube,
    stream_kpi_report,
    stream_wide_rows,
    wide_stream,
)
from starkit.streaming.profiles import stream_customer_profiles

__all__ = ["StreamFolders", "fact_stream", "wide_stream", "stream_conversion_by_month",
           "stream_customer_count", "stream_customer_profiles", "stream_customer_share", "stream_kpi_cube", "stream_kpi_report",
           "stream_wide_rows"]
