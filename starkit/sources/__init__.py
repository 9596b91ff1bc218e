"""Readers for source tables: Parquet files and relational databases over JDBC."""

from starkit.sources.files import read_table, read_tables

__all__ = ["read_table", "read_tables"]
