"""Parquet source tables laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table whole, with the schema stored in its files.

    The scan is lazy: Catalyst prunes it to the columns a query uses and pushes
    filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(folder, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if nothing was ever written
    there; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class LazyTables(Mapping[str, DataFrame]):
    """Named source tables, each opened (file listing and footer read) only
    when a job first uses it."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names, self._open_table = tuple(names), open_table
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self._open_table(name)
        return self._open[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> LazyTables:
    return LazyTables(names, lambda name: read_table(spark, folder, name))
