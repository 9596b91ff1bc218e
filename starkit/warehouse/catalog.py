"""Warehouse tables: Parquet folders under one location, registered as
external tables of one catalog database.

* ``replace_table`` writes each new copy of a table to a folder of its own and
  points the table at it only once it is complete.  A write that fails leaves
  the table as it was, and frames read earlier keep their rows.
* ``table`` finds a table by name in this session, or registers it again
  from its newest complete copy when the session is new (another process).
* ``refresh`` copies whole source tables and reports the rows written,
  counted by an observation on the write itself (no second scan).
* ``append_new_rows`` and ``merge_by_key`` keep a table equal to its source
  without a full reload.
"""

from __future__ import annotations

import contextlib
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.session import warehouse_root
from starkit.sources.files import LazyTables, read_if_present

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("column_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("row_count", T.LongType(), False),
])

_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")

# Table properties holding an incremental load mark.
MARK_PROPERTY = "starkit.loaded_through"
FILES_PROPERTY = "starkit.loaded_files"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"table and database names are lower-case snake_case: {name!r}")
    return name


def _quoted(text: str) -> str:
    """``text`` as a literal of an SQL statement."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = _check_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quoted(self.location)}")

    # ------------------------------------------------------------ names and paths
    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    def new_copy(self, name: str) -> str:
        """A folder for the next copy of table ``name``."""
        return f"{self.location}/{_check_name(name)}/copy_{uuid.uuid4().hex}"

    def _copies(self, name: str) -> str:
        """The folder that lists the complete copies of table ``name``."""
        return f"{self.location}/{_check_name(name)}/complete"

    def _newest_copy(self, name: str) -> tuple[int, str | None]:
        """Number and folder of the newest complete copy; 0 and None without any."""
        listed = read_if_present(self.spark, self._copies(name))
        newest = None if listed is None else listed.orderBy(F.desc("number"), "folder").first()
        return (0, None) if newest is None else (newest["number"], newest["folder"])

    def _point_to(self, name: str, folder: str) -> None:
        # Dropping an external table leaves its files alone.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {_quoted(folder)}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def has_copy(self, name: str) -> bool:
        """Whether table ``name`` was ever stored, by this session or another."""
        return self.exists(name) or self._newest_copy(name)[1] is not None

    # ------------------------------------------------------------ tables
    def replace_table(self, name: str, df: DataFrame) -> int:
        """Make ``df`` the content of table ``name`` and return its row count.
        ``df`` may read the table itself.  Earlier copies stay in the table's
        folder until someone removes them."""
        number = self._newest_copy(name)[0] + 1
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        folder = self.new_copy(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        listed = self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
        listed.write.mode("append").parquet(self._copies(name))
        self._point_to(name, folder)
        return int(obs.get["rows"])

    def table(self, name: str) -> DataFrame:
        """A stored table by name.  When this session's catalog does not know it
        yet, it is registered from its newest complete copy."""
        if not self.exists(name):
            folder = self._newest_copy(name)[1]
            if folder is None:
                raise ValueError(f"the warehouse at {self.location} has no table {name!r}")
            self._point_to(name, folder)
        return self.spark.table(self.qualified(name))

    def tables(self, names: Sequence[str]) -> LazyTables:
        """Stored tables by name, each opened on first use; any job that takes a
        folder of source tables takes these instead."""
        return LazyTables(names, self.table)

    def refresh(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Copy every source table whole into the table of the same name.

        Each table is read with its own schema and written in replace mode,
        so running again over unchanged sources gives identical tables.
        Returns (table_name, row_count) with the rows read per table.
        """
        counts = [(name, self.replace_table(name, df)) for name, df in sources.items()]
        return self.spark.createDataFrame(counts, ROW_COUNT_SCHEMA)

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, row_count) of stored tables, counted in one job."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ views
    def define_view(self, name: str, select_sql: str) -> DataFrame:
        """Create or replace a stored view over warehouse tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        return self.spark.table(self.qualified(name))

    def replace_table_with_sql(self, name: str, df: DataFrame, select_sql: str) -> int:
        """Replace table ``name`` with the result of ``select_sql``, which reads
        ``df`` under the temporary name ``{source}``; the name is released
        afterwards.  Returns the rows written."""
        with temporary_view(df) as source:
            return self.replace_table(name, self.spark.sql(select_sql.format(source=source)))

    # ------------------------------------------------------------ inspection
    def relations(self) -> list[tuple[str, str]]:
        """(name, kind) of every stored table and view; temporary names excluded."""
        out = []
        for t in self.spark.catalog.listTables(self.database):
            if t.isTemporary:
                continue
            out.append((t.name, "view" if t.tableType == "VIEW" else "table"))
        return sorted(out)

    def inventory(self) -> DataFrame:
        """One row per relation: name, kind, column names in stored order and
        the row count (all rows, repeats included), counted in one job."""
        parts = []
        for name, kind in self.relations():
            df = self.spark.table(self.qualified(name))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("kind"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
                "row_count"))
        if not parts:
            return self.spark.createDataFrame([], INVENTORY_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ incremental loads
    def _files_digest(self, name: str) -> str:
        """Digest of the files table ``name`` consists of right now."""
        self.spark.catalog.refreshTable(self.qualified(name))
        files = sorted(self.table(name).inputFiles())
        return hashlib.sha1("\n".join(files).encode()).hexdigest()

    def loaded_through(self, name: str) -> int | None:
        """The load mark of table ``name``: the highest key of its last
        completed incremental run, or None.

        The mark is kept in the table's catalog properties, with a digest of
        the files the table had when it was set.  Replacing the table drops
        its properties, and any other write changes its files, so a mark is
        never trusted for content it does not describe; a catalog that does
        not keep properties between sessions just means a full comparison.
        """
        if not self.exists(name):
            return None
        props = {r["key"]: r["value"]
                 for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        if MARK_PROPERTY not in props or props.get(FILES_PROPERTY) != self._files_digest(name):
            return None
        return int(props[MARK_PROPERTY])

    def append_new_rows(self, name: str, source: DataFrame, key: str,
                        keys_increase: bool = False) -> int:
        """Append every source row whose ``key`` is not in the table yet, all
        copies of it; returns the rows appended.  A NULL key is a key like any
        other.

        New rows are found by an anti-join on the key and hash-partitioned on
        it before writing, so all copies of one key land in the same task's
        file.  A run that stops part-way therefore leaves whole keys only, and
        the next run adds exactly the keys still missing: nothing twice.

        With ``keys_increase`` (an integer key that the source only adds
        above the keys it holds, as an id sequence does) each completed run
        records the highest key loaded as the table's load mark.  The next
        run compares only the source and table rows above the mark, a filter
        the Parquet reader applies per row group, so its cost follows the
        new rows instead of the whole table.  A stop before the mark is set
        leaves the older mark, so the next run looks at a wider key range,
        never a narrower one.
        """
        loaded = self.table(name)
        candidates = source
        mark = self.loaded_through(name) if keys_increase else None
        if mark is not None:
            above = F.col(key) > F.lit(mark)
            candidates, loaded = source.where(above), loaded.where(above)
        known = loaded.select(F.col(key).alias("_known")).distinct()
        new_rows = (candidates.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
                              .repartition(F.col(key)))
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        (new_rows.select(*loaded.columns)
                 .observe(obs, F.count(F.lit(1)).alias("rows"))
                 .write.insertInto(self.qualified(name)))
        appended = int(obs.get["rows"])
        if keys_increase:
            self.spark.catalog.refreshTable(self.qualified(name))
            stored = self.table(name)
            if mark is not None:
                stored = stored.where(F.col(key) > F.lit(mark))
            high = stored.agg(F.max(F.col(key))).first()[0]
            high = mark if high is None else int(high)
            if high is not None:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES "
                    f"('{MARK_PROPERTY}' = '{high}', "
                    f"'{FILES_PROPERTY}' = '{self._files_digest(name)}')")
        return appended

    def merge_by_key(self, name: str, updates: DataFrame, key: str) -> DataFrame:
        """Replace every row of each key present in ``updates`` by the update
        rows of that key; other keys keep their rows.  Merging the same
        updates again changes nothing.

        A NULL key is a key like any other.  The merged rows form a new copy of
        the table, so a failed merge loses nothing.
        """
        current = self.table(name)
        changed = updates.select(F.col(key).alias("_changed")).distinct()
        kept = current.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
        self.replace_table(name, merged)
        return self.table(name)


@contextlib.contextmanager
def temporary_view(df: DataFrame, name: str | None = None) -> Iterator[str]:
    """Expose ``df`` to SQL under a temporary name for the duration of the
    block, then release the name.  Only this session sees it, and it never
    appears among the warehouse's relations."""
    view = name or f"tmp_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        yield view
    finally:
        df.sparkSession.catalog.dropTempView(view)


def warehouse_for(spark: SparkSession, source_folder: str, name: str = "retail",
                  location: str | None = None) -> Warehouse:
    """The warehouse mirroring one source folder.

    Its database is named after ``name`` and the source folder, so mirrors
    of different sources never overwrite each other; it lives under
    ``location`` or else a folder shared by all executors.
    """
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:10]
    database = f"{name}_{tag}"
    root = location or warehouse_root(spark)
    return Warehouse(spark, f"{root}/{database}", database)
