"""Streaming KPIs over purchase rows arriving as Parquet files in a folder.

Every job keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so stopping and restarting it neither drops nor
double-counts a file's rows, and rows count as often as they occur.

* Spend, conversion and revenue KPIs are kept as decomposable partial
  aggregates (rows, exact spend sum and count, visit sum, exact revenue sum)
  at the finest grain the reports use: discount use x customer status x
  year x month.  That state is bounded by the label sets and the calendar,
  not by the data, so it is written out whole (complete mode) after every
  micro-batch; every KPI is a roll-up of it, and a back-dated row simply
  updates its own month.
* Distinct customers and distinct (customer, attribute) tuples are kept in the
  state store, and each micro-batch adds those it sees for the first time to
  stored totals.  A run costs what its new rows cost, however long the stream.

Results are written by ``foreachBatch`` in overwrite mode: a micro-batch
that is replayed after a failure rewrites the same result, so the sink is
idempotent and the pair (checkpoint, result) is exactly-once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkit.functions.measures import percent_of
from starkit.operators.kpis import cube_of_partials, ordered, partial_measures, rolled_measures
from starkit.operators.reports import kpi_report
from starkit.operators.star import StarSchema, star_join
from starkit.plans.retail import RETAIL_STAR
from starkit.session import added_settings, growing_state
from starkit.sources.files import read_if_present

FINE_GRAIN = ("discount_used", "customer_status", "year", "month")

# Tasks per core that write wide rows after a shuffle.  With one each, all cores wait for
# the task that has the busiest customer.
WRITERS_PER_CORE = 4


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its progress and results."""

    root: str

    def checkpoint(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}/checkpoint"

    def result(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}/result"


def fact_stream(spark: SparkSession, fact_folder: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase rows as a stream of the Parquet files in ``fact_folder``."""
    if schema is None:
        schema = spark.read.parquet(fact_folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(fact_folder)


def wide_stream(stream: DataFrame, dimensions: Mapping[str, DataFrame],
                columns: Sequence[str] | None = None,
                schema: StarSchema = RETAIL_STAR) -> DataFrame:
    """Streaming wide rows: each arriving fact row left-joined to the static
    dimensions, exactly as in the batch wide view."""
    return star_join({**dimensions, schema.fact: stream}, schema, columns)


def _run_complete(aggregated: DataFrame, folders: StreamFolders, part: str) -> None:
    """Run a streaming aggregation until it has caught up with the source,
    rewriting its whole (small) result after each micro-batch."""
    target = folders.result(part)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (aggregated.writeStream.outputMode("complete")
             .foreachBatch(write)
             .option("checkpointLocation", folders.checkpoint(part))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _roll_up(fine: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spend, conversion and revenue per ``by`` from the fine-grain state."""
    return fine.groupBy(*by).agg(*rolled_measures(with_revenue=True))


def _update_fine_grain(stream: DataFrame, dimensions: Mapping[str, DataFrame],
                       folders: StreamFolders) -> DataFrame:
    wide = wide_stream(stream, dimensions,
                       list(FINE_GRAIN) + ["spend_per_txn", "visits", "revenue"])
    _run_complete(partial_measures(wide, FINE_GRAIN, revenue="revenue"), folders, "fine_grain")
    return stream.sparkSession.read.parquet(folders.result("fine_grain"))


def _counts_so_far(keyed: DataFrame, folders: StreamFolders, part: str, key: str = "customer_key") -> DataFrame:
    """How many distinct rows of ``keyed`` (``key`` and grouping columns) the
    stream has brought: (*by, keys_only, number), where the row with
    ``keys_only`` counts distinct non-NULL keys whatever their group.

    The state store knows each row and key with the times of the micro-batches
    that saw it first and last, combined map-side, so a hot key leaves each task
    once.  What a batch sees for the first time is added to the totals of the
    batch before.  These few rows alternate between two folders: a batch that is
    replayed finds the totals before it untouched and writes the same result.
    """
    by = [c for c in keyed.columns if c != key]
    counted = [F.struct(F.lit(False).alias("keys_only"), key, *by),
               F.struct(F.lit(True).alias("keys_only"), key,
                        *[F.lit(None).cast(keyed.schema[c].dataType).alias(c) for c in by])]
    seen = (keyed.select(F.explode(F.array(*counted) if by else F.array(counted[1])).alias("seen"))
            .select("seen.*", F.current_timestamp().alias("batch_time")).where(f"{key} IS NOT NULL OR NOT keys_only")
            .groupBy(key, *by, "keys_only")
            .agg(F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")))

    def totals(batch_id: int) -> str:
        return f"{folders.result(part)}/{'odd' if batch_id % 2 else 'even'}"

    def write(batch: DataFrame, batch_id: int) -> None:
        found = (batch.where("first_seen = last_seen").groupBy(*by, "keys_only")
                 .agg(F.count(F.lit(1)).alias("number")))
        before = read_if_present(batch.sparkSession, totals(batch_id - 1)) if batch_id else None
        if before is not None:
            found = (found.unionByName(before.drop("up_to")).groupBy(*by, "keys_only")
                     .agg(F.sum("number").alias("number")))
        found.withColumn("up_to", F.lit(batch_id)).coalesce(1).write.mode("overwrite").parquet(totals(batch_id))

    spark = keyed.sparkSession
    with growing_state(spark):
        query = (seen.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", folders.checkpoint(part))
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    found = [t for t in (read_if_present(spark, totals(k)) for k in (0, 1)) if t is not None]
    if not found:
        return spark.createDataFrame([], seen.select(*by, "keys_only", F.lit(0).cast("long").alias("number")).schema)
    # The folder written last has the current totals.
    latest = max(found, key=lambda t: t.agg(F.max("up_to")).first()[0] or 0)
    return latest.drop("up_to")


def _customers(counts: DataFrame) -> DataFrame:
    return counts.where("keys_only").agg(F.coalesce(F.sum("number"), F.lit(0)).alias("customers"))


def _count_tuples(stream: DataFrame, dimensions: Mapping[str, DataFrame],
                  folders: StreamFolders, by: Sequence[str],
                  key: str = "customer_key") -> DataFrame:
    # Repeated dimension keys cannot change which tuples occur.
    keyed = star_join({**dimensions, RETAIL_STAR.fact: stream}, RETAIL_STAR, [key, *by], "ignore")
    return _counts_so_far(keyed.select(key, *by), folders, "customers_by_" + "_".join(by), key)


def stream_conversion_by_month(spark: SparkSession, fact_folder: str,
                               dimensions: Mapping[str, DataFrame], folders: StreamFolders,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current
    monthly conversion rate (year, month, conversion_pct) in time order."""
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    fine = _update_fine_grain(stream, dimensions, folders)
    return ordered(_roll_up(fine, ["year", "month"]).select("year", "month", "conversion_pct"),
                   ["year", "month"])


def stream_customer_count(spark: SparkSession, fact_folder: str, folders: StreamFolders,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current
    number of distinct non-NULL customer keys.  The key comes from the fact
    row, so no dimension is needed."""
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    return _customers(_counts_so_far(stream.select("customer_key"), folders, "customer_count"))


def stream_customer_share(spark: SparkSession, fact_folder: str,
                          dimensions: Mapping[str, DataFrame], folders: StreamFolders,
                          by: Sequence[str] = ("education",),
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current
    customer share per ``by`` value; a tuple seen before never counts again."""
    by = list(by)
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    counts = _count_tuples(stream, dimensions, folders, by)
    share = percent_of("number", _customers(counts).scalar()).alias("share_pct")
    return ordered(counts.where("NOT keys_only").select(*by, share), by)


def stream_kpi_report(spark: SparkSession, fact_folder: str,
                      dimensions: Mapping[str, DataFrame], folders: StreamFolders,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current
    eight-KPI long table (kpi, label, year, month, value)."""
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    fine = _update_fine_grain(stream, dimensions, folders)
    counts = _count_tuples(stream, dimensions, folders, ["education"])
    return kpi_report(fine, partials=fine, customers=_customers(counts),
                      tuple_counts=counts.where("NOT keys_only").select("education", "number"))


def stream_kpi_cube(spark: SparkSession, fact_folder: str,
                    dimensions: Mapping[str, DataFrame], folders: StreamFolders,
                    dims: Sequence[str] = ("discount_used", "customer_status", "year"),
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current spend
    and conversion cube over ``dims``, columns of ``FINE_GRAIN``, with every
    subtotal."""
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    return cube_of_partials(_update_fine_grain(stream, dimensions, folders), dims)


def stream_wide_rows(spark: SparkSession, fact_folder: str,
                     dimensions: Mapping[str, DataFrame], output_folder: str,
                     checkpoint_folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the wide rows of newly arrived purchase files to
    ``output_folder`` and return the folder's content.

    The Parquet file sink records every committed micro-batch in its own
    log, and readers of the folder see committed batches only, so a restart
    leaves no row missing or doubled.
    """
    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    writers = WRITERS_PER_CORE * spark.sparkContext.defaultParallelism
    with added_settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionNum": str(writers)}):
        query = (wide_stream(stream, dimensions).writeStream.format("parquet")
                 .outputMode("append")
                 .option("path", output_folder)
                 .option("checkpointLocation", checkpoint_folder)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return spark.read.parquet(output_folder)
