"""One current profile per customer, kept over a stream of purchases.

The state store remembers every purchase by its id and every customer's sums, so
a micro-batch only touches the purchases that arrived and the customers who made
them, and a copy is recognised however late it comes.  Both kinds of state are
dealt out by their own key: a customer with very many purchases has one entry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.star import attach
from starkit.plans.retail import RETAIL_STAR
from starkit.session import growing_state
from starkit.sources.files import read_if_present
from starkit.streaming.kpis import StreamFolders, fact_stream

PROFILE_SCHEMA = ("customer_key long, first_purchase date, last_purchase date, purchases long, "
                  "revenue decimal(22,2)")


def customer_profiles(purchases: DataFrame, calendar: DataFrame) -> DataFrame:
    """First and last day, number and revenue of each customer's purchases.

    Rows equal in fact_id are one purchase.  ``purchases`` may be a stream.
    """
    once = (purchases.where("customer_key IS NOT NULL").select("fact_id", "customer_key", "date_key", "revenue")
            .dropDuplicates(["fact_id"]))
    dated = attach(once, calendar, RETAIL_STAR.dimension("dim_date"), ["full_date"])
    return dated.groupBy("customer_key").agg(
        F.min("full_date").alias("first_purchase"), F.max("full_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def stream_customer_profiles(spark: SparkSession, fact_folder: str, dimensions: Mapping[str, DataFrame],
                             folders: StreamFolders, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the newly arrived purchase files and return the current profiles.

    Each micro-batch writes the profiles that it changed to a folder of its own,
    which a replay after a failure rewrites; the latest profile of a customer counts.
    """
    target = folders.result("customer_profiles")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = fact_stream(spark, fact_folder, max_files_per_trigger=max_files_per_trigger)
    with growing_state(spark):
        query = (customer_profiles(stream, dimensions["dim_date"]).writeStream.outputMode("update")
                 .foreachBatch(write)
                 .option("checkpointLocation", folders.checkpoint("customer_profiles"))
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    found = read_if_present(spark, target)
    if found is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    profile = F.struct(*[c for c in found.columns if c not in ("customer_key", "batch_id")])
    return (found.groupBy("customer_key").agg(F.max_by(profile, "batch_id").alias("profile"))
            .select("customer_key", "profile.*"))
