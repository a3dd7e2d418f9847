"""Continuous staging of the event export, with intraday rows retracted once
a day's daily shard lands, and live per-tenant tallies on top.

The stream reads the export as files with a declared schema. Each micro-batch
(``foreachBatch``) writes only its own rows, into a folder named by the batch:

* the staged events;
* what the tallies need of them: each session's earliest event, and conversion counts and
  revenue per conversion date and transaction id;
* the days that it holds, and whether they come from a daily shard.

Readers drop the intraday rows of days for which any batch has a daily shard. So
the result depends only on the rows seen, not on their order or on how they were
cut into batches. A batch that is stopped and replayed replaces its own folder and
touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import CONVERSION_EVENT_NAMES
from marketlens.functions import broadcast_if_small, shard_is_daily, to_utc_date
from marketlens.operators import staging
from marketlens.sources import WEB_EVENTS_SCHEMA
from marketlens.sources.sinks import stored
from marketlens.sources.storage import is_file, path_exists

STREAM_STAGED_COLUMNS = [*staging.STAGED_EVENT_COLUMNS, "shard"]
DAY = ["client_name", "event_date"]
TABLES = {
    "days": "client_name string, event_date string, daily boolean",
    "staged": "client_name string, event_timestamp bigint, event_date string, event_date_parsed date, event_name string, user_pseudo_id string, "
    "session_id bigint, source string, medium string, campaign string, revenue double, currency string, transaction_id string, gclid string, "
    "country string, device_category string, shard string, daily boolean",
    "sessions": "client_name string, event_date string, daily boolean, user_pseudo_id string, session_id bigint, start bigint",
    "revenue": "client_name string, event_date string, daily boolean, conversion_date date, transaction_id string, conversions bigint, revenue double",
}


def session_fragments(rows: DataFrame) -> DataFrame:
    """Earliest event of every session within each day and kind of shard."""
    keyed = rows.where(F.col("session_id").isNotNull())
    return keyed.groupBy(*DAY, "daily", "user_pseudo_id", "session_id").agg(F.min("event_timestamp").alias("start"))


def revenue_fragments(rows: DataFrame) -> DataFrame:
    """Conversion counts and revenue per day, kind of shard, conversion date and transaction id."""
    conversions = rows.where(F.col("event_name").isin(*CONVERSION_EVENT_NAMES))
    return conversions.groupBy(*DAY, "daily", to_utc_date("event_timestamp").alias("conversion_date"), "transaction_id").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue")
    )


class StreamStager:
    """Owns the stream's checkpoint and tables under ``root``."""

    def __init__(self, spark: SparkSession, tenants: DataFrame, root: str):
        self.spark = spark
        self.tenants = tenants
        self.root = root

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        columns = [part.split()[0] for part in TABLES[name].split(", ")]
        df.select(*columns).write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = staging.attach_tenants(staging.flatten_events(batch), self.tenants).withColumn("daily", shard_is_daily("shard"))
        rows = stored(rows.select(*STREAM_STAGED_COLUMNS, "daily"))
        self.write("days", batch_id, rows.select(*DAY, "daily").distinct().coalesce(1))
        self.write("staged", batch_id, rows)
        self.write("sessions", batch_id, session_fragments(rows))
        self.write("revenue", batch_id, revenue_fragments(rows))

    def run(self, events_path: str, files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (resumable from the checkpoint)."""
        reader = self.spark.readStream.schema(WEB_EVENTS_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if is_file(self.spark, events_path):
            # A single-file export: watch its folder for that file name.
            directory, _, name = events_path.rpartition("/")
            stream = reader.option("pathGlobFilter", name).parquet(directory)
        else:
            stream = reader.parquet(events_path)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def table(self, name: str) -> DataFrame:
        """All batches of a table, as it was written."""
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{name}").drop("batch")

    def current(self, name: str) -> DataFrame:
        """A table without the intraday rows of days that have a daily shard.

        Those days are a small set (tenants x days), and an anti join needs no tenant-day in one place.
        """
        with_daily = broadcast_if_small(self.table("days").where("daily").select(*DAY).distinct())
        rows = self.table(name)
        return rows.where("daily").unionByName(rows.where("NOT daily").join(with_daily, DAY, "left_anti"))


def run_stream(spark: SparkSession, events_path: str, tenants: DataFrame, root: str) -> StreamStager:
    stager = StreamStager(spark, tenants, root)
    stager.run(events_path)
    return stager


def stream_stage_events(stager: StreamStager) -> DataFrame:
    """The continuously staged events (daily rows, or intraday rows of days without a daily shard)."""
    return stager.current("staged").select(*STREAM_STAGED_COLUMNS)


def stream_session_counts(stager: StreamStager) -> DataFrame:
    """Live sessions and users per tenant and session date."""
    sessions = stager.current("sessions").groupBy("client_name", "user_pseudo_id", "session_id").agg(F.min("start").alias("_start"))
    return sessions.groupBy("client_name", to_utc_date("_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_pseudo_id").alias("users")
    )


def stream_tenant_revenue(stager: StreamStager) -> DataFrame:
    """Live conversions, transactions and revenue per tenant and conversion date."""
    return stager.current("revenue").groupBy("client_name", "conversion_date").agg(
        F.sum("conversions").alias("conversions"), F.countDistinct("transaction_id").alias("transactions"), F.sum("revenue").alias("revenue")
    )
