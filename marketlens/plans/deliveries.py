"""The current ad-statistics table, maintained by upserts keyed by account-day.

The table is partitioned by ``segments_date``. An upsert reads only the
stored partitions of the dates its batch touches, merges them with the
batch (latest delivery per account-day wins; a re-sent delivery replaces
its stored copy), checkpoints the merge into the shared folder and
rewrites just those date partitions. Rerunning a batch, or resuming after a
stop, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import broadcast_if_small
from marketlens.operators.staging import merge_ad_deliveries
from marketlens.sources import AD_STATS_SCHEMA
from marketlens.sources.sinks import shared_dir
from marketlens.sources.storage import path_exists


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    if not path_exists(spark, target):
        return None
    return spark.read.schema(AD_STATS_SCHEMA).parquet(target).select(*AD_STATS_SCHEMA.names)


def upsert_ad_deliveries(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Merge ``incoming`` deliveries into the current table at ``target``; return the table."""
    shared_dir(spark)
    incoming = incoming.select(*AD_STATS_SCHEMA.names).checkpoint(eager=True)
    current = read_current(spark, target)
    if current is not None:
        days = broadcast_if_small(incoming.select("segments_date").distinct())
        current = current.join(days, "segments_date", "left_semi")
    merged = merge_ad_deliveries(current, incoming).checkpoint(eager=True)
    (
        merged.repartitionByRange("segments_date", "customer_id", "campaign_id")
        .sortWithinPartitions("segments_date", "customer_id", "campaign_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("segments_date")
        .parquet(target)
    )
    return read_current(spark, target)


