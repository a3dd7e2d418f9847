"""The layers of one run over one set of input tables.

Each property is a DataFrame built once per ``Layers`` object. Sessions and the unified
mart are written to the shared folder, under a name that stands for the inputs, their
state and the run's settings. Every report of the same run reads them there; changed inputs lead to
new tables. Other layers stay lazy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import RunConfig
from marketlens.functions.joins import BROADCAST_MAX_ROWS
from marketlens.operators import conversions, marts, registry, sessions, staging
from marketlens.sources import read_ad_stats, read_tenants, read_web_events, read_web_users
from marketlens.sources.sinks import dataset_slug, published_dir, shared_dir, write_partitioned
from marketlens.sources.storage import input_version, path_exists
from marketlens.sources.tables import table_path

# dataset -> (partition columns, clustering columns), in dependency order.
LAYOUT = {
    "staged_events": (["client_name", "event_date_parsed"], ["event_name", "user_pseudo_id"]),
    "staged_cost": (["client_name", "date"], ["campaign_name"]),
    "sessions": (["client_name", "session_date"], ["source", "medium", "campaign"]),
    "conversions": (["client_name", "conversion_date"], ["conversion_type", "source", "medium"]),
    "campaign_mart": (["client_name", "date"], ["channel_grouping", "campaign"]),
    "unified_mart": (["date"], ["business_type", "client_name", "channel_grouping"]),
}
SHARED = ("sessions", "unified_mart")


def prepare_session(spark: SparkSession) -> None:
    """Session settings the pipeline relies on: UTC dates and times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Layers:
    """``keep`` names the layers that are written once and read by every query of the same run.

    Those in ``publish`` are written as tables for other tools, partitioned as ``LAYOUT`` says; each run of a
    date replaces them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cfg: RunConfig | None = None,
        keep: Iterable[str] = SHARED,
        publish: Iterable[str] = (),
    ):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg or RunConfig.from_session(spark)
        self.keep, self.publish = set(keep), set(publish)

    @cached_property
    def folder(self) -> str:
        versions = [input_version(self.spark, table_path(self.data_dir, name)) for name in ("tenants", "web_events", "ad_stats")]
        settings = [str(getattr(self.cfg, f.name)) for f in fields(self.cfg) if f.name != "load_time"]
        return f"{shared_dir(self.spark)}/layers/{dataset_slug(self.data_dir, *versions, *settings)}"

    @cached_property
    def published(self) -> str:
        return published_dir(self.spark, self.data_dir, self.cfg.as_of)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """The layer as a written table if it is to be kept or published, else ``df`` itself."""
        if name in self.publish:
            path = f"{self.published}/{name}"
            write_partitioned(df, path, *LAYOUT[name])
        elif name in self.keep:
            path = f"{self.folder}/{name}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                df.write.mode("overwrite").parquet(path)
        else:
            return df
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    # raw inputs
    @cached_property
    def raw_tenants(self) -> DataFrame:
        return read_tenants(self.spark, self.data_dir)

    @cached_property
    def web_events(self) -> DataFrame:
        return read_web_events(self.spark, self.data_dir)

    @cached_property
    def web_users(self) -> DataFrame:
        return read_web_users(self.spark, self.data_dir)

    @cached_property
    def ad_stats(self) -> DataFrame:
        return read_ad_stats(self.spark, self.data_dir)

    # registry
    @cached_property
    def registry(self) -> DataFrame:
        return registry.validate_tenant_registry(self.raw_tenants)

    @cached_property
    def tenants(self) -> DataFrame:
        """Valid tenants with settings, flags and source mode.

        The registry is validated once per run. When it is within the
        broadcast bound it is kept as a small in-memory table, so every
        join against it is a broadcast and no branch rescans the file.
        """
        active = registry.active_tenants(self.raw_tenants)
        rows = active.limit(BROADCAST_MAX_ROWS + 1).collect()
        if len(rows) > BROADCAST_MAX_ROWS:
            return active
        # The LIMIT keeps every row (it equals the count just taken) and lets
        # the optimizer prove the bound, so later size checks run no job.
        return self.spark.createDataFrame(rows, active.schema).limit(len(rows))

    @cached_property
    def thresholds(self) -> DataFrame:
        return registry.metric_definitions(self.spark)

    # staging
    @cached_property
    def staged_events(self) -> DataFrame:
        return self.store("staged_events", staging.stage_web_events(self.web_events, self.tenants, self.cfg))

    @cached_property
    def current_ads(self) -> DataFrame:
        return staging.current_ad_deliveries(self.ad_stats)

    @cached_property
    def staged_cost(self) -> DataFrame:
        return self.store("staged_cost", staging.stage_ad_cost(self.current_ads, self.tenants, self.cfg))

    # intermediate
    @cached_property
    def sessions(self) -> DataFrame:
        return self.store("sessions", sessions.build_sessions(self.staged_events, self.tenants, self.cfg))

    @cached_property
    def conversions(self) -> DataFrame:
        return self.store("conversions", conversions.build_conversions(self.staged_events, self.sessions, self.cfg))

    # marts
    @cached_property
    def day_sessions(self) -> DataFrame:
        return marts.daily_sessions(self.sessions)

    @cached_property
    def day_conversions(self) -> DataFrame:
        return marts.daily_conversions(self.conversions)

    @cached_property
    def day_costs(self) -> DataFrame:
        return marts.daily_costs(self.staged_cost)

    @cached_property
    def mart(self) -> DataFrame:
        mart = marts.build_campaign_mart(
            self.day_sessions, self.day_conversions, self.day_costs, self.tenants, self.cfg
        )
        return self.store("campaign_mart", mart)

    @cached_property
    def unified(self) -> DataFrame:
        return self.store("unified_mart", marts.build_unified_mart(self.mart, self.tenants, self.cfg))
