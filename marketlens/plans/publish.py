"""Tables for other tools: the reports of a run date, past marts, uploads and the record of runs.

All lie in a fixed place for their inputs and run date. Running a date again replaces its tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.operators import alerts, dashboards, industries, portfolio, profile_history, registry, uploads
from marketlens.plans.layers import LAYOUT, Layers
from marketlens.sources.sinks import dataset_slug, shared_dir, write_partitioned
from marketlens.sources.storage import written_at

BACKFILL_DATE = "2026-12-15"


def dashboard_reports(unified: DataFrame, tenants: DataFrame, thresholds: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    """Every dashboard report by name, built from one unified mart."""
    return {
        "tenant_dashboard": dashboards.tenant_dashboard(
            dashboards.tenant_period_totals(unified, tenants, cfg),
            dashboards.tenant_channel_performance(unified, cfg),
            dashboards.tenant_top_campaigns(unified, cfg),
            dashboards.tenant_daily_trend(unified, cfg),
            cfg,
        ),
        "business_type_summary": portfolio.business_type_summary(portfolio.tenant_daily_metrics(unified), cfg),
        "portfolio_dashboard": portfolio.portfolio_dashboard(portfolio.business_type_daily(unified, cfg), portfolio.business_type_top_channels(unified, cfg), cfg),
        "hotel_metrics": industries.hotel_metrics(unified, cfg),
        "beach_club_metrics": industries.beach_club_metrics(unified, cfg),
        "restaurant_metrics": industries.restaurant_metrics(unified, cfg),
        "performance_alerts": alerts.performance_alerts(alerts.week_over_week(unified, cfg), thresholds),
    }


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the unified mart, then every dashboard report built from it; the rows of each stored table."""
    L = Layers(spark, data_dir, publish=["unified_mart"])
    tables = {"unified_mart": L.unified}
    for name, report in dashboard_reports(L.unified, L.tenants, L.thresholds, L.cfg).items():
        report.write.mode("overwrite").parquet(f"{L.published}/{name}")
        tables[name] = spark.read.schema(report.schema).parquet(f"{L.published}/{name}")
    counts = [(name, table.count()) for name, table in tables.items()]
    return spark.createDataFrame(counts, "report string, row_count long")


def backfill_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified mart as a run on a past date would have made it from the whole history before.

    ``marketlens.backfillDate`` names the date. No event or spend of a later day has any effect, and
    since conversions are numbered over all earlier days, customers can be reactivated.
    """
    until = dt.date.fromisoformat(spark.conf.get("marketlens.backfillDate", BACKFILL_DATE))
    L = Layers(spark, data_dir, RunConfig.from_session(spark).over_history(until), keep=["sessions"])
    mart = L.unified.where(F.col("date") <= F.lit(until))
    path = f"{L.published}/history_mart"
    write_partitioned(mart, path, *LAYOUT["unified_mart"])
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def click_conversion_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions with the ad click that led to them, one stored table per ad account."""
    L = Layers(spark, data_dir)
    rows = uploads.click_conversion_upload(L.conversions, L.staged_events, L.tenants)
    path = f"{L.published}/click_conversion_upload"
    write_partitioned(rows, path, ["customer_id"], ["conversion_time"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def tenant_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tenants the run date served, kept beside the records of other dates."""
    L = Layers(spark, data_dir)
    record = registry.tenant_run_record(L.registry, L.staged_events, L.staged_cost, L.cfg)
    path = f"{shared_dir(spark)}/run_records/{dataset_slug(data_dir)}"
    record.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    return spark.read.schema(record.schema).parquet(path).where(F.col("run_date") == F.lit(L.cfg.as_of)).select(*record.columns)


def merge_user_profiles(spark: SparkSession, snapshots: DataFrame, folder: str) -> DataFrame:
    """Merge ``snapshots`` into the profile history kept in ``folder`` and return the stored history.

    Two copies take turns: a merge reads the newer one and replaces the older, so a merge that stops
    leaves the history as it was.
    """
    copies = [f"{folder}/{name}" for name in ("even", "odd")]
    older, newer = sorted(copies, key=lambda path: written_at(spark, path))
    history = spark.read.parquet(newer) if written_at(spark, newer) else None
    merged = profile_history.merge_profiles(history, snapshots)
    merged.write.mode("overwrite").parquet(older)
    return spark.read.schema(merged.schema).parquet(older).select(*profile_history.HISTORY_COLUMNS)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's device and country over time, kept as a table that further snapshots are merged into."""
    return merge_user_profiles(spark, Layers(spark, data_dir).web_users, f"{shared_dir(spark)}/user_profile_history/{dataset_slug(data_dir)}")
