"""One job per published dataset or report.

Each job takes a session and the folder holding the raw tables
(``tenants``, ``web_events``, ``web_users``, ``ad_stats``), builds only the
layers it needs, and returns a DataFrame. Jobs named ``stage_`` or ``build_`` return the
table that they wrote. The run date and time come
from the session (see ``RunConfig.from_session``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.operators import (
    alerts,
    analysis,
    behaviour,
    customers,
    dashboards,
    diagnostics,
    estimates,
    industries,
    marts,
    pacing,
    portfolio,
    quality,
    reconciliation,
    sessions as session_ops,
    staging,
)
from marketlens.plans.incremental import refresh_staged_events, table_name
from marketlens.plans.layers import Layers
from marketlens.sources.sinks import write_partitioned
from marketlens.sources.tables import table_path


# registry and staging
def validate_tenant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).registry


def stage_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, publish=["staged_events"]).staged_events


def current_ad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivery of ``ad_stats`` into the stored current table and return it."""
    from marketlens.plans.deliveries import upsert_ad_deliveries
    from marketlens.sources.sinks import dataset_slug, shared_dir

    L = Layers(spark, data_dir)
    target = f"{shared_dir(spark)}/ad_deliveries_current/{dataset_slug(data_dir)}"
    return upsert_ad_deliveries(spark, L.ad_stats, target)


def stage_ad_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, publish=["staged_cost"]).staged_cost


def channel_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.channel_classification(Layers(spark, data_dir).web_events)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.user_profiles(Layers(spark, data_dir).web_events)


# sessions, conversions and marts
def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, publish=["sessions"]).sessions


def build_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, publish=["conversions"]).conversions


def daily_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, keep=[]).day_sessions


def daily_conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).day_conversions


def daily_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).day_costs


def build_campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, publish=["campaign_mart"]).mart


def build_unified_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, keep=["sessions"], publish=["unified_mart"]).unified


def campaign_daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.campaign_daily_roas(Layers(spark, data_dir).unified)


# tenant dashboard
def tenant_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return dashboards.tenant_period_totals(L.unified, L.tenants, L.cfg)


def tenant_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 days of every tenant beside the 30 days before, staged far enough back to hold both."""
    cfg = RunConfig.from_session(spark)
    L = Layers(spark, data_dir, replace(cfg, lookback_days=2 * cfg.period_days), keep=["sessions"])
    return dashboards.tenant_period_totals(L.unified, L.tenants, L.cfg)


def tenant_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return dashboards.tenant_channel_performance(L.unified, L.cfg)


def tenant_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return dashboards.tenant_daily_trend(L.unified, L.cfg)


def tenant_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return dashboards.tenant_top_campaigns(L.unified, L.cfg)


def tenant_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    u, cfg = L.unified, L.cfg
    return dashboards.tenant_dashboard(
        dashboards.tenant_period_totals(u, L.tenants, cfg),
        dashboards.tenant_channel_performance(u, cfg),
        dashboards.tenant_top_campaigns(u, cfg),
        dashboards.tenant_daily_trend(u, cfg),
        cfg,
    )


# portfolio
def tenant_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.tenant_daily_metrics(Layers(spark, data_dir).unified)


def business_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return portfolio.business_type_summary(portfolio.tenant_daily_metrics(L.unified), L.cfg)


def business_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return portfolio.business_type_daily(L.unified, L.cfg)


def business_type_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return portfolio.business_type_top_channels(L.unified, L.cfg)


def _portfolio(L: Layers) -> DataFrame:
    return portfolio.portfolio_dashboard(
        portfolio.business_type_daily(L.unified, L.cfg),
        portfolio.business_type_top_channels(L.unified, L.cfg),
        L.cfg,
    )


def portfolio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _portfolio(Layers(spark, data_dir))


# industries
def hotel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return industries.hotel_metrics(L.unified, L.cfg)


def hotel_channel_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return industries.hotel_channel_effectiveness(L.unified, L.cfg)


def beach_club_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return industries.beach_club_metrics(L.unified, L.cfg)


def restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return industries.restaurant_metrics(L.unified, L.cfg)


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return industries.campaign_effectiveness(L.unified, L.cfg)


# alerts
def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return alerts.week_over_week(L.unified, L.cfg)


def _performance_alerts(L: Layers) -> DataFrame:
    return alerts.performance_alerts(alerts.week_over_week(L.unified, L.cfg), L.thresholds)


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _performance_alerts(Layers(spark, data_dir))


def grade_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return alerts.grade_kpis(L.unified, L.thresholds, L.cfg)


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return alerts.trend_alerts(L.unified, L.cfg)


def dashboard_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return alerts.dashboard_with_alerts(_portfolio(L), _performance_alerts(L))


# analyst reports
def month_roas_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return analysis.month_roas_by_channel(L.unified, L.cfg)


def underperforming_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return analysis.underperforming_campaigns(L.unified, L.cfg)


def efficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return analysis.efficiency_score(L.unified, L.cfg)


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return analysis.growth_rate(L.unified, L.tenants, L.cfg)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each tenant's revenue changed, from a mart over the whole history so that both periods hold data."""
    L = _over_history(spark, data_dir)
    return analysis.revenue_change_drivers(L.unified.where(F.col("date") <= F.lit(L.cfg.as_of)), L.cfg)


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return analysis.market_share(L.unified, L.cfg)


# behaviour
def customer_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.customer_type_revenue(Layers(spark, data_dir).conversions)


def conversion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.conversion_lag_profile(Layers(spark, data_dir).conversions)


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.engagement_funnel(Layers(spark, data_dir, keep=[]).sessions)


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry pages lead to engaged and converting sessions."""
    L = Layers(spark, data_dir)
    return behaviour.landing_page_performance(L.sessions, behaviour.entry_pages(L.web_events, L.tenants, L.cfg))


def _known_users(L: Layers) -> DataFrame:
    return customers.events_of_known_users(L.staged_events, L.cfg)


def _over_history(spark: SparkSession, data_dir: str) -> Layers:
    cfg = RunConfig.from_session(spark)
    return Layers(spark, data_dir, cfg.over_history(cfg.as_of))


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's new customers spent in every month since, over the whole history."""
    L = _over_history(spark, data_dir)
    return customers.customer_cohort_value(_known_users(L), L.cfg)


def conversion_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users take from their first touch to their first conversion, over the whole history."""
    return customers.conversion_velocity(_known_users(_over_history(spark, data_dir)))


def device_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return behaviour.device_country_performance(L.sessions, L.conversions)


def new_customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return behaviour.new_customer_acquisition_cost(L.conversions, L.staged_cost)


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir, keep=[])
    return behaviour.hourly_traffic_profile(L.sessions, L.tenants)


# diagnostics
def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.attribution_coverage(Layers(spark, data_dir).conversions)


def unmatched_cost_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return diagnostics.unmatched_cost_campaigns(L.day_sessions, L.day_costs, L.tenants, L.cfg)


def raw_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.raw_duplicate_events(Layers(spark, data_dir).web_events)


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.currency_mix(Layers(spark, data_dir).conversions)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.repeated_transactions(Layers(spark, data_dir).conversions)


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.shared_session_ids(Layers(spark, data_dir, keep=[]).sessions)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return diagnostics.late_event_report(L.web_events, L.tenants)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return diagnostics.load_freshness(L.web_events, L.ad_stats, L.tenants, L.cfg)


# estimates
def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_users(Layers(spark, data_dir, keep=[]).sessions)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_session_duration_quantiles(Layers(spark, data_dir, keep=[]).sessions)


# quality checks
def check_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_user_id(Layers(spark, data_dir).web_users)


def check_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_first_visit(Layers(spark, data_dir).web_users)


def check_device_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_device_country(Layers(spark, data_dir).web_users)


def check_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return quality.check_event_timestamp(L.staged_events, L.cfg)


def check_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_source_medium(Layers(spark, data_dir).staged_events)


def check_session_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_session_timestamp(Layers(spark, data_dir, keep=[]).sessions)


def check_conversion_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_conversion_value(Layers(spark, data_dir).conversions)


def check_conversion_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_conversion_name(Layers(spark, data_dir).conversions)


def check_mart_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_mart_not_null(Layers(spark, data_dir).mart)


def check_mart_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_mart_unique(Layers(spark, data_dir).mart)


def quality_violations(L: Layers) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Violation rows of every check per tenant, and the tenants each applies to."""
    web = L.tenants.where("has_web")
    sourced = L.tenants.where(F.col("source_mode") != "none")
    users = L.web_users.join(web.select("property_id", "client_name"), "property_id")
    violations = {
        "check_user_id": quality.check_user_id(users),
        "check_first_visit": quality.check_first_visit(users),
        "check_device_country": quality.check_device_country(users),
        "check_event_timestamp": quality.check_event_timestamp(L.staged_events, L.cfg),
        "check_source_medium": quality.check_source_medium(L.staged_events),
        "check_session_timestamp": quality.check_session_timestamp(L.sessions),
        "check_conversion_value": quality.check_conversion_value(L.conversions),
        "check_conversion_name": quality.check_conversion_name(L.conversions),
        "check_mart_not_null": quality.check_mart_not_null(L.mart),
        "check_mart_unique": quality.check_mart_unique(L.mart),
    }
    scopes = {name: (sourced if name.startswith("check_mart") else web) for name in violations}
    return violations, scopes


def store_quality_checks(L: Layers, folder: str) -> DataFrame:
    """Write the violation rows of every check below ``folder`` and return their counts per tenant."""
    violations, scopes = quality_violations(L)
    kept = {}
    for name, rows in violations.items():
        write_partitioned(rows, f"{folder}/{name}", ["client_name"])
        kept[name] = L.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    return quality.quality_check_report(kept, scopes)


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every check per tenant, counted on the written layers."""
    L = Layers(spark, data_dir, keep=["staged_events", "sessions", "conversions", "campaign_mart"])
    return store_quality_checks(L, f"{L.folder}/quality")


# stateful jobs
def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.refresh import DailyRun

    return DailyRun(spark, data_dir).run()


def incremental_stage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored staged-event table of these inputs and return it."""
    L = Layers(spark, data_dir)
    return refresh_staged_events(spark, L.web_events, L.tenants, table_name(spark, data_dir), L.cfg)


# streaming jobs
def _stream(spark: SparkSession, data_dir: str):
    from marketlens.sources import table_path
    from marketlens.sources.sinks import dataset_slug, shared_dir
    from marketlens.streaming.staging import run_stream

    L = Layers(spark, data_dir)
    root = f"{shared_dir(spark)}/stream/{dataset_slug(data_dir)}"
    return run_stream(spark, table_path(data_dir, "web_events"), L.tenants, root)


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import staging as streaming_staging

    return streaming_staging.stream_stage_events(_stream(spark, data_dir))


def stream_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import staging as streaming_staging

    return streaming_staging.stream_session_counts(_stream(spark, data_dir))


def stream_tenant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import staging as streaming_staging

    return streaming_staging.stream_tenant_revenue(_stream(spark, data_dir))


# forecasting and attribution
def forecast_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators import forecast

    L = Layers(spark, data_dir)
    return forecast.forecast_campaign_revenue(L.unified, L.cfg)


def click_id_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators import attribution

    L = Layers(spark, data_dir)
    return attribution.click_id_cost_attribution(L.sessions, L.conversions, L.day_costs)


def multi_touch_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators import attribution

    L = Layers(spark, data_dir)
    return attribution.multi_touch_paths(L.sessions, L.conversions)


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many conversions each tenant would lose without each channel."""
    from marketlens.operators import attribution

    L = Layers(spark, data_dir)
    return attribution.channel_removal_effect(L.sessions, L.conversions)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much reported conversion revenue never reaches the campaign mart, and why."""
    L = Layers(spark, data_dir)
    return reconciliation.revenue_reconciliation(L.web_events, L.sessions, L.tenants, L.cfg)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators import attribution

    L = Layers(spark, data_dir)
    return attribution.conversion_paths(L.sessions, L.conversions)


# budgets
PACING_UNTIL = "2026-12-18"


def campaign_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of the month so far against an even pace; ``marketlens.pacingUntil`` names the last day."""
    until = dt.date.fromisoformat(spark.conf.get("marketlens.pacingUntil", PACING_UNTIL))
    layers = Layers(spark, data_dir)
    budgets = spark.read.parquet(table_path(data_dir, "campaign_budgets"))
    return pacing.campaign_pacing(staging.current_ad_deliveries(layers.ad_stats), budgets, layers.tenants, until)
