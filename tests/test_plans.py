"""Plan properties: filters reach the scan, nested columns are pruned, and no
Python UDF, cartesian product or nested-loop join appears."""

import os

import pytest

from marketlens.operators import quality
from marketlens.plans import jobs
from marketlens.plans.layers import Layers

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
LAZY = [
    "stage_web_events", "build_sessions", "daily_session_rollup", "build_campaign_mart", "build_unified_mart",
    "tenant_dashboard", "portfolio_dashboard", "hotel_metrics", "restaurant_metrics", "performance_alerts",
    "grade_kpis", "device_country_performance", "unmatched_cost_campaigns", "user_profiles",
    "raw_duplicate_events", "late_event_report", "load_freshness", "forecast_campaign_revenue",
    "click_id_cost_attribution", "multi_touch_paths", "conversion_paths",
    "build_conversions", "engagement_funnel", "approx_daily_users",
]


def plan_text(df):
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def sample(data_root, spark, monkeypatch):
    """The sample folder, with nothing stored in between, so that plans reach back to the raw tables."""
    monkeypatch.setattr(Layers, "store", lambda self, name, df: df)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df)
    return os.path.join(data_root, "sf0.001")


def test_reports_read_the_raw_events_at_most_twice(spark, data_root):
    L = Layers(spark, os.path.join(data_root, "sf0.001"))
    assert plan_text(L.unified).count("web_events") == 0
    for table in (L.sessions, L.unified):
        assert L.folder in table.inputFiles()[0]
    assert plan_text(L.conversions).count("web_events") == 0  # numbered rows are stored


@pytest.mark.parametrize("name", LAZY)
def test_no_python_or_cartesian_work(spark, sample, name):
    text = plan_text(getattr(jobs, name)(spark, sample))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_quality_counts_need_no_python_or_cartesian_work(spark, sample):
    text = plan_text(quality.quality_check_report(*jobs.quality_violations(Layers(spark, sample))))
    assert not [word for word in FORBIDDEN if word in text]


def test_staging_scan_is_pruned_and_filtered(spark, sample):
    text = plan_text(jobs.stage_web_events(spark, sample))
    assert "GreaterThanOrEqual(shard,20261201)" in text
    # nested pruning: only the used fields of geo and device are read
    assert "geo:struct<country:string>" in text and "device:struct<category:string>" in text
    assert "float_value" not in text


def test_ad_cost_date_filter_reaches_the_scan(spark, sample):
    text = plan_text(jobs.stage_ad_cost(spark, sample))
    assert "GreaterThanOrEqual(segments_date,2026-12-01)" in text
