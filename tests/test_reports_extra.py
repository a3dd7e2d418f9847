"""Dashboard payloads, orderings and estimates on the sample tables."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_dashboard_payloads_equal_their_reports(spark, sample):
    dash = {r.client_name: r for r in jobs.tenant_dashboard(spark, sample).collect()}
    channels = jobs.tenant_channel_performance(spark, sample).collect()
    tops = jobs.tenant_top_campaigns(spark, sample).collect()
    trend = jobs.tenant_daily_trend(spark, sample).collect()
    for name, row in dash.items():
        ch = sorted((r for r in channels if r.client_name == name), key=lambda r: (-r.revenue, r.channel_grouping or ""))
        parsed = json.loads(row.channel_performance_json)
        if not ch:
            assert parsed is None
            continue
        assert [p["channel_grouping"] for p in parsed] == [r.channel_grouping for r in ch]
        assert all(set(p) == {"channel_grouping", "revenue", "cost", "roas", "conversion_rate"} for p in parsed)
        t = sorted((r for r in tops if r.client_name == name), key=lambda r: r.rank)
        got = json.loads(row.top_campaigns_json)
        assert (got or []) == [
            {"campaign": r.campaign, "channel_grouping": r.channel_grouping, "revenue": r.revenue, "roas": r.roas} for r in t
        ]
        days = sorted(r.date.isoformat() for r in trend if r.client_name == name)
        assert [p["date"] for p in json.loads(row.daily_trend_json) or []] == days


def test_ordered_reports_deliver_their_order(spark, sample):
    rows = jobs.performance_alerts(spark, sample).collect()
    rank = {"Revenue down >20%": 1, "Transactions down >20%": 2, "ROAS below threshold": 3, "Cost ratio too high": 4}
    keys = [(rank[r.alert_status], -r.revenue_7d, r.client_name) for r in rows]
    assert keys == sorted(keys)
    m = jobs.month_roas_by_channel(spark, sample).collect()
    keys = [(r.client_name, -r.total_revenue) for r in m]
    assert keys == sorted(keys)
    u = jobs.underperforming_campaigns(spark, sample).collect()
    assert [r.total_cost for r in u] == sorted((r.total_cost for r in u), reverse=True)
    b = jobs.business_type_summary(spark, sample).collect()
    keys = [(r.business_type, -(r.revenue_30d or 0), r.client_name) for r in b]
    assert keys == sorted(keys)


def test_estimates_within_their_bounds(spark, sample):
    sessions = jobs.build_sessions(spark, sample)
    exact = {
        (r.client_name, r.session_date, r.channel_grouping): r.n
        for r in sessions.groupBy("client_name", "session_date", "channel_grouping")
        .agg(F.countDistinct("user_pseudo_id").alias("n")).collect()
    }
    for r in jobs.approx_daily_users(spark, sample).collect():
        n = exact[(r.client_name, r.session_date, r.channel_grouping)]
        assert abs(r.users_approx - n) <= 0.05 * n
    durations = {}
    for r in sessions.where("session_duration_seconds is not null").select(
        "client_name", "channel_grouping", "session_duration_seconds"
    ).collect():
        durations.setdefault((r.client_name, r.channel_grouping), []).append(r.session_duration_seconds)
    for r in jobs.approx_session_duration_quantiles(spark, sample).collect():
        values = sorted(durations[(r.client_name, r.channel_grouping)])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol
