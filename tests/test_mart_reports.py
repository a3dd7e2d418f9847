"""Every report on the unified mart, with its values worked out by hand.

The mart has rows on both sides of each window's borders (D-7, D-30, D-31, D-60, D-61, D-90,
D-91), ties, missing campaigns and rows without cost. All values are made up for the tests.
"""

import datetime as dt
import json

import pytest

from compare import check
from marketlens.config import RunConfig
from marketlens.operators import alerts, analysis, dashboards, industries, marts, portfolio, quality, registry

CFG = RunConfig()
FIELDS = "client_name date channel_grouping campaign users sessions bounces transactions revenue cost clicks impressions leads new_customer_revenue avg_minutes_to_conversion"
TYPES = "string date string string long long long double double double long long long double double"
TYPE_OF = {"h": "hotel", "g": "hotel", "b": "beach_club", "r": "restaurant"}
ADS, MAIL, FOUND = "Google Ads", "Email", "Organic Search"
ROWS = [
    ("h", "2026-12-31", ADS, "a", 8, 10, 5, 2, 200, 50, 20, 400, 0, 100, 120),
    ("h", "2026-12-24", ADS, "a", 15, 20, 10, 1, 100, 100, 10, 100, 0, 0, 60),
    ("h", "2026-12-23", MAIL, "b", 5, 5, 1, 2, 400, 0, 0, 0, 0, 400, None),
    ("h", "2026-12-01", FOUND, None, 10, 10, 4, 0, 0, 0, 0, 0, 0, 0, None),
    ("h", "2026-11-30", ADS, "a", 9, 10, 0, 1, 300, 100, 5, 50, 0, 0, None),
    ("h", "2026-11-01", ADS, "a", 25, 30, 0, 3, 500, 150, 5, 50, 0, 0, None),
    ("h", "2026-10-31", ADS, "a", 90, 99, 0, 9, 999, 99, 9, 90, 0, 0, None),
    ("h", "2026-10-02", ADS, "a", 9, 10, 0, 1, 50, 50, 1, 10, 0, 0, None),
    ("h", "2026-10-01", ADS, "a", 7, 7, 0, 7, 7000, 7, 7, 7, 0, 0, None),
    ("g", "2026-12-30", MAIL, "x", 9, 10, 0, 3, 300, 0, 0, 0, 0, 0, None),
    ("g", "2026-12-31", MAIL, "w", 9, 10, 0, 0, 300, 0, 0, 0, 0, 0, None),
    ("b", "2026-12-26", ADS, "c", 9, 10, 0, 4, 800, 100, 5, 50, 2, 0, None),
    ("b", "2026-12-25", ADS, "c", 9, 20, 0, 2, 100, 100, 5, 50, 0, 0, None),
    ("b", "2026-11-28", MAIL, "d", 9, 10, 0, 1, 500, 0, 0, 0, 1, 0, None),
    ("r", "2026-12-30", ADS, "p", 0, 0, 0, 3, 90, 60, 30, 300, 0, 0, None),
    ("r", "2026-12-24", ADS, "p", 0, 0, 0, 2, 30, 60, 20, 100, 0, 0, None),
    ("r", "2026-12-24", ADS, "q", 0, 0, 0, 0, 0, 100, 10, 100, 0, 0, None),
    ("r", "2026-12-17", ADS, "p", 0, 0, 0, 0, 0, 100, 10, 200, 0, 0, None),
]


@pytest.fixture(scope="module")
def unified(spark):
    def value(kind, x):
        return None if x is None else dt.date.fromisoformat(x) if kind == "date" else float(x) if kind == "double" else x

    names, kinds = FIELDS.split(), TYPES.split()
    rows = []
    for row in ROWS:
        r = dict(zip(names, row))
        rate = r["transactions"] / (r["clicks"] if r["client_name"] == "r" else r["sessions"])
        rows.append((*map(value, kinds, row), TYPE_OF[r["client_name"]], rate))
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds)) + ", business_type string, conversion_rate double"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def tenants(spark):
    """``e`` has sources but no rows, ``n`` has no source."""
    return spark.createDataFrame([(c, "full") for c in "hgbre"] + [("n", "none")], "client_name string, source_mode string")


def only(df, client):
    return df.where(f"client_name = '{client}'")


TOTALS = "revenue_30d revenue_prev_30d cost_30d cost_prev_30d transactions_30d transactions_prev_30d sessions_30d sessions_prev_30d users_30d users_prev_30d"


def test_period_totals_and_growth(unified, tenants):
    none = (None,) * 10
    totals = dashboards.tenant_period_totals(unified, tenants, CFG)
    check(totals, "client_name", TOTALS, {
        "h": (700, 800, 150, 250, 5, 4, 45, 40, 38, 34), "g": (600, None, 0, None, 3, None, 20, None, 18, None),
        "b": (900, 500, 200, 0, 6, 1, 30, 10, 18, 9), "r": (120, None, 320, None, 5, None, 0, None, 0, None), "e": none})
    ratios = "roas_30d roas_prev_30d conversion_rate_30d conversion_rate_prev_30d aov_30d aov_prev_30d"
    check(only(totals, "h"), "client_name", ratios, {"h": (700 / 150, 3.2, 5 / 45, 0.1, 140.0, 200.0)})
    growth = analysis.growth_rate(unified, tenants, CFG)
    assert growth.count() == 20
    check(only(growth, "h"), "measure", "current_value previous_value growth_rate", {
        "revenue": (700, 800, -0.125), "cost": (150, 250, -0.4), "transactions": (5, 4, 0.25), "sessions": (45, 40, 0.125)})
    check(only(growth, "b").where("measure = 'cost'"), "measure", "growth_rate", {"cost": (None,)})


def test_channels_days_and_campaigns_of_a_tenant(unified):
    check(only(dashboards.tenant_channel_performance(unified, CFG), "h"), "channel_grouping", "revenue cost transactions sessions roas conversion_rate", {
        ADS: (300, 150, 3, 30, 2.0, 0.1), MAIL: (400, 0, 2, 5, None, 0.4), FOUND: (0, 0, 0, 10, None, 0.0)})
    check(only(dashboards.tenant_daily_trend(unified, CFG), "h"), "date", "daily_revenue daily_cost daily_transactions daily_roas", {
        "2026-12-31": (200, 50, 2, 4.0), "2026-12-24": (100, 100, 1, 1.0), "2026-12-23": (400, 0, 2, None), "2026-12-01": (0, 0, 0, None)})
    top = dashboards.tenant_top_campaigns(unified, CFG)
    columns = "rank channel_grouping revenue cost transactions roas"
    check(only(top, "h"), "campaign", columns, {"b": (1, MAIL, 400, 0, 2, None), "a": (2, ADS, 300, 150, 3, 2.0)})
    check(only(top, "g"), "campaign", "rank revenue", {"w": (1, 300), "x": (2, 300)})
    assert {(r.client_name, r.campaign) for r in dashboards.tenant_top_campaigns(unified, CFG, k=1).collect()} == {("h", "b"), ("g", "w"), ("b", "c"), ("r", "p")}
    check(marts.campaign_daily_roas(unified).where("client_name = 'r' AND date = '2026-12-24'"), "campaign", "revenue cost transactions roas", {"p": (30, 60, 2, 0.5), "q": (0, 100, 0, 0.0)})


def test_tenant_dashboard(unified, tenants):
    parts = [f(unified, CFG) for f in (dashboards.tenant_channel_performance, dashboards.tenant_top_campaigns, dashboards.tenant_daily_trend)]
    board = dashboards.tenant_dashboard(dashboards.tenant_period_totals(unified, tenants, CFG), *parts, CFG)
    columns = "report_date revenue_30d revenue_change cost_change roas_change transactions_30d conversion_rate_30d aov_30d"
    check(only(board, "h"), "client_name", columns, {"h": (CFG.as_of, 700, -0.125, -0.4, 700 / 150 - 3.2, 5, 5 / 45, 140.0)})
    rows = {r.client_name: r for r in board.collect()}
    assert rows.keys() == set("hgbre")
    assert json.loads(rows["g"].top_campaigns_json) == [
        {"campaign": c, "channel_grouping": MAIL, "revenue": 300.0, "roas": None} for c in ("w", "x")]
    assert [c["channel_grouping"] for c in json.loads(rows["h"].channel_performance_json)] == [MAIL, ADS, FOUND]
    assert json.loads(rows["e"].daily_trend_json) is None


def test_business_types(unified):
    daily = portfolio.tenant_daily_metrics(unified)
    assert daily.count() == 17
    check(daily.where("client_name = 'r' AND date = '2026-12-24'"), "client_name", "revenue transactions cost clicks impressions roas avg_cpc ctr conversion_rate", {
        "r": (30, 2, 160, 30, 200, 0.1875, 160 / 30, 0.15, None)})
    check(daily.where("client_name = 'h' AND date = '2026-12-31'"), "client_name", "users sessions bounces bounce_rate conversion_rate avg_order_value", {"h": (8, 10, 5, 0.5, 0.2, 100.0)})
    summary = portfolio.business_type_summary(daily, CFG)
    assert [r.client_name for r in summary.collect()] == ["b", "h", "g", "r"]
    # Conversion rates are means of days, ROAS is a ratio of sums.
    check(summary.where("business_type = 'hotel'"), "client_name", "revenue_30d revenue_prev_30d conversion_rate_30d conversion_rate_prev_30d roas_30d revenue_change transactions_change conversion_rate_change roas_change", {
        "h": (700, 800, 0.1625, 0.1, 700 / 150, -0.125, 0.25, 0.0625, 700 / 150 - 3.2), "g": (600, None, 0.15, None, None, None, None, None, None)})
    by_day = portfolio.business_type_daily(unified, CFG)
    hotels = by_day.where("business_type = 'hotel'")
    assert hotels.count() == 9 and hotels.where("date < '2026-10-02'").count() == 0
    check(hotels.where("date >= '2026-12-30'"), "date", "users sessions revenue transactions cost roas conversion_rate avg_order_value active_clients", {
        "2026-12-31": (17, 20, 500, 2, 50, 10.0, 0.1, 250.0, 2), "2026-12-30": (9, 10, 300, 3, 0, None, 0.3, 100.0, 1)})
    top = portfolio.business_type_top_channels(unified, CFG, k=2)
    check(top.where("business_type = 'hotel'"), "rank", "channel_grouping channel_revenue channel_roas", {1: (MAIL, 1000, None), 2: (ADS, 300, 2.0)})
    board = portfolio.portfolio_dashboard(by_day, top, CFG)
    check(board.where("business_type = 'hotel'"), "business_type", "revenue_30d cost_30d transactions_30d avg_conversion_rate_30d avg_roas_30d avg_active_clients", {"hotel": (1300, 150, 8, 0.17, 5.5, 1.2)})
    assert {r.business_type: [c.channel_grouping for c in r.top_channels] for r in board.collect()} == {"hotel": [MAIL, ADS], "beach_club": [ADS], "restaurant": [ADS]}


def test_hotels(unified):
    roas = 2149 / 549  # of all Google Ads rows from D-90 on
    check(industries.hotel_channel_effectiveness(unified, CFG), "client_name channel_grouping", "total_bookings total_revenue avg_booking_rate avg_booking_value channel_roas", {
        ("h", ADS): (17, 2149, (0.2 + 0.05 + 0.1 + 0.1 + 1 / 11 + 0.1) / 6, (100 + 100 + 300 + 500 / 3 + 111 + 50) / 6, roas)})
    rows = industries.hotel_metrics(unified, CFG)
    assert rows.count() == 10
    columns = "bookings unique_visitors avg_booking_value booking_rate new_guest_revenue_ratio roas avg_hours_to_booking typical_bookings_for_day channel_specific_roas"
    check(only(rows, "h").where("date >= '2026-12-23'"), "date", columns, {
        "2026-12-31": (2, 8, 100.0, 0.2, 0.5, 4.0, 2.0, 1.5, roas),
        "2026-12-24": (1, 15, 100.0, 0.05, 0.0, 1.0, 1.0, 1.5, roas),
        "2026-12-23": (2, 5, 200.0, 0.4, 1.0, None, None, 2.0, None)})


def test_beach_clubs(unified):
    columns = "reservations avg_spend_per_visit upgrade_rate month day_of_week day_type typical_monthly_reservations typical_monthly_upgrade_rate typical_spend_for_day_type"
    check(industries.beach_club_metrics(unified, CFG), "date", columns, {
        "2026-12-26": (4, 200.0, 0.5, 12, 7, "Weekend", 3.0, 0.25, 350.0),
        "2026-12-25": (2, 50.0, 0.0, 12, 6, "Weekday", 3.0, 0.25, 50.0),
        "2026-11-28": (1, 500.0, 1.0, 11, 7, "Weekend", 1.0, 1.0, 350.0)})


def test_restaurants(unified):
    # q costs exactly 100, which is not over 100.
    check(industries.campaign_effectiveness(unified, CFG), "campaign", "total_clicks total_impressions total_cost avg_ctr avg_cpc conversion_rate", {
        "p": (60, 600, 220, 0.35 / 3, 5.0, 5 / 60)})
    columns = "conversions ctr cpc cost_per_conversion roas day_of_week hour_of_day campaign_avg_ctr campaign_conversion_rate typical_clicks_for_day"
    check(industries.restaurant_metrics(unified, CFG), "date campaign", columns, {
        ("2026-12-30", "p"): (3, 0.1, 2.0, 20.0, 1.5, 4, 6, 0.35 / 3, 5 / 60, 30.0),
        ("2026-12-24", "p"): (2, 0.2, 3.0, 30.0, 0.5, 5, 6, 0.35 / 3, 5 / 60, 40 / 3),
        ("2026-12-24", "q"): (0, 0.1, 10.0, None, 0.0, 5, 6, None, None, 40 / 3),
        ("2026-12-17", "p"): (0, 0.05, 10.0, None, 0.0, 5, 6, 0.35 / 3, 5 / 60, 40 / 3)})


def test_weeks_and_alerts(spark, unified):
    weeks = alerts.week_over_week(unified, CFG)
    columns = "revenue_7d cost_7d transactions_7d revenue_prev_7d cost_prev_7d transactions_prev_7d avg_roas_30d avg_conversion_rate_30d"
    check(weeks, "client_name", columns, {
        "h": (300, 150, 3, 400, 0, 2, 2.5, 0.1625), "g": (600, 0, 3, 0, 0, 0, None, 0.15),
        "b": (900, 200, 6, 0, 0, 0, 4.5, 0.25), "r": (120, 220, 5, 0, 100, 0, 0.5, 0.05)})
    check(alerts.trend_alerts(unified, CFG), "client_name alert_type", "current_value previous_value relative_change", {
        ("r", "Cost spike"): (220.0, 100.0, 1.2), ("h", "Conversion rate drop"): (0.1, 0.4, -0.75)})
    limits = registry.metric_definitions(spark)
    grades = {(r.client_name, r.metric_name): r.grade for r in alerts.grade_kpis(unified, limits, CFG).collect()}
    assert grades == {
        ("h", "conversion_rate"): "Good", ("h", "avg_order_value"): "Alert", ("h", "roas"): "Good", ("h", "cost_per_acquisition"): "Good",
        ("g", "conversion_rate"): "Good", ("g", "avg_order_value"): "Alert", ("g", "roas"): None, ("g", "cost_per_acquisition"): "Good",
        ("b", "conversion_rate"): "Good", ("b", "avg_order_value"): "Alert", ("b", "roas"): "Warning", ("b", "cost_per_acquisition"): "Good",
        ("r", "ctr"): "Good", ("r", "avg_cpc"): "Good"}
    found = alerts.performance_alerts(weeks, limits)
    board = portfolio.portfolio_dashboard(portfolio.business_type_daily(unified, CFG), portfolio.business_type_top_channels(unified, CFG), CFG)
    check(alerts.dashboard_with_alerts(board, found), "business_type", "revenue_30d cost_30d avg_roas_30d client_name alert_status revenue_7d", {
        "hotel": (1300, 150, 5.5, "h", "Revenue down >20%", 300), "beach_club": (900, 200, 4.5, None, None, None),
        "restaurant": (120, 320, (1.5 + 0.1875 + 0) / 3, "r", "Cost ratio too high", 120)})


def test_analyst_reports(unified):
    # The calendar month of the run date, not the 30 days before it: 30 November stays out, the month's later days count.
    month = analysis.month_roas_by_channel(unified, CFG.with_as_of(dt.date(2026, 12, 15)))
    check(only(month, "h"), "channel_grouping", "total_revenue total_cost roas", {MAIL: (400, 0, None), ADS: (300, 150, 2.0), FOUND: (0, 0, None)})
    assert [r.channel_grouping for r in only(month, "h").collect()] == [MAIL, ADS, FOUND]
    weak = analysis.underperforming_campaigns(unified, CFG, min_cost=50.0)
    assert [(r.client_name, r.campaign, r.total_cost, r.total_revenue) for r in weak.collect()] == [("r", "p", 220, 120), ("h", "a", 100, 100), ("r", "q", 100, 0)]
    assert analysis.underperforming_campaigns(unified, CFG).count() == 0
    check(only(analysis.efficiency_score(unified, CFG), "h"), "channel_grouping", "roas conversion_rate efficiency_score", {
        ADS: (2.0, 0.1, 0.2), MAIL: (None, 0.4, None), FOUND: (None, 0.0, None)})
    check(analysis.market_share(unified, CFG).where("business_type = 'hotel'"), "client_name", "client_revenue business_type_revenue market_share", {
        "h": (700, 1300, 700 / 1300), "g": (600, 1300, 600 / 1300)})


def test_mart_checks_and_stacking(spark):
    names = [c for c in marts.MART_COLUMNS if c != "client_name"]
    schema = "client_name string, " + ", ".join(f"{c} {'date' if c == 'date' else 'timestamp' if c == '_loaded_at' else 'string' if c in ('channel_grouping', 'source', 'medium', 'campaign') else 'double'}" for c in names)
    row = lambda client, **given: (client, *(given.get(c) for c in names))
    day = dt.date(2026, 12, 1)
    mart = spark.createDataFrame([
        row("a", date=day, channel_grouping="Email", source="s"), row("a", date=day, channel_grouping="Email", source="s"),
        row("b", date=day, channel_grouping="Email", source="s"), row("b", date=day, channel_grouping="Email", source="t"),
        row("b", date=day), row("b", channel_grouping="Other", revenue=5.0)], schema)
    check(quality.check_mart_unique(mart), "client_name date source", "occurrences medium", {("a", "2026-12-01", "s"): (2, None)})
    check(quality.check_mart_not_null(mart), "client_name channel_grouping", "date revenue", {("b", None): (day, None), ("b", "Other"): (None, 5.0)})
    types = spark.createDataFrame([("a", "hotel"), ("b", "restaurant"), ("c", "hotel")], "client_name string, business_type string")
    stacked = marts.build_unified_mart(mart, types, CFG)
    assert sorted((r.client_name, r.business_type) for r in stacked.collect()) == [("a", "hotel")] * 2 + [("b", "restaurant")] * 4
