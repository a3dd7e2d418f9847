"""Reports on sessions and conversions, with their values worked out by hand (all of them made up)."""

import datetime as dt

import pytest

from compare import check
from marketlens.operators import behaviour, quality

DAY, NEXT = dt.date(2026, 12, 5), dt.date(2026, 12, 6)
EVENING = int(dt.datetime(2026, 12, 5, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(
        [
            ("t", "u1", 1, EVENING, DAY, "Email", "mobile", "Spain", 1, 1, 50.0, 0, 3),
            ("t", "u2", 1, EVENING, DAY, "Email", "mobile", "Spain", 0, 1, None, 1, 1),
            ("t", None, 2, None, None, None, None, None, 0, 0, None, 1, 1),
            ("t", "u1", 3, EVENING + 3_600_000_000, NEXT, "Direct", "mobile", None, 1, 0, 20.0, 0, 2),
        ],
        "client_name string, user_pseudo_id string, session_id long, session_start_timestamp long, session_date date, channel_grouping string, "
        "device_category string, country string, has_conversion long, has_engagement long, session_revenue double, is_bounce long, total_events long",
    )


@pytest.fixture(scope="module")
def conversions(spark):
    start = dt.datetime(2026, 12, 5)
    return spark.createDataFrame(
        [
            ("t", "u1", 10, DAY, "purchase", "x1", 50.0, "EUR", "Email", "mobile", "Spain", start, "g1", 0, "New Customer"),
            ("t", "u1", 20, DAY, "purchase", "x1", 30.0, "EUR", "Email", "mobile", "Spain", start, "g1", 5, "Returning Customer"),
            ("t", "u2", 30, dt.date(2026, 11, 30), "sign_up", None, None, "USD", "Email", "tablet", None, start, "inferred_c_2026-12-05", 14, "New Customer"),
            ("t", None, 40, DAY, "generate_lead", "x2", 5.0, None, None, None, None, None, None, None, "New Customer"),
            ("t", "u3", 50, DAY, "purchase", "x3", 7.0, "EUR", "Direct", "mobile", "Spain", start, None, 240, "Reactivated"),
            ("t", "u3", 50, DAY, "purchase", "x3", 7.0, "EUR", "Direct", "mobile", "Spain", start, None, -1, "Returning Customer"),
        ],
        "client_name string, user_pseudo_id string, event_timestamp long, conversion_date date, conversion_type string, transaction_id string, revenue double, "
        "currency string, channel_grouping string, device_category string, country string, session_start_time timestamp, attribution_id string, minutes_to_conversion long, customer_type string",
    )


def test_customers_and_their_cost(spark, conversions):
    check(behaviour.customer_type_revenue(conversions), "month customer_type", "conversions customers revenue", {
        ("2026-12-01", "New Customer"): (2, 1, 55.0), ("2026-12-01", "Returning Customer"): (2, 2, 37.0),
        ("2026-12-01", "Reactivated"): (1, 1, 7.0), ("2026-11-01", "New Customer"): (1, 1, None)})
    cost = spark.createDataFrame([("t", DAY, 30.0), ("t", NEXT, 10.0), ("t", dt.date(2026, 10, 1), 9.0)], "client_name string, date date, cost double")
    check(behaviour.new_customer_acquisition_cost(conversions, cost), "month", "new_customers cost cac", {
        "2026-12-01": (1, 40.0, 40.0), "2026-11-01": (1, 0.0, 0.0), "2026-10-01": (0, 9.0, None)})


def test_lag_buckets_and_funnel(conversions, sessions):
    check(behaviour.conversion_lag_profile(conversions), "channel_grouping lag_bucket", "conversions revenue", {
        ("Email", "0-4"): (1, 50.0), ("Email", "5-14"): (2, 30.0), ("Direct", "240+"): (1, 7.0), ("Direct", "negative"): (1, 7.0)})
    columns = "sessions engaged_sessions goal_sessions engaged_goal_sessions goal_revenue engagement_rate goal_rate"
    check(behaviour.engagement_funnel(sessions), "session_date channel_grouping", columns, {
        ("2026-12-05", "Email"): (2, 2, 1, 1, 50.0, 1.0, 0.5), ("2026-12-06", "Direct"): (1, 0, 1, 0, 20.0, 0.0, 1.0), (None, None): (1, 0, 0, 0, None, 0.0, 0.0)})


def test_places_and_hours(spark, sessions, conversions):
    check(behaviour.device_country_performance(sessions, conversions), "device_category country", "sessions bounces conversions revenue conversion_rate", {
        ("mobile", "Spain"): (2, 1, 4, 94.0, 2.0), ("mobile", None): (1, 0, 0, None, 0.0), ("tablet", None): (0, 0, 1, None, None), (None, None): (1, 1, 1, 5.0, 1.0)})
    zones = spark.createDataFrame([("t", "Europe/Madrid")], "client_name string, reporting_time_zone string")
    check(behaviour.hourly_traffic_profile(sessions, zones), "hour_of_day", "sessions goal_sessions bounces", {0: (2, 1, 1), 1: (1, 1, 0)})


def test_checks_of_sessions_and_conversions(sessions, conversions):
    check(quality.check_session_timestamp(sessions), "session_id", "user_pseudo_id total_events", {2: (None, 1)})
    check(quality.check_conversion_value(conversions), "event_timestamp", "revenue currency", {30: (None, "USD"), 40: (5.0, None)})
    check(quality.check_conversion_name(conversions), "event_timestamp", "conversion_type", {30: ("sign_up",)})
