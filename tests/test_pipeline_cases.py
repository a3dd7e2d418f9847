"""Hand-computed cases for the session, conversion and mart rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import ad_row, event, frames, param, tenant
from marketlens.config import RunConfig
from marketlens.operators import conversions, marts, registry, sessions, staging

CFG = RunConfig()


def build(spark, tenants, events, ads):
    t_raw, ev, ad = frames(spark, tenants, events, ads)
    t = registry.active_tenants(t_raw)
    staged = staging.stage_web_events(ev, t, CFG)
    ses = sessions.build_sessions(staged, t, CFG)
    conv = conversions.build_conversions(staged, ses, CFG)
    cost = staging.stage_ad_cost(staging.current_ad_deliveries(ad), t, CFG)
    mart = marts.build_campaign_mart(
        marts.daily_sessions(ses), marts.daily_conversions(conv), marts.daily_costs(cost), t, CFG
    )
    return staged, ses, conv, mart


def test_worked_example(spark):
    events = [
        event("2026-12-20T10:00:00", "session_start", "a", 100, params=[param("gclid", s="g1")]),
        event("2026-12-20T10:05:59", "purchase", "a", 100,
              params=[param("value", d=200.0), param("transaction_id", s="tx1"), param("currency", s="EUR")]),
        event("2026-12-20T11:00:00", "session_start", "b", 100),
    ]
    ads = [ad_row("2026-12-20", "brand", 50_000_000, 10, 200)]
    _, ses, conv, mart = build(spark, [tenant("t1")], events, ads)

    s = {r.user_pseudo_id: r for r in ses.collect()}
    assert (s["a"].session_duration_seconds, s["a"].is_bounce, s["a"].attribution_id) == (359, 0, "g1")
    assert (s["b"].session_duration_seconds, s["b"].is_bounce) == (0, 1)
    assert s["b"].attribution_id == "inferred_brand_2026-12-20"
    assert s["a"].has_conversion == 1 and s["a"].session_revenue == 200.0

    (c,) = conv.collect()
    assert (c.conversion_category, c.minutes_to_conversion, c.user_conversion_number, c.customer_type) == (
        "Purchase", 5, 1, "New Customer")

    (m,) = mart.collect()
    assert m.channel_grouping == "Google Ads"
    assert (m.users, m.sessions, m.bounces, m.avg_session_duration) == (2, 1, 1, 179.5)
    assert (m.transactions, m.revenue, m.cost) == (1.0, 200.0, 50.0)
    assert (m.bounce_rate, m.conversion_rate, m.avg_order_value, m.roas) == (1.0, 1.0, 200.0, 4.0)
    assert (m.avg_cpc, m.ctr, m.cost_per_acquisition, m.new_customer_revenue_ratio) == (5.0, 0.05, 50.0, 1.0)


def test_parameters_and_session_attributes(spark):
    events = [
        # a NULL parameter list, an empty one, a value in the integer slot, a repeated key
        (1, "20261220", "20261220", 1, "page_view", None, "u", ("c", "cpc", "google"), ("X", None), ("d", None), "WEB"),
        (1, "20261220", "20261220", 2, "page_view", [], "u", ("c", "cpc", "google"), ("X", None), ("d", None), "WEB"),
        event("2026-12-20T10:00:00", "session_start", "u", 7, source="a", medium="z",
              params=[param("gclid", s="g2")]),
        event("2026-12-20T10:00:01", "session_start", "u", 7, source="b", medium="y",
              params=[param("gclid", s="g1"), param("gclid", s="g9")]),
        event("2026-12-20T10:00:02", "purchase", "u", 7, params=[param("value", i=50), param("gclid", s="g2")]),
    ]
    staged, ses, conv, _ = build(spark, [tenant("t1")], events, [])
    rows = staged.orderBy("event_timestamp").collect()
    assert rows[0].session_id is None and rows[1].session_id is None
    assert rows[3].gclid == "g1"  # first of a repeated key
    assert rows[4].revenue is None  # integer slot is not read
    (s,) = ses.collect()
    assert (s.source, s.medium) == ("b", "z")
    assert s.gclids == "g1,g2"
    # the only goal event has no double value; the other events add 0
    assert s.session_revenue == 0.0


@pytest.mark.parametrize(
    "source,medium,expected",
    [
        ("(Direct)", "(none)", "Other"),
        ("(direct)", "(none)", "Direct"),
        ("facebook", "paid_social", "Other Paid"),
        ("Google", "CPC", "Google Ads"),
        ("x", "organic ", "Other"),
        (None, None, "Other"),
        ("instagram", "Paid", "Instagram Ads"),
    ],
)
def test_channel_rules(spark, source, medium, expected):
    from marketlens.functions import channel_grouping

    df = spark.createDataFrame([(source, medium)], "source string, medium string")
    assert df.select(channel_grouping("source", "medium")).first()[0] == expected


def test_customer_types_across_gaps(spark):
    base = dt.date(2026, 1, 1)
    rows = [
        ("t", "u", 0, base),
        ("t", "u", 1, base + dt.timedelta(days=90)),
        ("t", "u", 2, base + dt.timedelta(days=181)),
        ("t", None, 3, base),
        ("t", None, 4, base),
    ]
    df = spark.createDataFrame(rows, "client_name string, user_pseudo_id string, k int, conversion_date date")
    df = df.select(
        "*",
        (F.unix_timestamp(F.col("conversion_date").cast("timestamp")) * 1_000_000 + F.col("k")).alias("event_timestamp"),
        F.lit("purchase").alias("conversion_type"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("transaction_id", "string"), ("session_id", "bigint"), ("revenue", "double"), ("currency", "string"),
            ("gclid", "string"), ("source", "string"), ("medium", "string"), ("campaign", "string"),
            ("device_category", "string"), ("country", "string")]],
    )
    out = {r.k: r for r in conversions.sequence_conversions(df, CFG).collect()}
    assert [out[i].customer_type for i in range(3)] == ["New Customer", "Returning Customer", "Reactivated"]
    assert out[1].previous_conversion_timestamp == out[0].event_timestamp
    assert sorted(out[i].user_conversion_number for i in (3, 4)) == [1, 2]


def test_web_only_null_campaign_keeps_two_rows(spark):
    events = [
        event("2026-12-20T10:00:00", "session_start", "u", 5, campaign=None),
        event("2026-12-20T10:01:00", "purchase", "u", 5, campaign=None,
              params=[param("value", d=10.0), param("transaction_id", s="t1")]),
    ]
    web = tenant("w", ads_dataset=None, ads_customer_id=None)
    full = tenant("f", property_id=1)
    _, _, _, mart = build(spark, [web, full], events, [])
    by = {}
    for r in mart.collect():
        by.setdefault(r.client_name, []).append(r)
    assert len(by["w"]) == 2  # one row per side of the plain-equality join
    w_sessions = [r for r in by["w"] if r.sessions == 1][0]
    assert w_sessions.conversion_rate is None and w_sessions.roas is None
    assert len(by["f"]) == 1 and by["f"][0].revenue == 0.0 and by["f"][0].sessions == 0


def test_cost_without_traffic_and_ads_only(spark):
    ads = [
        ad_row("2026-12-20", "solo", 2_000_000, 4, 40, customer_id=11, conversions=1.5, value=9.0),
        ad_row("2026-12-20", "resto", 3_000_000, 0, 10, customer_id=22, conversions=0.5, value=3.0),
    ]
    full = tenant("f")
    ads_only = tenant("r", business_type="restaurant", property_id=None, ads_customer_id=22,
                      conversion_events=None, engagement_events=None)
    _, _, _, mart = build(spark, [full, ads_only], [], ads)
    rows = {r.client_name: r for r in mart.collect()}
    assert rows["f"].roas == 0.0 and rows["f"].cost == 2.0 and rows["f"].transactions == 0.0
    r = rows["r"]
    assert (r.transactions, r.revenue, r.bounce_rate, r.new_customer_revenue_ratio) == (0.5, 3.0, 0.0, 0.0)
    assert r.conversion_rate is None  # no clicks


def test_ad_delivery_merge_laws(spark):
    first = [ad_row("2026-12-20", "c", 1_000_000, 1, 1, loaded="2026-12-21 05:00:00")]
    revised = [
        ad_row("2026-12-20", "c", 2_000_000, 2, 2, loaded="2026-12-22 05:00:00"),
        ad_row("2026-12-20", "c", 2_000_000, 2, 2, loaded="2026-12-22 05:00:00"),
    ]
    _, _, a = frames(spark, [], [], first)
    _, _, b = frames(spark, [], [], revised)
    merged = staging.merge_ad_deliveries(a, b)
    assert sorted(r.metrics_cost_micros for r in merged.collect()) == [2_000_000, 2_000_000]
    again = staging.merge_ad_deliveries(merged, b)
    assert again.count() == 2  # re-merging the same delivery adds nothing
    reverse = staging.merge_ad_deliveries(b, a)
    assert sorted(map(tuple, reverse.collect())) == sorted(map(tuple, merged.collect()))


def test_null_safe_keys_keep_measures(spark):
    events = [
        event("2026-12-20T10:00:00", "session_start", "u", 5, campaign=None),
        event("2026-12-20T10:01:00", "purchase", "u", 5, campaign=None,
              params=[param("value", d=10.0), param("transaction_id", s="t1")]),
    ]
    web = tenant("w", ads_dataset=None, ads_customer_id=None)
    full = tenant("f", property_id=1)
    t_raw, ev, ad = frames(spark, [web, full], events, [])
    t = registry.active_tenants(t_raw)
    staged = staging.stage_web_events(ev, t, CFG)
    ses = sessions.build_sessions(staged, t, CFG)
    conv = conversions.build_conversions(staged, ses, CFG)
    cost = staging.stage_ad_cost(staging.current_ad_deliveries(ad), t, CFG)
    mart = marts.build_campaign_mart(
        marts.daily_sessions(ses), marts.daily_conversions(conv), marts.daily_costs(cost), t, CFG,
        null_safe_keys=True,
    )
    rows = {r.client_name: r for r in mart.collect()}
    assert mart.count() == 2  # one row per tenant
    assert rows["f"].revenue == 10.0 and rows["f"].sessions == 1
    assert rows["w"].revenue == 10.0 and rows["w"].conversion_rate == 1.0


def test_conversions_from_the_tenants_own_goal_events(spark):
    events = [
        event("2026-12-20T10:00:00", "session_start", "u", 5),
        event("2026-12-20T10:01:00", "booking_complete", "u", 5, params=[param("value", d=30.0)]),
        event("2026-12-20T10:02:00", "purchase", "u", 5, params=[param("value", d=5.0)]),
    ]
    t_raw, ev, _ = frames(spark, [tenant("h", conversion_events=("booking_complete",))], events, [])
    t = registry.active_tenants(t_raw)
    staged = staging.stage_web_events(ev, t, CFG)
    ses = sessions.build_sessions(staged, t, CFG)
    fixed = conversions.build_conversions(staged, ses, CFG)
    own = conversions.build_conversions(staged, ses, CFG, tenants=t, use_tenant_events=True)
    assert [r.conversion_type for r in fixed.collect()] == ["purchase"]
    (r,) = own.collect()
    assert (r.conversion_type, r.conversion_category, r.revenue) == ("booking_complete", "Booking", 30.0)


def test_user_profiles_ties_and_missing_times(spark):
    from marketlens.sources import WEB_EVENTS_SCHEMA

    def ev(user, ts, name, device, country):
        return (1, "20261220", "20261220", ts, name, [], user, ("c", "m", "s"), (country, None), (device, None), "WEB")

    rows = [
        ev("u", 5_000_000, "first_visit", "b", None),
        ev("u", 5_000_000, "page_view", "a", "X"),
        ev("u", None, "first_visit", "0", "0"),  # no time: never the earliest
        ev("u", 9_000_000, "page_view", None, "Y"),
        ev("only_null_time", None, "first_visit", "d", "Z"),
        ev(None, 7_000_000, "page_view", "n", "N"),
        ev(None, 3_000_000, "first_visit", None, "M"),
    ]
    df = spark.createDataFrame(rows, WEB_EVENTS_SCHEMA)
    out = {r.user_pseudo_id: r for r in sessions.user_profiles(df).collect()}
    assert len(out) == 3
    u = out["u"]
    assert (u.device, u.country) == ("a", "X")
    assert u.first_visit == dt.datetime(1970, 1, 1, 0, 0, 5)
    n = out["only_null_time"]
    assert (n.first_visit, n.device, n.country) == (None, None, None)
    anon = out[None]
    assert (anon.device, anon.country) == ("n", "M")
    assert anon.first_visit == dt.datetime(1970, 1, 1, 0, 0, 3)
