"""Small hand-built inputs for operator tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketlens.sources import AD_STATS_SCHEMA, TENANTS_SCHEMA, WEB_EVENTS_SCHEMA

UTC = dt.timezone.utc


def micros(s: str) -> int:
    t = dt.datetime.fromisoformat(s).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def tenant(name, business_type="hotel", property_id=1, ads_dataset="ads", ads_customer_id=11,
           conversion_events=("purchase",), engagement_events=("view_item",), tz="UTC"):
    return (
        name, business_type, property_id, ads_dataset, ads_customer_id, tz, "EUR",
        list(conversion_events) if conversion_events is not None else None,
        list(engagement_events) if engagement_events is not None else None,
    )


def param(key, s=None, i=None, d=None):
    return (key, (s, i, None, d))


def event(when, name, user, session_id=None, source="google", medium="cpc", campaign="brand",
          params=(), property_id=1, shard=None, country="Spain", device="mobile", event_date=None):
    ts = micros(when) if when else None
    day = event_date or (when[:10].replace("-", "") if when else "20261220")
    plist = list(params)
    if session_id is not None:
        plist = [param("ga_session_id", i=session_id)] + plist
    return (
        property_id, shard or day, day, ts, name, plist, user,
        (campaign, medium, source), (country, None), (device, None), "WEB",
    )


def ad_row(date, campaign, cost_micros, clicks, impressions, customer_id=11, conversions=0.0,
           value=0.0, loaded="2026-12-21 05:00:00", campaign_id=1):
    return (
        customer_id, dt.date.fromisoformat(date), campaign_id, campaign, "SEARCH", "MOBILE",
        cost_micros, clicks, impressions, conversions, value, dt.datetime.fromisoformat(loaded).replace(tzinfo=UTC),
    )


def frames(spark, tenants, events, ads):
    return (
        spark.createDataFrame(tenants, TENANTS_SCHEMA),
        spark.createDataFrame(events, WEB_EVENTS_SCHEMA),
        spark.createDataFrame(ads, AD_STATS_SCHEMA),
    )
