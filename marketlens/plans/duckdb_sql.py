"""Staging, diagnostic and streaming queries stated in DuckDB SQL over the raw tables.

The test suite checks the Spark jobs against them. Sessions, conversions, marts and the
reports on them have hand-computed tests instead. Tables are expected as views named
``tenants``, ``web_events``, ``web_users`` and ``ad_stats``; the run date is 2026-12-31 and the
run time 06:00 UTC, the defaults of ``RunConfig``.
"""

from __future__ import annotations

RUN_DATE = "DATE '2026-12-31'"


def _d(days: int) -> str:
    return f"({RUN_DATE} - INTERVAL {days} DAY)::DATE"


CHANNEL_CASE = """CASE
    WHEN lower({s}) = 'google' AND lower({m}) = 'cpc' THEN 'Google Ads'
    WHEN lower({s}) = 'facebook' AND lower({m}) IN ('cpc', 'paid') THEN 'Facebook Ads'
    WHEN lower({s}) = 'instagram' AND lower({m}) IN ('cpc', 'paid') THEN 'Instagram Ads'
    WHEN lower({m}) = 'organic' THEN 'Organic Search'
    WHEN lower({m}) = 'social' THEN 'Organic Social'
    WHEN lower({m}) = 'email' THEN 'Email'
    WHEN {s} = '(direct)' AND {m} = '(none)' THEN 'Direct'
    WHEN contains(lower({m}), 'paid') OR lower({m}) = 'cpc' THEN 'Other Paid'
    ELSE 'Other' END"""


def _param(key: str, slot: str) -> str:
    return f"list_filter(e.event_params, lambda x: x.key = '{key}')[1].value.{slot}"


def _safe(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / ({d}) END"


LAYERS = {
    "registry": """
SELECT client_name, business_type,
  property_id IS NOT NULL AS has_web,
  (ads_dataset IS NOT NULL AND ads_customer_id IS NOT NULL) AS has_ads,
  CASE WHEN property_id IS NOT NULL AND ads_dataset IS NOT NULL AND ads_customer_id IS NOT NULL THEN 'full'
       WHEN property_id IS NOT NULL THEN 'web'
       WHEN ads_dataset IS NOT NULL AND ads_customer_id IS NOT NULL THEN 'ads'
       ELSE 'none' END AS source_mode,
  CASE WHEN (ads_dataset IS NULL) <> (ads_customer_id IS NULL) THEN 'half-configured ads source'
       WHEN business_type IS NULL OR business_type NOT IN ('hotel', 'beach_club', 'restaurant') THEN 'unknown business type'
  END AS problem
FROM tenants""",
    "vt": """
SELECT t.*, r.has_web, r.has_ads, r.source_mode
FROM tenants t JOIN registry r USING (client_name)
WHERE r.problem IS NULL""",
    "staged_events": f"""
SELECT t.client_name, e.event_timestamp, e.event_date,
  try_strptime(e.event_date, '%Y%m%d')::DATE AS event_date_parsed,
  e.event_name, e.user_pseudo_id,
  {_param('ga_session_id', 'int_value')} AS session_id,
  e.traffic_source.source AS source, e.traffic_source.medium AS medium, e.traffic_source.name AS campaign,
  {_param('value', 'double_value')} AS revenue,
  {_param('currency', 'string_value')} AS currency,
  {_param('transaction_id', 'string_value')} AS transaction_id,
  {_param('gclid', 'string_value')} AS gclid,
  e.geo.country AS country, e.device.category AS device_category
FROM web_events e JOIN vt t ON e.property_id = t.property_id
WHERE t.has_web AND regexp_full_match(e.shard, '[0-9]{{8}}') AND e.shard >= strftime({_d(30)}, '%Y%m%d')""",
    "current_ads": """
SELECT * FROM ad_stats
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id, segments_date)""",
    "staged_cost": f"""
SELECT t.client_name, a.segments_date AS date, a.campaign_id, a.campaign_base_campaign AS campaign_name,
  CAST(a.metrics_cost_micros AS DOUBLE) / 1000000 AS cost, a.metrics_clicks AS clicks,
  a.metrics_impressions AS impressions, a.metrics_conversions AS conversions,
  a.metrics_conversions_value AS conversions_value
FROM current_ads a JOIN vt t ON a.customer_id = t.ads_customer_id
WHERE t.has_ads AND a.segments_date >= {_d(30)}""",
    "day_costs": """
SELECT client_name, date, 'Google Ads' AS channel_grouping, 'google' AS source, 'cpc' AS medium,
  campaign_name AS campaign, sum(cost) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions,
  sum(conversions_value) AS conversions_value
FROM staged_cost GROUP BY client_name, date, campaign_name""",
}

QUERIES = {
    "validate_tenant_registry": "SELECT client_name, business_type, has_web, has_ads, source_mode, problem IS NULL AS valid, problem FROM registry",
    "stage_web_events": "SELECT * FROM staged_events",
    "current_ad_deliveries": "SELECT * FROM current_ads",
    "stage_ad_cost": "SELECT * FROM staged_cost",
    "channel_classification": f"""
SELECT source, medium, {CHANNEL_CASE.format(s='source', m='medium')} AS channel_grouping
FROM (SELECT DISTINCT traffic_source.source AS source, traffic_source.medium AS medium FROM web_events)""",
    "daily_cost_rollup": "SELECT client_name, date, channel_grouping, source, medium, campaign, cost, clicks, impressions, conversions, conversions_value FROM day_costs",
    "raw_duplicate_events": """
SELECT property_id, shard, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT property_id, shard, event_date, event_timestamp, event_name, event_params, user_pseudo_id,
        traffic_source, geo, device, platform, count(*) AS n FROM web_events GROUP BY ALL)
GROUP BY property_id, shard""",
    "check_user_id": "SELECT * FROM web_users WHERE user_pseudo_id IS NULL",
    "check_first_visit": "SELECT * FROM web_users WHERE first_visit IS NULL",
    "check_device_country": "SELECT * FROM web_users WHERE device IS NULL OR country IS NULL",
    "check_event_timestamp": """
SELECT client_name, event_date, event_timestamp, event_name, user_pseudo_id, source, medium FROM staged_events
WHERE event_timestamp IS NULL
   OR event_timestamp < epoch_us(TIMESTAMP '2024-12-31 06:00:00')
   OR event_timestamp > epoch_us(TIMESTAMP '2027-01-01 06:00:00')""",
    "check_source_medium": """
SELECT client_name, event_date, event_timestamp, event_name, user_pseudo_id, source, medium FROM staged_events
WHERE source IS NOT NULL AND source <> 'direct' AND (medium IS NULL OR medium = '')""",
    "user_profiles": """
SELECT property_id, user_pseudo_id,
  make_timestamp(min(event_timestamp) FILTER (WHERE event_name = 'first_visit')) AS first_visit,
  arg_min(device.category, (event_timestamp, device.category)) FILTER (WHERE event_timestamp IS NOT NULL AND device.category IS NOT NULL) AS device,
  arg_min(geo.country, (event_timestamp, geo.country)) FILTER (WHERE event_timestamp IS NOT NULL AND geo.country IS NOT NULL) AS country
FROM web_events GROUP BY property_id, user_pseudo_id""",
}


def layer_ctes() -> str:
    return ",\n".join(f"{name} AS ({body}\n)" for name, body in LAYERS.items())


def query_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return f"WITH {layer_ctes()}\nSELECT * FROM (\n{QUERIES[name]}\n)"


QUERIES.update({
    "late_event_report": """
WITH z AS (SELECT property_id, min(reporting_time_zone) AS tz FROM vt WHERE has_web GROUP BY property_id)
SELECT e.property_id, e.event_date, count(*) AS row_count,
  count(*) FILTER (WHERE e.event_timestamp IS NOT NULL
    AND CAST(timezone(z.tz, make_timestamptz(e.event_timestamp)) AS DATE) < try_strptime(e.event_date, '%Y%m%d')::DATE) AS late_rows,
  count(*) FILTER (WHERE e.event_timestamp IS NOT NULL
    AND strftime(CAST(make_timestamp(e.event_timestamp) AS DATE), '%Y%m%d') <> e.event_date) AS utc_mismatch_rows,
  count(*) FILTER (WHERE e.event_timestamp IS NULL) AS null_timestamp_rows
FROM web_events e JOIN z USING (property_id)
WHERE regexp_full_match(e.shard, '[0-9]{8}') GROUP BY e.property_id, e.event_date""",
    "load_freshness": f"""
WITH w AS (SELECT property_id,
             max(try_strptime(shard, '%Y%m%d')::DATE) FILTER (WHERE regexp_full_match(shard, '[0-9]{{8}}')) AS web_daily,
             max(try_strptime(substr(shard, 10), '%Y%m%d')::DATE) FILTER (WHERE regexp_full_match(shard, 'intraday_[0-9]{{8}}')) AS web_intraday
           FROM web_events GROUP BY property_id),
a AS (SELECT customer_id, max(segments_date) AS d, max(_loaded_at) AS l FROM ad_stats GROUP BY customer_id),
rows AS (
  SELECT t.client_name, 'web_daily' AS source, w.web_daily AS latest_date, CAST(NULL AS TIMESTAMP) AS latest_load
  FROM vt t LEFT JOIN w USING (property_id) WHERE t.has_web
  UNION ALL SELECT t.client_name, 'web_intraday', w.web_intraday, NULL FROM vt t LEFT JOIN w USING (property_id) WHERE t.has_web
  UNION ALL SELECT t.client_name, 'ads', a.d, CAST(a.l AS TIMESTAMP) FROM vt t LEFT JOIN a ON a.customer_id = t.ads_customer_id WHERE t.has_ads)
SELECT client_name, source, latest_date, CAST(date_diff('day', latest_date, {RUN_DATE}) AS INTEGER) AS days_behind, latest_load FROM rows""",
    "stream_stage_events": """
WITH r AS (SELECT e.*, max(CASE WHEN regexp_full_match(shard, '[0-9]{8}') THEN 1 ELSE 0 END)
             OVER (PARTITION BY property_id, event_date) AS has_daily FROM web_events e)
SELECT t.client_name, e.event_timestamp, e.event_date, try_strptime(e.event_date, '%Y%m%d')::DATE AS event_date_parsed,
  e.event_name, e.user_pseudo_id,
  list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS session_id,
  e.traffic_source.source AS source, e.traffic_source.medium AS medium, e.traffic_source.name AS campaign,
  list_filter(e.event_params, lambda x: x.key = 'value')[1].value.double_value AS revenue,
  list_filter(e.event_params, lambda x: x.key = 'currency')[1].value.string_value AS currency,
  list_filter(e.event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
  list_filter(e.event_params, lambda x: x.key = 'gclid')[1].value.string_value AS gclid,
  e.geo.country AS country, e.device.category AS device_category, e.shard
FROM r e JOIN vt t ON e.property_id = t.property_id
WHERE t.has_web AND (regexp_full_match(e.shard, '[0-9]{8}') = (e.has_daily = 1))""",
})

QUERIES["stream_session_counts"] = f"""
WITH st AS ({QUERIES['stream_stage_events']}),
s AS (SELECT client_name, user_pseudo_id, session_id, min(event_timestamp) AS st FROM st
      WHERE session_id IS NOT NULL GROUP BY ALL)
SELECT client_name, CAST(make_timestamp(st) AS DATE) AS session_date, count(*) AS sessions,
  count(DISTINCT user_pseudo_id) AS users
FROM s GROUP BY ALL"""

QUERIES["stream_tenant_revenue"] = f"""
WITH st AS ({QUERIES['stream_stage_events']})
SELECT client_name, CAST(make_timestamp(event_timestamp) AS DATE) AS conversion_date, count(*) AS conversions,
  count(DISTINCT transaction_id) AS transactions, sum(revenue) AS revenue
FROM st WHERE event_name IN ('purchase', 'generate_lead', 'sign_up', 'submit_form', 'complete_booking', 'add_payment_info')
GROUP BY ALL"""

QUERIES["incremental_stage_refresh"] = QUERIES["stage_web_events"]

