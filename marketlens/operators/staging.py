"""Staging: flatten raw web events and merge, then flatten, ad statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import broadcast_if_small, channel_grouping, event_param, shard_is_daily, yyyymmdd

STAGED_EVENT_COLUMNS = [
    "client_name", "event_timestamp", "event_date", "event_date_parsed", "event_name",
    "user_pseudo_id", "session_id", "source", "medium", "campaign", "revenue", "currency",
    "transaction_id", "gclid", "country", "device_category",
]

STAGED_COST_COLUMNS = [
    "client_name", "date", "campaign_id", "campaign_name", "cost", "clicks", "impressions",
    "conversions", "conversions_value",
]


def flatten_events(events: DataFrame) -> DataFrame:
    """Staged columns of raw events (tenant excluded); keeps every input row.

    Parameters are lifted by key: the session id from the integer slot,
    revenue from the double slot only (an integer value gives NULL), and
    currency, transaction id and click id from the string slot.
    """
    p = F.col("event_params")
    return events.select(
        "property_id",
        "shard",
        "event_timestamp",
        "event_date",
        F.try_to_date("event_date", "yyyyMMdd").alias("event_date_parsed"),
        "event_name",
        "user_pseudo_id",
        event_param(p, "ga_session_id", "int_value").alias("session_id"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        event_param(p, "value", "double_value").alias("revenue"),
        event_param(p, "currency", "string_value").alias("currency"),
        event_param(p, "transaction_id", "string_value").alias("transaction_id"),
        event_param(p, "gclid", "string_value").alias("gclid"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
    )


def web_tenants(tenants: DataFrame) -> DataFrame:
    """(property_id, client_name) of every active tenant with a web source."""
    return tenants.where("has_web").select("property_id", "client_name")


def attach_tenants(flat: DataFrame, tenants: DataFrame) -> DataFrame:
    """Give each event row to every tenant reading its property.

    The registry is small and its size is checked before it is broadcast; a
    property shared by two tenants yields one row per tenant.
    """
    return flat.join(broadcast_if_small(web_tenants(tenants)), "property_id")


def dated_events(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """The raw events of the daily shards that a run stages.

    The comparison is on the shard text, so a shard-partitioned export is
    pruned at listing time.
    """
    dated = events.where(shard_is_daily("shard") & (F.col("shard") >= F.lit(yyyymmdd(cfg.stage_from))))
    return dated.where(F.col("shard") <= F.lit(yyyymmdd(cfg.until))) if cfg.until else dated


def stage_web_events(events: DataFrame, tenants: DataFrame, cfg: RunConfig, keep: list[str] | None = None) -> DataFrame:
    """Flat event table of the last ``lookback_days`` days of daily shards.

    Duplicate rows are kept. ``keep`` names further columns of the raw events to carry along.
    """
    return attach_tenants(flatten_events(dated_events(events, cfg)), tenants).select(*STAGED_EVENT_COLUMNS, *(keep or []))


def channel_classification(events: DataFrame) -> DataFrame:
    """Every distinct (source, medium) pair of the events with its channel."""
    pairs = events.select(
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
    ).distinct()
    return pairs.withColumn("channel_grouping", channel_grouping("source", "medium"))


ACCOUNT_DAY = ["customer_id", "segments_date"]


def merge_ad_deliveries(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ad deliveries keyed by account-day.

    Each (customer_id, segments_date) keeps exactly the rows of its latest
    delivery (greatest ``_loaded_at``); identical rows within it are all
    kept. When the same delivery is present in both inputs the incoming copy
    replaces the stored one, so merging a batch twice changes nothing and
    batches merge in any order to the same table.

    The winner of every account-day is a grouped maximum (combined
    map-side), and rows are kept by a semi join on it, so even one very
    large account-day never has to fit in a single window partition.
    """
    tagged = incoming.withColumn("_incoming", F.lit(1))
    if current is not None:
        tagged = current.withColumn("_incoming", F.lit(0)).unionByName(tagged)
    winners = tagged.groupBy(*ACCOUNT_DAY).agg(
        F.max(F.struct("_loaded_at", "_incoming")).alias("_w")
    ).select(*ACCOUNT_DAY, F.col("_w._loaded_at").alias("_loaded_at"), F.col("_w._incoming").alias("_incoming"))
    keys = [*ACCOUNT_DAY, "_loaded_at", "_incoming"]
    kept = tagged.join(winners, keys, "left_semi")
    return kept.select(*[c for c in tagged.columns if c != "_incoming"])


def current_ad_deliveries(ad_stats: DataFrame) -> DataFrame:
    """The current table: only the latest delivery of every account-day."""
    return merge_ad_deliveries(None, ad_stats)


def stage_ad_cost(current: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """Flat cost rows of active ad tenants from D minus the lookback on."""
    accounts = tenants.where("has_ads").select(
        F.col("ads_customer_id").alias("customer_id"), "client_name"
    )
    rows = current.where(F.col("segments_date") >= F.lit(cfg.stage_from))
    if cfg.until:
        rows = rows.where(F.col("segments_date") <= F.lit(cfg.until))
    return rows.join(broadcast_if_small(accounts), "customer_id").select(
        "client_name",
        F.col("segments_date").alias("date"),
        "campaign_id",
        F.col("campaign_base_campaign").alias("campaign_name"),
        (F.col("metrics_cost_micros") / F.lit(1_000_000.0)).alias("cost"),
        F.col("metrics_clicks").alias("clicks"),
        F.col("metrics_impressions").alias("impressions"),
        F.col("metrics_conversions").alias("conversions"),
        F.col("metrics_conversions_value").alias("conversions_value"),
    )
