"""Conversions: conversion events attributed to sessions and sequenced per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import CONVERSION_EVENT_NAMES, RunConfig
from marketlens.functions import broadcast_if_small, to_utc_date
from marketlens.functions.sequence import sequence_within_groups
from marketlens.operators.sessions import SESSION_KEY

CONVERSION_COLUMNS = [
    "client_name", "user_pseudo_id", "event_timestamp", "conversion_date", "conversion_type",
    "session_id", "source", "medium", "campaign", "device_category", "country",
    "transaction_id", "revenue", "currency", "gclid", "conversion_category", "_loaded_at",
    "session_start_time", "session_duration_seconds", "channel_grouping", "attribution_id",
    "minutes_to_conversion", "user_conversion_number", "previous_conversion_timestamp",
    "customer_type",
]

SESSION_FIELDS = [
    "session_start_timestamp", "session_start_time", "session_duration_seconds",
    "channel_grouping", "attribution_id",
]


def conversion_category(name) -> F.Column:
    """Purchase, Lead, Signup, Booking (name contains lower-case 'book') or Other."""
    n = F.col(name)
    return (
        F.when(n == "purchase", "Purchase")
        .when(n == "generate_lead", "Lead")
        .when(n == "sign_up", "Signup")
        .when(n.contains("book"), "Booking")
        .otherwise("Other")
    )


def select_conversions(staged: DataFrame, cfg: RunConfig, names=CONVERSION_EVENT_NAMES) -> DataFrame:
    """Staged rows whose event name is one of ``names`` (all rows when None), duplicates kept."""
    rows = staged if names is None else staged.where(F.col("event_name").isin(*names))
    return rows.select(
        "client_name",
        "user_pseudo_id",
        "event_timestamp",
        to_utc_date("event_timestamp").alias("conversion_date"),
        F.col("event_name").alias("conversion_type"),
        "session_id", "source", "medium", "campaign", "device_category", "country",
        "transaction_id", "revenue", "currency", "gclid",
        conversion_category("event_name").alias("conversion_category"),
        F.lit(cfg.load_time).cast("timestamp").alias("_loaded_at"),
    )


def attribute_to_sessions(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join conversions to their session on (tenant, user, session id).

    A NULL key part never matches. Such rows (consent-mode users, missing session
    ids) carry a hash that no session has, so they do not all land in one task.
    """
    keyed = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    spread = F.when(keyed, F.lit(0)).otherwise(F.xxhash64(*conversions.columns).bitwiseOR(F.lit(1)))
    side = sessions.select(*SESSION_KEY, *SESSION_FIELDS, F.lit(0).cast("long").alias("_spread"))
    return conversions.withColumn("_spread", spread).join(side, [*SESSION_KEY, "_spread"], "left").drop("_spread")


def sequence_conversions(attributed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Number each user's conversions and class the customer.

    Order per (tenant, user): timestamp (NULL first), conversion type,
    transaction id, session id, revenue, then the remaining columns so equal
    keys still order deterministically. ``Reactivated`` means more than
    ``reactivation_gap_days`` UTC days since the previous conversion.
    """
    ties = [
        F.col(c).asc_nulls_first()
        for c in (
            "conversion_type", "transaction_id", "session_id", "revenue",
            "currency", "gclid", "source", "medium", "campaign", "device_category", "country",
        )
    ]
    numbered = sequence_within_groups(
        attributed, ["client_name", "user_pseudo_id"], "event_timestamp", ties,
        number_col="user_conversion_number", previous_col="previous_conversion_timestamp",
    )
    gap = F.datediff(F.col("conversion_date"), to_utc_date("previous_conversion_timestamp"))
    return numbered.withColumn(
        "customer_type",
        F.when(F.col("user_conversion_number") == 1, "New Customer")
        .when(gap > cfg.reactivation_gap_days, "Reactivated")
        .otherwise("Returning Customer"),
    )


def tenant_goal_events(staged: DataFrame, tenants: DataFrame) -> DataFrame:
    """Staged rows whose event name is in the tenant's own conversion list."""
    lists = broadcast_if_small(tenants.select("client_name", "conversion_events"))
    goal = F.coalesce(F.array_contains(F.col("conversion_events"), F.col("event_name")), F.lit(False))
    return staged.join(lists, "client_name").where(goal).drop("conversion_events")


def build_conversions(
    staged: DataFrame,
    sessions: DataFrame,
    cfg: RunConfig,
    tenants: DataFrame | None = None,
    use_tenant_events: bool = False,
) -> DataFrame:
    """The conversions table: attributed, numbered and classed conversion rows.

    By default a conversion is one of the fixed conversion names, the same
    for every tenant. With ``use_tenant_events=True`` (and ``tenants``) it is
    an event in the tenant's own goal list instead, matching the sessions'
    goal flags.
    """
    if use_tenant_events:
        chosen = select_conversions(tenant_goal_events(staged, tenants), cfg, names=None)
    else:
        chosen = select_conversions(staged, cfg)
    attributed = attribute_to_sessions(chosen, sessions)
    with_lag = attributed.withColumn(
        "minutes_to_conversion",
        F.expr("(event_timestamp - session_start_timestamp) div 60000000"),
    )
    return sequence_conversions(with_lag, cfg).select(*CONVERSION_COLUMNS)
