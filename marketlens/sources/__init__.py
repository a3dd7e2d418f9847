"""Readers for the raw input tables and writers for published datasets."""

from marketlens.sources.tables import (
    AD_STATS_SCHEMA,
    TENANTS_SCHEMA,
    WEB_EVENTS_SCHEMA,
    WEB_USERS_SCHEMA,
    read_ad_stats,
    read_tenants,
    read_web_events,
    read_web_users,
    table_path,
)

__all__ = [
    "AD_STATS_SCHEMA",
    "TENANTS_SCHEMA",
    "WEB_EVENTS_SCHEMA",
    "WEB_USERS_SCHEMA",
    "read_ad_stats",
    "read_tenants",
    "read_web_events",
    "read_web_users",
    "table_path",
]
