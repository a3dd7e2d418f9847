"""Column expressions shared by the operators (all built-in Spark functions)."""

from marketlens.functions.expressions import (
    channel_grouping,
    event_param,
    safe_div,
    shard_is_daily,
    to_utc_date,
    utc_datetime,
    weekday,
    yyyymmdd,
)
from marketlens.functions.joins import broadcast_if_small

__all__ = [
    "broadcast_if_small",
    "channel_grouping",
    "event_param",
    "safe_div",
    "shard_is_daily",
    "to_utc_date",
    "utc_datetime",
    "weekday",
    "yyyymmdd",
]
