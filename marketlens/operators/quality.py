"""Data-quality checks. Each returns its violating rows; empty means pass."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import CHECKED_CONVERSION_NAMES, MART_KEY, RunConfig
from marketlens.operators.marts import MART_COLUMNS

EVENT_CHECK_COLUMNS = [
    "client_name", "event_date", "event_timestamp", "event_name", "user_pseudo_id", "source", "medium",
]


def check_user_id(users: DataFrame) -> DataFrame:
    """User-export rows without a user id (an empty string passes)."""
    return users.where(F.col("user_pseudo_id").isNull())


def check_first_visit(users: DataFrame) -> DataFrame:
    """User-export rows without a first-visit time."""
    return users.where(F.col("first_visit").isNull())


def check_device_country(users: DataFrame) -> DataFrame:
    """User-export rows missing a device or a country."""
    return users.where(F.col("device").isNull() | F.col("country").isNull())


def epoch_micros(t: dt.datetime) -> int:
    """Epoch microseconds of a naive UTC datetime."""
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _years_before(t: dt.datetime, years: int) -> dt.datetime:
    try:
        return t.replace(year=t.year - years)
    except ValueError:  # 29 February
        return t.replace(year=t.year - years, day=28)


def check_event_timestamp(staged: DataFrame, cfg: RunConfig, max_age_years: int = 2, max_ahead_days: int = 1) -> DataFrame:
    """Staged events whose timestamp is missing, too old or too far ahead of now.

    Bounds are inclusive: now minus ``max_age_years`` calendar years and now
    plus ``max_ahead_days`` days (UTC).
    """
    ts = F.col("event_timestamp")
    low = epoch_micros(_years_before(cfg.now, max_age_years))
    high = epoch_micros(cfg.now + dt.timedelta(days=max_ahead_days))
    bad = ts.isNull() | (ts < F.lit(low)) | (ts > F.lit(high))
    return staged.where(bad).select(*EVENT_CHECK_COLUMNS)


def check_source_medium(staged: DataFrame) -> DataFrame:
    """Staged events naming a source other than exactly 'direct' without a medium."""
    src, med = F.col("source"), F.col("medium")
    bad = src.isNotNull() & (src != "direct") & (med.isNull() | (med == ""))
    return staged.where(bad).select(*EVENT_CHECK_COLUMNS)


def check_session_timestamp(sessions: DataFrame) -> DataFrame:
    """Sessions without a start timestamp."""
    return sessions.where(F.col("session_start_timestamp").isNull()).select(
        "client_name", "user_pseudo_id", "session_id", "total_events"
    )


def check_conversion_value(conversions: DataFrame) -> DataFrame:
    """Conversions missing a currency or a revenue value."""
    return conversions.where(F.col("currency").isNull() | F.col("revenue").isNull()).select(
        "client_name", "user_pseudo_id", "event_timestamp", "conversion_type", "transaction_id", "revenue", "currency"
    )


def check_conversion_name(conversions: DataFrame, allowed=CHECKED_CONVERSION_NAMES) -> DataFrame:
    """Conversions whose type is not one of ``allowed`` (a NULL type passes)."""
    return conversions.where(~F.col("conversion_type").isin(*allowed)).select(
        "client_name", "user_pseudo_id", "event_timestamp", "conversion_type"
    )


def check_mart_not_null(mart: DataFrame) -> DataFrame:
    """Mart rows with a missing date or channel."""
    cols = [c for c in MART_COLUMNS if c != "_loaded_at"]
    return mart.where(F.col("date").isNull() | F.col("channel_grouping").isNull()).select(*cols)


def check_mart_unique(mart: DataFrame) -> DataFrame:
    """Mart grain keys (NULLs equal) that occur more than once for a tenant."""
    return (
        mart.groupBy("client_name", *MART_KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def quality_check_report(
    violations: dict[str, DataFrame],
    scopes: dict[str, DataFrame],
) -> DataFrame:
    """Violation counts per check and tenant, zero included.

    ``violations`` maps a check name to its violation rows (with a
    ``client_name``); ``scopes`` maps it to the tenants it applies to. The
    counts are one aggregation over the stacked violations, left-joined to
    the stacked scopes.
    """
    counted = reduce(
        DataFrame.unionByName,
        [v.select(F.lit(name).alias("check_name"), "client_name") for name, v in violations.items()],
    ).groupBy("check_name", "client_name").agg(F.count(F.lit(1)).alias("violations"))
    scope = reduce(
        DataFrame.unionByName,
        [s.select(F.lit(name).alias("check_name"), "client_name") for name, s in scopes.items()],
    )
    return scope.join(counted, ["check_name", "client_name"], "left").select(
        "check_name",
        "client_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )
