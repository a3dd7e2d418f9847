"""Scalar building blocks.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def event_param(params, key: str, slot: str) -> Column:
    """Typed value of ``key`` in a key/value parameter array.

    The first entry wins when a key repeats; a missing key, a NULL or an
    empty array give NULL. ``array_position`` + ``get`` keep this a plain
    (code-generated) array lookup instead of a lambda per row.
    """
    p = col(params)
    position = F.array_position(p.getField("key"), F.lit(key))
    return F.get(p.getField("value").getField(slot), position - F.lit(1))


def channel_grouping(source, medium) -> Column:
    """One of nine channel groups from traffic source and medium.

    First match wins; source and medium are lower-cased (never trimmed),
    except for the Direct rule, which needs the exact text.
    """
    raw_s, raw_m = col(source), col(medium)
    s, m = F.lower(raw_s), F.lower(raw_m)
    return (
        F.when((s == "google") & (m == "cpc"), "Google Ads")
        .when((s == "facebook") & m.isin("cpc", "paid"), "Facebook Ads")
        .when((s == "instagram") & m.isin("cpc", "paid"), "Instagram Ads")
        .when(m == "organic", "Organic Search")
        .when(m == "social", "Organic Social")
        .when(m == "email", "Email")
        .when((raw_s == "(direct)") & (raw_m == "(none)"), "Direct")
        .when(m.contains("paid") | (m == "cpc"), "Other Paid")
        .otherwise("Other")
    )


def utc_datetime(micros) -> Column:
    """Epoch microseconds as a UTC timestamp_ntz (wall clock in UTC)."""
    return F.timestamp_micros(col(micros)).cast("timestamp_ntz")


def to_utc_date(micros) -> Column:
    """UTC calendar date of epoch microseconds (session time zone is UTC)."""
    return F.to_date(F.timestamp_micros(col(micros)))


def yyyymmdd(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def shard_is_daily(shard) -> Column:
    """True for a daily export shard (eight digits), false for intraday ones."""
    return col(shard).rlike("^[0-9]{8}$")


def weekday(date) -> Column:
    """Day of week, Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(col(date))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")
