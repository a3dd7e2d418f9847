"""Cheap estimates for very large groups: distinct users and duration quantiles.

Both are sketch aggregates (HyperLogLog++ and Greenwald-Khanna summaries)
that merge map-side, so their memory per group is fixed however many rows
a hot tenant or day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# group well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


# Independent sketches per group, each hashing the id with its own salt.
SKETCHES = 3


def approx_daily_users(sessions: DataFrame, rsd: float = DISTINCT_RSD, sketches: int = SKETCHES) -> DataFrame:
    """Estimated distinct users per tenant, session date and channel.

    A single sketch is exact for small groups unless two users land in the
    same register, which for a group of a dozen users is already a large
    relative error. Several sketches over differently salted ids fail
    independently and a sketch never overcounts a small group, so the
    largest estimate is exact unless every sketch collides; for large
    groups taking the largest adds well under one standard error.
    """
    user = F.col("user_pseudo_id")
    estimates = [
        F.approx_count_distinct(F.concat(F.lit(f"{i}:"), user), rsd) for i in range(sketches)
    ]
    users = estimates[0] if sketches == 1 else F.greatest(*estimates)
    return sessions.groupBy("client_name", "session_date", "channel_grouping").agg(
        users.cast("double").alias("users_approx")
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile session duration per tenant and channel."""
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.where(F.col("session_duration_seconds").isNotNull())
        .groupBy("client_name", "channel_grouping")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "client_name", "channel_grouping", "sessions",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )
