"""Attribution beyond the mart's name match: click ids and multi-touch credit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sequence import running_sums, sequence_within_groups
from marketlens.operators.sessions import SESSION_KEY
from marketlens.sources.sinks import stored

USER = ["client_name", "user_pseudo_id"]
DAY = ["client_name", "date"]


def click_id_cost_attribution(sessions: DataFrame, conversions: DataFrame, day_costs: DataFrame) -> DataFrame:
    """Spread each tenant-day's ad cost over the click ids of that day's sessions.

    A click id (``gclid``) marks one paid click, so campaign names play no part.
    One row per click id and session: every click id of a day costs the same, one
    seen in several sessions splits its cost among them, and a session with several
    splits its conversions and revenue. A day with cost but no click id keeps its
    cost in a row without one, so the costs add up to what the platform charged.
    """
    converted = conversions.where(F.col("session_start_time").isNotNull()).groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("_conversions"), F.sum("revenue").alias("_revenue")
    )
    ids = F.array_distinct(F.split("gclids", ","))
    clicked = stored(
        sessions.where(F.col("gclids").isNotNull())
        .join(converted, SESSION_KEY, "left")
        .select(
            *SESSION_KEY,
            F.col("session_date").alias("date"),
            (F.coalesce("_conversions", F.lit(0)) / F.size(ids)).alias("conversions"),
            (F.coalesce("_revenue", F.lit(0.0)) / F.size(ids)).alias("revenue"),
            F.explode(ids).alias("gclid"),
        )
    )
    seen = clicked.groupBy(*DAY, "gclid").agg(F.count(F.lit(1)).alias("_sessions"))
    days = day_costs.groupBy(*DAY).agg(F.sum("cost").alias("_cost")).join(
        seen.groupBy(*DAY).agg(F.count(F.lit(1)).alias("_ids")), DAY, "left"
    )
    columns = [*SESSION_KEY, "date", "gclid", "conversions", "revenue"]
    share = F.coalesce(F.col("_cost") / F.col("_ids") / F.col("_sessions"), F.lit(0.0)).alias("cost")
    attributed = clicked.join(seen, [*DAY, "gclid"]).join(days, DAY, "left").select(*columns, share)
    unattributed = days.where("_ids IS NULL").select(
        *DAY, F.lit(0.0).alias("conversions"), F.lit(0.0).alias("revenue"), F.col("_cost").alias("cost")
    )
    return attributed.unionByName(unattributed, allowMissingColumns=True)


def _credited_timeline(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each linkable user's touches (kind 0) and conversions (kind 1) in time order.

    ``n`` counts the touches so far. Of the conversions with an earlier touch, ``c`` and ``r`` sum number
    and revenue, ``s`` and ``sr`` the share of one touch in them; ``<name>_total`` is the user's total.
    """
    touches = sessions.where("user_pseudo_id IS NOT NULL AND session_start_timestamp IS NOT NULL").select(
        *USER, F.col("session_start_timestamp").alias("ts"), F.lit(0).alias("kind"), "channel_grouping"
    )
    converted = conversions.where("user_pseudo_id IS NOT NULL").select(
        *USER, F.col("event_timestamp").alias("ts"), F.lit(1).alias("kind"), "revenue"
    )
    ties = [F.col(c).asc_nulls_first() for c in ("kind", "channel_grouping", "revenue")]
    timeline = touches.unionByName(converted, allowMissingColumns=True)
    counted = running_sums(timeline, USER, "ts", ties, {"n": (F.col("kind") == 0).cast("long")})
    credited = (F.col("kind") == 1) & (F.col("n") > 0)
    sums = {
        "c": F.when(credited, F.lit(1)),
        "r": F.when(credited, F.col("revenue")),
        "s": F.when(credited, F.lit(1.0) / F.col("n")),
        "sr": F.when(credited, F.col("revenue") / F.col("n")),
    }
    return running_sums(counted, USER, "ts", ties, sums)


def multi_touch_paths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each converting user's channel path, one row per touch with its credit under three models.

    Touches are the user's sessions by start time; a conversion's path is the
    touches that started at or before it. ``first_touch`` and ``last_touch`` credit
    the whole conversion to one end of the path, ``linear`` credits each of its n
    touches with 1/n; ``<model>_revenue`` shares out the revenue alike. Conversions
    without an earlier touch are credited to one row per user without a touch. Users
    with a NULL id cannot be linked across sessions and are left out.
    """
    timeline = stored(_credited_timeline(sessions, conversions))
    latest = timeline.where("kind = 1").groupBy(*USER, "n").agg(
        F.count(F.lit(1)).alias("_latest"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("_latest_revenue")
    )
    is_first = F.col("n") == 1
    touches = timeline.where("kind = 0 AND c_total > 0").join(latest, [*USER, "n"], "left").select(
        *USER,
        F.col("n").alias("touch_number"),
        F.col("ts").alias("touch_timestamp"),
        "channel_grouping",
        F.when(is_first, F.col("c_total")).otherwise(0).cast("double").alias("first_touch"),
        F.coalesce("_latest", F.lit(0)).cast("double").alias("last_touch"),
        (F.col("s_total") - F.col("s")).alias("linear"),
        F.when(is_first, F.col("r_total")).otherwise(0.0).alias("first_touch_revenue"),
        F.coalesce("_latest_revenue", F.lit(0.0)).alias("last_touch_revenue"),
        (F.col("sr_total") - F.col("sr")).alias("linear_revenue"),
    )
    models = ("first_touch", "last_touch", "linear")
    untouched = latest.where("n = 0").select(
        *USER,
        *[F.col("_latest").cast("double").alias(model) for model in models],
        *[F.col("_latest_revenue").alias(f"{model}_revenue") for model in models],
    )
    return touches.unionByName(untouched, allowMissingColumns=True)


def conversion_paths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each converting user's ordered channel path, one row per touch.

    A converting user has at least one conversion with an earlier touch.
    Rows carry the touch number, its start and channel, how many of the
    user's conversions come after it and its linear credit (the sum of 1/n
    over those conversions). The path stays as rows, so a user with a very
    long history is never collected into one value.
    """
    return _credited_timeline(sessions, conversions).where("kind = 0 AND c_total > 0").select(
        *USER,
        F.col("n").alias("touch_number"),
        F.col("ts").alias("touch_timestamp"),
        "channel_grouping",
        (F.col("c_total") - F.col("c")).cast("long").alias("conversions_after"),
        (F.col("s_total") - F.col("s")).alias("linear_credit"),
    )


def channel_steps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """How often users of a tenant go from one channel to the next, and how often that session converts.

    A conversion ends a path; the session after it starts a new one, as the first session of a user does.
    Such steps have no ``origin``.
    """
    sold = conversions.select(*SESSION_KEY).distinct().withColumn("converted", F.lit(True))
    visits = (
        sessions.where("user_pseudo_id IS NOT NULL")
        .select(*SESSION_KEY, "session_start_timestamp", "channel_grouping")
        .join(sold, SESSION_KEY, "left")
        .select(*USER, "session_id", "session_start_timestamp", F.struct("channel_grouping", F.coalesce("converted", F.lit(False)).alias("converted")).alias("visit"))
    )
    ordered = sequence_within_groups(visits, USER, "session_start_timestamp", [F.col("session_id")], "number", "before", value="visit")
    origin = F.when(~F.col("before.converted"), F.col("before.channel_grouping"))
    return ordered.groupBy("client_name", origin.alias("origin"), "visit.channel_grouping").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("visit.converted").alias("converted")
    )


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """The effect of each channel of one tenant, from its row per pair of channels."""
    channels = sorted(steps["channel_grouping"].unique())
    at = {channel: i for i, channel in enumerate(channels)}
    start = np.zeros(len(channels))
    onward = np.zeros((len(channels), len(channels)))
    visits, sold = np.zeros(len(channels)), np.zeros(len(channels))
    for origin, channel, count, converted in steps[["origin", "channel_grouping", "steps", "converted"]].itertuples(index=False):
        (start if pd.isna(origin) else onward[at[origin]])[at[channel]] += count
        visits[at[channel]] += count
        sold[at[channel]] += converted
    # Every session is left once: for a conversion, another channel, or good.
    start, onward, success = start / start.sum(), onward / visits[:, None], sold / visits

    def reached(open_channels: np.ndarray) -> float:
        return float(start * open_channels @ np.linalg.solve(np.eye(len(channels)) - onward * open_channels, success))

    total = reached(np.ones(len(channels)))
    effect = np.full(len(channels), np.nan)
    if sold.any():
        effect = np.array([1 - reached(np.arange(len(channels)) != i) / total for i in range(len(channels))])
    credit = sold.sum() * effect / effect.sum()
    return pd.DataFrame(
        {
            "client_name": steps["client_name"].iloc[0],
            "channel_grouping": channels,
            "sessions": visits.astype(int),
            "removal_effect": effect,
            "credited_conversions": credit,
        }
    )


def channel_removal_effect(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """The share of conversions that each tenant would lose without a channel, and the conversions it earns by that.

    Paths of users who never convert count too. They are summed up as a random walk over channels, whose
    steps are as likely as they are frequent; without a channel, a walk that enters it is lost. Only the
    counts per pair of channels leave Spark's own operators. Both values are NULL for tenants without conversions.
    """
    schema = "client_name string, channel_grouping string, sessions long, removal_effect double, credited_conversions double"
    return channel_steps(sessions, conversions).groupBy("client_name").applyInPandas(removal_effects, schema)
