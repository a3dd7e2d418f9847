"""Sessions and per-user profiles built from staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import broadcast_if_small, channel_grouping, to_utc_date, utc_datetime

SESSION_KEY = ["client_name", "user_pseudo_id", "session_id"]

SESSION_COLUMNS = [
    "client_name", "user_pseudo_id", "session_id", "session_start_timestamp",
    "session_end_timestamp", "session_start_time", "session_end_time", "session_date",
    "unique_events", "total_events", "source", "medium", "campaign", "device_category",
    "country", "has_conversion", "has_engagement", "session_revenue", "currency", "gclids",
    "session_duration_seconds", "is_bounce", "channel_grouping", "attribution_id", "_loaded_at",
]


def in_list(values_col: str, name_col: str = "event_name"):
    """True when the event name is in the tenant's list (NULL or empty list: never)."""
    return F.coalesce(F.array_contains(F.col(values_col), F.col(name_col)), F.lit(False))


def build_sessions(staged: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per (tenant, user, session id) with timing, traffic and goals.

    A single aggregation: every measure is a partial-aggregatable function
    (min, max, count, sum, bounded sets), so a hot user or session is
    combined map-side before the shuffle. Traffic attributes are separate
    maxima over ``session_start`` rows; goal flags and revenue use the
    tenant's own event lists, brought in by a size-checked broadcast.
    """
    lists = broadcast_if_small(tenants.select("client_name", "conversion_events", "engagement_events"))
    ev = staged.where(F.col("session_id").isNotNull()).join(lists, "client_name", "left")
    is_start = F.col("event_name") == F.lit("session_start")
    is_goal = in_list("conversion_events")

    def at_start(c: str):
        return F.max(F.when(is_start, F.col(c))).alias(c)

    agg = ev.groupBy(*SESSION_KEY).agg(
        F.min("event_timestamp").alias("session_start_timestamp"),
        F.max("event_timestamp").alias("session_end_timestamp"),
        F.size(F.collect_set("event_name")).cast("long").alias("unique_events"),
        F.count(F.lit(1)).alias("total_events"),
        at_start("source"),
        at_start("medium"),
        at_start("campaign"),
        at_start("device_category"),
        at_start("country"),
        F.max(F.when(is_goal, 1).otherwise(0)).cast("long").alias("has_conversion"),
        F.max(F.when(in_list("engagement_events"), 1).otherwise(0)).cast("long").alias("has_engagement"),
        F.sum(F.when(is_goal, F.col("revenue")).otherwise(F.lit(0.0))).alias("session_revenue"),
        F.max(F.when(is_goal, F.col("currency"))).alias("currency"),
        F.array_sort(F.collect_set("gclid")).alias("_gclids"),
    )
    session_date = to_utc_date("session_start_timestamp")
    out = (
        agg.withColumn("session_start_time", utc_datetime("session_start_timestamp"))
        .withColumn("session_end_time", utc_datetime("session_end_timestamp"))
        .withColumn("session_date", session_date)
        .withColumn("gclids", F.when(F.size("_gclids") > 0, F.array_join("_gclids", ",")))
        .withColumn(
            "session_duration_seconds",
            F.expr("(session_end_timestamp - session_start_timestamp) div 1000000"),
        )
        .withColumn("is_bounce", F.when(F.col("total_events") == 1, 1).otherwise(0).cast("long"))
        .withColumn("channel_grouping", channel_grouping("source", "medium"))
        .withColumn("attribution_id", attribution_id())
        .withColumn("_loaded_at", F.lit(cfg.load_time).cast("timestamp"))
    )
    return out.select(*SESSION_COLUMNS)


def attribution_id():
    """Click ids when present; else an inferred id for google/cpc traffic.

    The inferred id is ``inferred_<campaign>_<yyyy-MM-dd>`` and is NULL when
    the campaign is NULL (plain concatenation, not NULL-skipping).
    """
    google_cpc = (F.lower("source") == "google") & (F.lower("medium") == "cpc")
    inferred = F.concat(
        F.lit("inferred_"), F.col("campaign"), F.lit("_"), F.date_format("session_date", "yyyy-MM-dd")
    )
    return F.when(F.col("gclids").isNotNull(), F.col("gclids")).when(google_cpc, inferred)


def user_profiles(events: DataFrame) -> DataFrame:
    """One profile per (property, user): first visit, device and country.

    ``first_visit`` is the earliest ``first_visit`` event; device and
    country come from the earliest timestamped row that has them, ties
    broken by the smaller value (a struct minimum, which aggregates
    map-side, so a hot user costs no more than any other).
    """
    ts = F.col("event_timestamp")
    device = F.col("device.category")
    country = F.col("geo.country")
    first_visit = F.min(F.when(F.col("event_name") == "first_visit", ts))
    earliest_device = F.min(F.when(ts.isNotNull() & device.isNotNull(), F.struct(ts.alias("t"), device.alias("v"))))
    earliest_country = F.min(
        F.when(ts.isNotNull() & country.isNotNull(), F.struct(ts.alias("t"), country.alias("v")))
    )
    return events.groupBy("property_id", "user_pseudo_id").agg(
        F.timestamp_micros(first_visit).alias("first_visit"),
        earliest_device.getField("v").alias("device"),
        earliest_country.getField("v").alias("country"),
    )
