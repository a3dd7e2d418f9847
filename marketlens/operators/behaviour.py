"""Customer and session behaviour reports over sessions and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import broadcast_if_small, event_param, safe_div
from marketlens.operators import staging
from marketlens.operators.sessions import SESSION_KEY


def customer_type_revenue(conversions: DataFrame) -> DataFrame:
    """Monthly conversions, customers and revenue per customer type."""
    return conversions.groupBy(
        "client_name", F.trunc("conversion_date", "month").alias("month"), "customer_type"
    ).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("user_pseudo_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )


def lag_bucket(minutes) -> F.Column:
    """Fixed buckets of minutes from session start to conversion."""
    m = F.col(minutes)
    return (
        F.when(m < 0, "negative")
        .when(m < 5, "0-4")
        .when(m < 15, "5-14")
        .when(m < 60, "15-59")
        .when(m < 240, "60-239")
        .otherwise("240+")
    )


def conversion_lag_profile(conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per tenant, channel and minutes-to-conversion bucket."""
    return (
        conversions.where(F.col("minutes_to_conversion").isNotNull())
        .groupBy("client_name", "channel_grouping", lag_bucket("minutes_to_conversion").alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"))
    )


def engagement_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions, engaged sessions and goal sessions per tenant, day and channel."""
    engaged = F.col("has_engagement") == 1
    goal = F.col("has_conversion") == 1
    return (
        sessions.groupBy("client_name", "session_date", "channel_grouping")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(engaged).alias("engaged_sessions"),
            F.count_if(goal).alias("goal_sessions"),
            F.count_if(engaged & goal).alias("engaged_goal_sessions"),
            F.sum("session_revenue").alias("goal_revenue"),
        )
        .withColumn("engagement_rate", safe_div("engaged_sessions", "sessions"))
        .withColumn("goal_rate", safe_div("goal_sessions", "sessions"))
    )


def entry_pages(events: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """The first known page of each session of the staged days, without query string and fragment.

    Events without a time come last; of several pages at one time the smallest text counts. The first page
    is a minimum, so a hot user's events are combined before they are shuffled.
    """
    location = event_param("event_params", "page_location", "string_value")
    dated = staging.dated_events(events, cfg).select(
        "property_id",
        "user_pseudo_id",
        event_param("event_params", "ga_session_id", "int_value").alias("session_id"),
        F.struct(F.col("event_timestamp").isNull().alias("undated"), "event_timestamp", F.split(location, "[?#]", 2)[0].alias("page")).alias("seen"),
    )
    known = staging.attach_tenants(dated.where("session_id IS NOT NULL AND seen.page IS NOT NULL"), tenants)
    return known.groupBy(*SESSION_KEY).agg(F.min("seen").getField("page").alias("landing_page"))


def landing_page_performance(sessions: DataFrame, pages: DataFrame) -> DataFrame:
    """Sessions, bounces, engagement and goals per tenant and entry page; sessions without a page form a group."""
    same = [sessions[c].eqNullSafe(pages[c]) for c in SESSION_KEY]
    sums = (
        sessions.join(pages, same, "left")
        .groupBy(sessions["client_name"], "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("is_bounce").alias("bounces"),
            F.count_if(F.col("has_engagement") == 1).alias("engaged_sessions"),
            F.count_if(F.col("has_conversion") == 1).alias("goal_sessions"),
            F.sum("session_revenue").alias("goal_revenue"),
        )
    )
    return sums.withColumns({"bounce_rate": safe_div("bounces", "sessions"), "goal_rate": safe_div("goal_sessions", "sessions")})


def device_country_performance(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Sessions, bounces, conversions and revenue per device category and country.

    Both sides are stacked and grouped once, so NULL devices and countries
    group together like any other value (a full outer join by NULL-safe
    keys, in one shuffle).
    """
    keys = ["client_name", "device_category", "country"]
    s = sessions.select(*keys, F.lit(1).alias("_s"), F.col("is_bounce").alias("_b"))
    c = conversions.select(*keys, F.lit(1).alias("_c"), F.col("revenue").alias("_r"))
    stacked = s.unionByName(c, allowMissingColumns=True)
    return (
        stacked.groupBy(*keys)
        .agg(
            F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("sessions"),
            F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bounces"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("conversions"),
            F.sum("_r").alias("revenue"),
        )
        .withColumn("conversion_rate", safe_div("conversions", "sessions"))
    )


def new_customer_acquisition_cost(conversions: DataFrame, cost: DataFrame) -> DataFrame:
    """Monthly ad spend per newly acquired converting customer."""
    new_user = F.when(F.col("customer_type") == "New Customer", F.col("user_pseudo_id"))
    c = conversions.select(
        "client_name", F.trunc("conversion_date", "month").alias("month"), new_user.alias("_new")
    )
    k = cost.select("client_name", F.trunc("date", "month").alias("month"), F.col("cost").alias("_cost"))
    return (
        c.unionByName(k, allowMissingColumns=True)
        .where(F.col("month").isNotNull())
        .groupBy("client_name", "month")
        .agg(
            F.countDistinct("_new").alias("new_customers"),
            F.coalesce(F.sum("_cost"), F.lit(0.0)).alias("cost"),
        )
        .withColumn("cac", safe_div("cost", "new_customers"))
    )


def hourly_traffic_profile(sessions: DataFrame, tenants: DataFrame) -> DataFrame:
    """Sessions, goal sessions and bounces by local hour of session start."""
    zones = broadcast_if_small(tenants.select("client_name", "reporting_time_zone"))
    local = F.from_utc_timestamp(F.timestamp_micros("session_start_timestamp"), F.col("reporting_time_zone"))
    return (
        sessions.where(F.col("session_start_timestamp").isNotNull())
        .join(zones, "client_name")
        .groupBy("client_name", F.hour(local).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("has_conversion") == 1).alias("goal_sessions"),
            F.sum("is_bounce").cast("long").alias("bounces"),
        )
    )
