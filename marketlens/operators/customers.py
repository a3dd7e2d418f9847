"""How customers develop over the whole history: monthly cohorts and the way to the first conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import CONVERSION_EVENT_NAMES, RunConfig
from marketlens.functions import channel_grouping, safe_div, to_utc_date
from marketlens.functions.ranks import exact_median

USER = ["client_name", "user_pseudo_id"]
MICROS_PER_HOUR = 3_600_000_000


def events_of_known_users(staged: DataFrame, cfg: RunConfig) -> DataFrame:
    """Staged events with a user and a plausible time: at most two years before the run, and no later than its date."""
    oldest = cfg.now.replace(year=cfg.now.year - 2)
    at = F.timestamp_micros("event_timestamp")
    return staged.where(F.col("user_pseudo_id").isNotNull() & (at >= F.lit(oldest).cast("timestamp")) & (to_utc_date("event_timestamp") <= F.lit(cfg.as_of)))


def customer_cohort_value(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Conversions and revenue of each month's new customers in every month since, up to the run date.

    Events are first summed per user and month, so that what a task holds of one user is a row per month.
    """
    month = F.trunc(to_utc_date("event_timestamp"), "month")
    sold = events.where(F.col("event_name").isin(*CONVERSION_EVENT_NAMES))
    monthly = sold.groupBy(*USER, month.alias("month")).agg(F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"))
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy(*USER)))
    key = ["client_name", "cohort_month", "month"]
    sums = cohorts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("conversions").alias("conversions"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    # Every customer of a cohort converts in its first month.
    first = sums.where("month = cohort_month").select("client_name", "cohort_month", F.col("active_customers").alias("customers"))
    last = F.lit(cfg.as_of.replace(day=1))
    grid = first.select("*", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("client_name", "cohort_month").orderBy("month")
    filled = grid.join(sums, key, "left").fillna(0, ["active_customers", "conversions", "revenue"])
    return filled.withColumn("cumulative_revenue", F.sum("revenue").over(so_far)).select(
        "client_name",
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "active_customers",
        "conversions",
        "revenue",
        "cumulative_revenue",
        safe_div("cumulative_revenue", "customers").alias("value_per_customer"),
    )


def conversion_velocity(events: DataFrame) -> DataFrame:
    """Per tenant and first channel: users, how many converted, and how long they took."""
    at = F.col("event_timestamp")
    sold = F.col("event_name").isin(*CONVERSION_EVENT_NAMES)
    users = events.groupBy(*USER).agg(
        F.min(F.struct(at.alias("at"), channel_grouping("source", "medium").alias("channel"))).alias("touch"), F.min(F.when(sold, at)).alias("converted")
    )
    key = ["client_name", "first_channel"]
    each = users.select(
        "client_name",
        F.col("touch.channel").alias("first_channel"),
        (F.col("converted") - F.col("touch.at")).alias("taken"),
        (to_utc_date("converted") == to_utc_date("touch.at")).alias("same_day"),
    )
    sums = each.groupBy(*key).agg(
        F.count(F.lit(1)).alias("users"), F.count("taken").alias("converting_users"), F.count_if("same_day").alias("same_day_users"), F.avg("taken").alias("mean")
    )
    return sums.join(exact_median(each, key, "taken"), key, "left").select(
        *key,
        "users",
        "converting_users",
        safe_div("converting_users", "users").alias("conversion_share"),
        "same_day_users",
        (F.col("mean") / MICROS_PER_HOUR).alias("mean_hours"),
        (F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
    )
