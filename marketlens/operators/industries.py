"""Industry reports: hotel, beach club and restaurant views of the unified mart.

Each report keeps one row per mart row of its business type in the mart
window and adds KPIs and baselines. Baselines are plain means over the
tenant's rows (not days) per calendar bucket; they are computed as a
grouped aggregate (tenants x buckets rows) and joined back, which lets
Spark aggregate map-side instead of sorting a window per tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div, weekday
from marketlens.operators.windows import current


def _rows_of(unified: DataFrame, business_type: str, cfg: RunConfig) -> DataFrame:
    return unified.where((F.col("business_type") == business_type) & current(cfg, cfg.mart_days))


def _baseline(df: DataFrame, bucket: str, **means) -> DataFrame:
    return df.groupBy("client_name", bucket).agg(*[F.avg(c).alias(name) for name, c in means.items()])


def hotel_channel_effectiveness(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per hotel tenant and channel, over rows with spend: bookings, revenue, rates, ROAS."""
    rows = _rows_of(unified, "hotel", cfg).where(F.col("cost") > 0)
    return (
        rows.groupBy("client_name", "channel_grouping")
        .agg(
            F.sum("transactions").alias("total_bookings"),
            F.sum("revenue").alias("total_revenue"),
            F.avg(safe_div("transactions", "sessions")).alias("avg_booking_rate"),
            F.avg(safe_div("revenue", "transactions")).alias("avg_booking_value"),
            F.sum("cost").alias("_cost"),
        )
        .withColumn("channel_roas", safe_div("total_revenue", "_cost"))
        .drop("_cost")
    )


def hotel_metrics(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Hotel rows with booking KPIs, a weekday booking baseline and channel ROAS."""
    rows = _rows_of(unified, "hotel", cfg).withColumn("_weekday", weekday("date"))
    by_day = _baseline(rows, "_weekday", typical_bookings_for_day="transactions")
    channel = hotel_channel_effectiveness(unified, cfg).select(
        "client_name", "channel_grouping", F.col("channel_roas").alias("channel_specific_roas")
    )
    out = rows.join(by_day, ["client_name", "_weekday"], "left").join(
        channel, ["client_name", "channel_grouping"], "left"
    )
    return out.select(
        "client_name", "date", "channel_grouping", "revenue",
        F.col("transactions").alias("bookings"),
        "sessions",
        F.col("users").alias("unique_visitors"),
        "new_customer_revenue", "cost",
        safe_div("revenue", "transactions").alias("avg_booking_value"),
        safe_div("transactions", "sessions").alias("booking_rate"),
        safe_div("new_customer_revenue", "revenue").alias("new_guest_revenue_ratio"),
        safe_div("revenue", "cost").alias("roas"),
        (F.col("avg_minutes_to_conversion") / F.lit(60.0)).alias("avg_hours_to_booking"),
        "typical_bookings_for_day",
        "channel_specific_roas",
    )


def beach_club_metrics(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Beach-club rows with reservation KPIs and month and day-type baselines."""
    dow = weekday("date")
    rows = _rows_of(unified, "beach_club", cfg).select(
        "*",
        safe_div("revenue", "transactions").alias("avg_spend_per_visit"),
        safe_div("leads", "transactions").alias("upgrade_rate"),
        F.month("date").alias("month"),
        dow.alias("day_of_week"),
        F.when(dow.isin(1, 7), "Weekend").otherwise("Weekday").alias("day_type"),
    )
    by_month = _baseline(
        rows, "month", typical_monthly_reservations="transactions", typical_monthly_upgrade_rate="upgrade_rate"
    )
    by_type = _baseline(rows, "day_type", typical_spend_for_day_type="avg_spend_per_visit")
    out = rows.join(by_month, ["client_name", "month"], "left").join(by_type, ["client_name", "day_type"], "left")
    return out.select(
        "client_name", "date", "channel_grouping", "revenue",
        F.col("transactions").alias("reservations"),
        "sessions", "users",
        F.col("leads").alias("upgrade_purchases"),
        "cost", "avg_spend_per_visit",
        safe_div("transactions", "sessions").alias("reservation_rate"),
        "upgrade_rate",
        safe_div("revenue", "cost").alias("roas"),
        "month", "day_of_week", "day_type",
        "typical_monthly_reservations", "typical_monthly_upgrade_rate", "typical_spend_for_day_type",
    )


def campaign_effectiveness(unified: DataFrame, cfg: RunConfig, min_cost: float = 100.0) -> DataFrame:
    """Per restaurant tenant and campaign: totals, mean CTR and CPC, conversion rate.

    Only campaigns whose total cost exceeds ``min_cost`` are kept.
    """
    rows = _rows_of(unified, "restaurant", cfg)
    agg = rows.groupBy("client_name", "campaign").agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("cost").alias("total_cost"),
        F.avg(safe_div("clicks", "impressions")).alias("avg_ctr"),
        F.avg(safe_div("cost", "clicks")).alias("avg_cpc"),
        F.sum("transactions").alias("_transactions"),
    )
    return (
        agg.where(F.col("total_cost") > min_cost)
        .withColumn("conversion_rate", safe_div("_transactions", "total_clicks"))
        .drop("_transactions")
    )


def restaurant_metrics(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Restaurant rows with ad KPIs, campaign baselines and a weekday click baseline.

    ``hour_of_day`` is the hour of the run time, as the report has always
    shown it; the hourly traffic profile gives the real hour of activity.
    """
    rows = _rows_of(unified, "restaurant", cfg).withColumn("day_of_week", weekday("date"))
    by_day = _baseline(rows, "day_of_week", typical_clicks_for_day="clicks")
    campaigns = campaign_effectiveness(unified, cfg).select(
        "client_name", "campaign",
        F.col("avg_ctr").alias("campaign_avg_ctr"),
        F.col("conversion_rate").alias("campaign_conversion_rate"),
    )
    out = rows.join(campaigns, ["client_name", "campaign"], "left").join(by_day, ["client_name", "day_of_week"], "left")
    return out.select(
        "client_name", "date", "campaign", "cost", "clicks", "impressions",
        F.col("transactions").alias("conversions"),
        F.col("revenue").alias("conversion_value"),
        safe_div("clicks", "impressions").alias("ctr"),
        safe_div("cost", "clicks").alias("cpc"),
        safe_div("cost", "transactions").alias("cost_per_conversion"),
        safe_div("revenue", "cost").alias("roas"),
        "day_of_week",
        F.lit(cfg.now.hour).cast("int").alias("hour_of_day"),
        "campaign_avg_ctr", "campaign_conversion_rate", "typical_clicks_for_day",
    )
