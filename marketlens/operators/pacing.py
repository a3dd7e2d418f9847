"""Campaign spend against an even daily pace of the monthly budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.joins import broadcast_if_small


def campaign_pacing(current_ads: DataFrame, budgets: DataFrame, tenants: DataFrame, until: dt.date) -> DataFrame:
    """Month-to-date spend of every campaign beside its budget's even share of the same days.

    ``current_ads`` holds the latest delivery of each account-day and ``until`` is the last day counted.
    Of the budgets set for the month by the end of that day the latest counts; equally late ones
    give the largest. A campaign appears with spend or a budget row, also where the other is missing.
    """
    month = until.replace(day=1)
    days_in_month = ((month + dt.timedelta(days=32)).replace(day=1) - month).days
    key = ["customer_id", "campaign_id"]
    spend = (
        current_ads.where(F.col("segments_date").between(F.lit(month), F.lit(until)))
        .groupBy(*key)
        .agg(F.max("campaign_base_campaign").alias("campaign_name"), F.sum("metrics_cost_micros").alias("spend_micros"))
    )
    set_in_time = F.col("changed_at") < F.lit(dt.datetime.combine(until + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    latest = F.max(F.struct("changed_at", "budget_micros"))  # NULL sorts below every budget
    budget = budgets.where((F.col("budget_month") == F.lit(month)) & set_in_time).groupBy(*key).agg(latest.alias("latest"))
    accounts = tenants.where("has_ads").select("client_name", F.col("ads_customer_id").alias("customer_id"))
    even_pace = F.col("monthly_budget") * until.day / days_in_month
    return (
        spend.join(budget, key, "full")
        .join(broadcast_if_small(accounts), "customer_id")
        .withColumn("monthly_budget", F.col("latest.budget_micros") / F.lit(1_000_000.0))
        .withColumn("spend_to_date", F.coalesce("spend_micros", F.lit(0)) / F.lit(1_000_000.0))
        .withColumn("even_pace", even_pace)
        .select(
            "client_name",
            "campaign_id",
            "campaign_name",
            "monthly_budget",
            "spend_to_date",
            "even_pace",
            (F.col("spend_to_date") - F.col("even_pace")).alias("over_pace"),
            F.try_divide("spend_to_date", "even_pace").alias("pace_ratio"),
        )
    )
