"""Conversions prepared for upload to the ad platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import broadcast_if_small
from marketlens.functions.sequence import latest_within_groups

UPLOAD_COLUMNS = ["client_name", "customer_id", "click_id", "conversion_name", "conversion_time", "value", "currency", "order_id"]
NOT_SET = "(not set)"
USER = ["client_name", "user_pseudo_id"]


def click_conversion_upload(conversions: DataFrame, staged: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each conversion of an ad tenant with the last ad click of its user before it, every order once.

    Clicks are staged events that carry a click id; of several at one time the greatest id counts.
    Conversions without a user, a time or an earlier click are left out, because the platform cannot match
    them. Of the rows of one order the earliest stays; without an order id only exact repeats go.
    """
    accounts = broadcast_if_small(tenants.where("has_ads").select("client_name", F.col("ads_customer_id").alias("customer_id")))
    known = F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    clicks = staged.where(known & F.col("gclid").isNotNull()).select(*USER, "event_timestamp", F.col("gclid").alias("_click")).distinct()
    order = F.when(F.col("transaction_id") != NOT_SET, F.col("transaction_id"))
    sold = conversions.where(known).select(
        *USER,
        "event_timestamp",
        F.struct(F.col("conversion_type").alias("name"), F.col("revenue").alias("value"), "currency", order.alias("order_id")).alias("_sold"),
    )
    both = sold.unionByName(clicks, allowMissingColumns=True).join(accounts, "client_name")
    matched = latest_within_groups(both, USER, "event_timestamp", "_click", "click_id").where(F.col("_sold").isNotNull() & F.col("click_id").isNotNull())
    rows = matched.select(
        "client_name",
        "customer_id",
        "click_id",
        F.col("_sold.name").alias("conversion_name"),
        F.timestamp_micros("event_timestamp").alias("conversion_time"),
        "_sold.value",
        "_sold.currency",
        "_sold.order_id",
    )
    key = ["client_name", "customer_id", "conversion_name", "order_id"]
    first = F.min(F.struct("conversion_time", "click_id", "value", "currency")).alias("first")
    orders = rows.where(F.col("order_id").isNotNull()).groupBy(*key).agg(first).select(*key, "first.*")
    return orders.select(*UPLOAD_COLUMNS).unionAll(rows.where(F.col("order_id").isNull()).distinct().select(*UPLOAD_COLUMNS))
