"""Daily rollups, the per-tenant campaign mart and the unified mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import (
    MART_KEY,
    PAID_SEARCH_CHANNEL,
    PAID_SEARCH_MEDIUM,
    PAID_SEARCH_SOURCE,
    RunConfig,
)
from marketlens.functions import broadcast_if_small, safe_div

TENANT_KEY = ["client_name", *MART_KEY]

SESSION_MEASURES = {
    "users": "bigint",
    "sessions": "bigint",
    "bounces": "bigint",
    "avg_session_duration": "double",
}
CONVERSION_MEASURES = {
    "transactions": "double",
    "converting_users": "bigint",
    "revenue": "double",
    "total_conversions": "double",
    "purchases": "bigint",
    "leads": "bigint",
    "new_customer_revenue": "double",
    "avg_minutes_to_conversion": "double",
}
COST_MEASURES = {"cost": "double", "clicks": "bigint", "impressions": "bigint"}
MEASURES = {**SESSION_MEASURES, **CONVERSION_MEASURES, **COST_MEASURES}
RATIOS = [
    "bounce_rate", "conversion_rate", "avg_order_value", "roas", "avg_cpc", "ctr",
    "cost_per_acquisition", "new_customer_revenue_ratio",
]
MART_COLUMNS = ["client_name", *MART_KEY, *MEASURES, *RATIOS, "_loaded_at"]
UNIFIED_COLUMNS = [*MART_COLUMNS, "business_type", "_unified_loaded_at"]


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions rolled up to the mart grain.

    ``sessions`` counts distinct session ids regardless of user, so two users
    sharing an id count once; the average duration divides by rows.
    """
    return sessions.groupBy(
        "client_name", F.col("session_date").alias("date"), "channel_grouping", "source", "medium", "campaign"
    ).agg(
        F.countDistinct("user_pseudo_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        F.sum("is_bounce").cast("long").alias("bounces"),
        (F.sum("session_duration_seconds") / F.count(F.lit(1))).alias("avg_session_duration"),
    )


def daily_conversions(conversions: DataFrame) -> DataFrame:
    """Conversions rolled up to the mart grain (channel from the session)."""
    new = F.col("customer_type") == "New Customer"
    return conversions.groupBy(
        "client_name", F.col("conversion_date").alias("date"), "channel_grouping", "source", "medium", "campaign"
    ).agg(
        F.countDistinct("transaction_id").cast("double").alias("transactions"),
        F.countDistinct("user_pseudo_id").alias("converting_users"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).cast("double").alias("total_conversions"),
        F.count_if(F.col("conversion_category") == "Purchase").alias("purchases"),
        F.count_if(F.col("conversion_category") == "Lead").alias("leads"),
        F.sum(F.when(new, F.col("revenue")).otherwise(F.lit(0.0))).alias("new_customer_revenue"),
        F.avg("minutes_to_conversion").alias("avg_minutes_to_conversion"),
    )


def daily_costs(cost: DataFrame) -> DataFrame:
    """Staged cost per date and campaign name, under the paid-search constants."""
    return cost.groupBy("client_name", "date", F.col("campaign_name").alias("campaign")).agg(
        F.sum("cost").alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversions_value").alias("conversions_value"),
    ).select(
        "client_name",
        "date",
        F.lit(PAID_SEARCH_CHANNEL).alias("channel_grouping"),
        F.lit(PAID_SEARCH_SOURCE).alias("source"),
        F.lit(PAID_SEARCH_MEDIUM).alias("medium"),
        "campaign", "cost", "clicks", "impressions", "conversions", "conversions_value",
    )


def build_campaign_mart(
    day_sessions: DataFrame,
    day_conversions: DataFrame,
    day_costs: DataFrame,
    tenants: DataFrame,
    cfg: RunConfig,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Every tenant's daily campaign mart in one plan, by its source mode.

    The three rollups are stacked and grouped once on (tenant, KEY) instead
    of being joined to a key spine, so the mart costs one shuffle of
    rollup-sized data. Each rollup has one row per KEY, so within a group
    every measure comes from exactly one rollup row.

    * full: one row per KEY seen anywhere; a KEY with a NULL part matches
      nothing by plain equality, so all its measures are 0.
    * web: sessions and conversions joined by plain equality, so a KEY
      with a NULL part stays one row per side (``_side`` keeps them apart);
      ratios read the unfilled measures; cost ratios are NULL.
    * ads: cost only; ad conversions and their value stand in for
      transactions and revenue; conversion rate divides by clicks.

    ``null_safe_keys=True`` treats NULL key parts as equal when matching
    the rollups, so a KEY with a NULL part keeps its measures (full mode)
    and stays one row (web mode) instead of the plain-equality behaviour.
    """
    modes = broadcast_if_small(
        tenants.where(F.col("source_mode") != "none").select("client_name", "source_mode")
    )
    s = day_sessions.withColumn("_from", F.lit("s"))
    c = day_conversions.withColumn("_from", F.lit("c"))
    k = day_costs.withColumn("_from", F.lit("k"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [s, c, k])
    mode = F.col("source_mode")
    src = F.col("_from")
    wanted = (
        (mode == "full")
        | ((mode == "web") & src.isin("s", "c"))
        | ((mode == "ads") & (src == "k"))
    )
    null_part = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in MART_KEY])
    split = F.lit(None).cast("string") if null_safe_keys else F.when((mode == "web") & null_part, src)
    rows = stacked.join(modes, "client_name").where(wanted).withColumn("_side", split)
    inputs = [*SESSION_MEASURES, *CONVERSION_MEASURES, *COST_MEASURES, "conversions", "conversions_value"]
    grouped = rows.groupBy("client_name", "source_mode", *MART_KEY, "_side").agg(
        *[F.max(m).alias(m) for m in inputs]
    )
    return _finish_mart(grouped, cfg, null_safe_keys)


# Measures whose unfilled values the web-only ratios read.
UNFILLED = ("bounces", "sessions", "transactions", "revenue", "new_customer_revenue")


def _finish_mart(g: DataFrame, cfg: RunConfig, null_safe_keys: bool = False) -> DataFrame:
    """Zero-fill measures and derive the eight ratios by source mode."""
    mode = F.col("source_mode")
    null_part = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in MART_KEY])
    zero_all = F.lit(False) if null_safe_keys else (mode == "full") & null_part
    ads = mode == "ads"

    def filled(m: str, dtype: str):
        raw = F.col(m)
        if m in ("transactions", "total_conversions"):
            raw = F.when(ads, F.col("conversions")).otherwise(raw)
        elif m == "revenue":
            raw = F.when(ads, F.col("conversions_value")).otherwise(raw)
        return F.when(zero_all, F.lit(0)).otherwise(F.coalesce(raw, F.lit(0))).cast(dtype)

    out = g.select(
        "client_name", "source_mode", *MART_KEY,
        *[filled(m, t).alias(m) for m, t in MEASURES.items()],
        *[F.col(m).alias(f"_raw_{m}") for m in UNFILLED],
    )
    web = mode == "web"
    raw = {m: F.col(f"_raw_{m}") for m in UNFILLED}

    def by_mode(full, web_value, ads_value):
        return F.when(web, web_value).when(ads, ads_value).otherwise(full)

    null = F.lit(None).cast("double")
    out = out.select(
        "*",
        by_mode(safe_div("bounces", "sessions"), safe_div(raw["bounces"], raw["sessions"]), F.lit(0.0)).alias("bounce_rate"),
        by_mode(
            safe_div("transactions", "sessions"),
            safe_div(raw["transactions"], raw["sessions"]),
            safe_div("transactions", "clicks"),
        ).alias("conversion_rate"),
        by_mode(
            safe_div("revenue", "transactions"),
            safe_div(raw["revenue"], raw["transactions"]),
            safe_div("revenue", "transactions"),
        ).alias("avg_order_value"),
        F.when(web, null).otherwise(safe_div("revenue", "cost")).alias("roas"),
        F.when(web, null).otherwise(safe_div("cost", "clicks")).alias("avg_cpc"),
        F.when(web, null).otherwise(safe_div("clicks", "impressions")).alias("ctr"),
        F.when(web, null).otherwise(safe_div("cost", "transactions")).alias("cost_per_acquisition"),
        by_mode(
            safe_div("new_customer_revenue", "revenue"),
            safe_div(raw["new_customer_revenue"], raw["revenue"]),
            F.lit(0.0),
        ).alias("new_customer_revenue_ratio"),
        F.lit(cfg.load_time).cast("timestamp").alias("_loaded_at"),
    )
    return out.where(F.col("date") >= F.lit(cfg.days_before(cfg.mart_days))).select(*MART_COLUMNS)


def build_unified_mart(mart: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """Stack every tenant's mart with its business type and a load stamp."""
    types = broadcast_if_small(tenants.select("client_name", "business_type"))
    return mart.join(types, "client_name").withColumn(
        "_unified_loaded_at", F.lit(cfg.load_time).cast("timestamp")
    ).select(*UNIFIED_COLUMNS)


def campaign_daily_roas(unified: DataFrame) -> DataFrame:
    """Each campaign's daily revenue, cost, transactions and ROAS per tenant."""
    return unified.where(F.col("campaign").isNotNull()).groupBy("client_name", "date", "campaign").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("transactions").alias("transactions"),
    ).withColumn("roas", safe_div("revenue", "cost"))
