"""Cross-tenant reports over the unified mart: daily metrics, business-type
summaries, top channels and the portfolio dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div
from marketlens.operators.windows import current, previous


def tenant_daily_metrics(unified: DataFrame) -> DataFrame:
    """Per tenant and date: summed measures and ratios of the sums."""
    sums = unified.groupBy("client_name", "business_type", "date").agg(
        *[F.sum(m).alias(m) for m in ("users", "sessions", "bounces", "revenue", "transactions", "cost", "clicks", "impressions")]
    )
    return sums.withColumns(
        {
            "bounce_rate": safe_div("bounces", "sessions"),
            "conversion_rate": safe_div("transactions", "sessions"),
            "avg_order_value": safe_div("revenue", "transactions"),
            "roas": safe_div("revenue", "cost"),
            "avg_cpc": safe_div("cost", "clicks"),
            "ctr": safe_div("clicks", "impressions"),
        }
    ).select(
        "client_name", "business_type", "date", "users", "sessions", "bounces", "revenue",
        "transactions", "cost", "clicks", "impressions", "bounce_rate", "conversion_rate",
        "avg_order_value", "roas", "avg_cpc", "ctr",
    )


def business_type_summary(daily: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each tenant's current period against the previous one, by business type.

    Tenants need a current-window row. Conversion rate is the plain mean of
    daily rates; ROAS is a ratio of sums. Rows come ordered by business
    type, then revenue descending, then tenant.
    """
    n = cfg.period_days
    cur, prev = current(cfg, n), previous(cfg, n)
    agg = (
        daily.where(cur | prev)
        .groupBy("client_name", "business_type")
        .agg(
            F.max(F.when(cur, F.lit(1))).alias("_has_current"),
            *[F.sum(F.when(c, F.col(m))).alias(f"{m}_{p}") for m in ("revenue", "cost", "transactions") for p, c in (("30d", cur), ("prev_30d", prev))],
            F.avg(F.when(cur, F.col("conversion_rate"))).alias("conversion_rate_30d"),
            F.avg(F.when(prev, F.col("conversion_rate"))).alias("conversion_rate_prev_30d"),
        )
        .where(F.col("_has_current") == 1)
    )
    out = agg.select(
        "client_name", "business_type",
        "revenue_30d", "revenue_prev_30d", "cost_30d", "cost_prev_30d",
        "transactions_30d", "transactions_prev_30d",
        "conversion_rate_30d", "conversion_rate_prev_30d",
        safe_div("revenue_30d", "cost_30d").alias("roas_30d"),
        safe_div("revenue_prev_30d", "cost_prev_30d").alias("roas_prev_30d"),
    )
    out = out.select(
        "*",
        safe_div(F.col("revenue_30d") - F.col("revenue_prev_30d"), "revenue_prev_30d").alias("revenue_change"),
        safe_div(F.col("transactions_30d") - F.col("transactions_prev_30d"), "transactions_prev_30d").alias("transactions_change"),
        (F.col("conversion_rate_30d") - F.col("conversion_rate_prev_30d")).alias("conversion_rate_change"),
        (F.col("roas_30d") - F.col("roas_prev_30d")).alias("roas_change"),
    )
    return out.orderBy("business_type", F.col("revenue_30d").desc_nulls_last(), "client_name")


def business_type_daily(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per business type and date over the mart window: sums, ratios, active tenants."""
    sums = (
        unified.where(current(cfg, cfg.mart_days))
        .groupBy("business_type", "date")
        .agg(
            *[F.sum(m).alias(m) for m in ("users", "sessions", "revenue", "transactions", "cost")],
            F.countDistinct("client_name").alias("active_clients"),
        )
    )
    return sums.select(
        "business_type", "date", "users", "sessions", "revenue", "transactions", "cost",
        safe_div("revenue", "cost").alias("roas"),
        safe_div("transactions", "sessions").alias("conversion_rate"),
        safe_div("revenue", "transactions").alias("avg_order_value"),
        "active_clients",
    )


def business_type_top_channels(unified: DataFrame, cfg: RunConfig, k: int = 5) -> DataFrame:
    """The ``k`` channels with most current-window revenue per business type."""
    per_channel = (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("business_type", "channel_grouping")
        .agg(F.sum("revenue").alias("channel_revenue"), F.sum("cost").alias("_cost"))
        .withColumn("channel_roas", safe_div("channel_revenue", "_cost"))
    )
    w = Window.partitionBy("business_type").orderBy(
        F.col("channel_revenue").desc_nulls_last(), F.col("channel_grouping").asc_nulls_last()
    )
    return (
        per_channel.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("business_type", "rank", "channel_grouping", "channel_revenue", "channel_roas")
    )


def portfolio_dashboard(bt_daily: DataFrame, top_channels: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per business type: current-window totals, mean daily rates and top channels."""
    totals = (
        bt_daily.where(current(cfg, cfg.period_days))
        .groupBy("business_type")
        .agg(
            F.sum("revenue").alias("revenue_30d"),
            F.sum("cost").alias("cost_30d"),
            F.sum("transactions").alias("transactions_30d"),
            F.avg("conversion_rate").alias("avg_conversion_rate_30d"),
            F.avg("roas").alias("avg_roas_30d"),
            F.avg("active_clients").alias("avg_active_clients"),
        )
    )
    item = F.struct(
        F.col("rank"),
        F.struct("channel_grouping", "channel_revenue", "channel_roas").alias("_row"),
    )
    tops = top_channels.groupBy("business_type").agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["_row"]).alias("top_channels")
    )
    return totals.join(tops, "business_type", "left")
