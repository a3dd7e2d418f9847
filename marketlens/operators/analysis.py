"""Analyst reports over the unified mart: monthly channel ROAS, campaigns
under target, channel efficiency, growth and market share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div
from marketlens.operators.dashboards import tenant_period_totals
from marketlens.operators.windows import current, previous


def month_roas_by_channel(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Revenue, cost and ROAS per channel for the calendar month of the run date."""
    first = cfg.as_of.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    in_month = (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(nxt))
    return (
        unified.where(in_month)
        .groupBy("client_name", "channel_grouping")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("cost").alias("total_cost"))
        .withColumn("roas", safe_div("total_revenue", "total_cost"))
        .orderBy("client_name", F.col("total_revenue").desc_nulls_last(), "channel_grouping")
    )


def underperforming_campaigns(
    unified: DataFrame, cfg: RunConfig, min_cost: float = 100.0, max_roas: float = 2.0
) -> DataFrame:
    """(campaign, channel) pairs whose ROAS over well-funded rows stays below target.

    The cost floor applies to mart rows before grouping; a NULL ROAS is
    dropped. Ordered by spend descending.
    """
    rows = unified.where(current(cfg, cfg.period_days) & (F.col("cost") > min_cost))
    return (
        rows.groupBy("client_name", "campaign", "channel_grouping")
        .agg(F.sum("cost").alias("total_cost"), F.sum("revenue").alias("total_revenue"))
        .withColumn("roas", safe_div("total_revenue", "total_cost"))
        .where(F.col("roas") < max_roas)
        .orderBy(F.col("total_cost").desc(), "client_name", "campaign", "channel_grouping")
    )


def efficiency_score(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """ROAS times conversion rate per tenant and channel over the current window."""
    sums = (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("client_name", "channel_grouping")
        .agg(*[F.sum(m).alias(m) for m in ("revenue", "cost", "transactions", "sessions")])
    )
    return sums.select(
        "client_name",
        "channel_grouping",
        safe_div("revenue", "cost").alias("roas"),
        safe_div("transactions", "sessions").alias("conversion_rate"),
    ).withColumn("efficiency_score", F.col("roas") * F.col("conversion_rate"))


GROWTH_MEASURES = ("revenue", "cost", "transactions", "sessions")


def growth_rate(unified: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """Period-over-period growth of four measures, one row per tenant and measure."""
    totals = tenant_period_totals(unified, tenants, cfg)
    stacked = totals.select(
        "client_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"{m}_30d").cast("double").alias("current_value"),
                        F.col(f"{m}_prev_30d").cast("double").alias("previous_value"),
                    )
                    for m in GROWTH_MEASURES
                ]
            )
        ).alias("g"),
    ).select("client_name", "g.*")
    return stacked.withColumn(
        "growth_rate", safe_div(F.col("current_value") - F.col("previous_value"), "previous_value")
    )


def revenue_change_drivers(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Split each tenant's revenue change between two periods into traffic, conversion rate and order value.

    One factor changes at a time, in that order, so the three effects add up to the change. They are NULL
    if the previous period had no sessions or no transactions to compare with.
    """
    periods = {"30d": current(cfg, cfg.period_days), "prev_30d": previous(cfg, cfg.period_days)}
    measures = {"revenue": "double", "sessions": "bigint", "transactions": "double"}
    sums = unified.where(periods["30d"] | periods["prev_30d"]).groupBy("client_name").agg(
        *[F.coalesce(F.sum(F.when(rows, F.col(m))), F.lit(0)).cast(t).alias(f"{m}_{p}") for m, t in measures.items() for p, rows in periods.items()]
    )
    (r, r0), (s, s0), (t, t0) = ((F.col(f"{m}_30d"), F.col(f"{m}_prev_30d")) for m in measures)
    comparable = (s0 != 0) & (t0 != 0)
    effects = {
        "traffic_effect": (s - s0) * r0 / s0,
        "conversion_effect": (t - s * t0 / s0) * r0 / t0,
        "order_value_effect": r - t * r0 / t0,
    }
    return sums.withColumn("revenue_change", r - r0).withColumns({name: F.when(comparable, effect) for name, effect in effects.items()})


def market_share(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each tenant's share of its business type's current-window revenue.

    The type total is a window sum over the per-tenant rows, which are few
    (one per tenant), so no second pass over the mart is needed.
    """
    per_tenant = (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("business_type", "client_name")
        .agg(F.sum("revenue").alias("client_revenue"))
    )
    total = F.sum("client_revenue").over(Window.partitionBy("business_type"))
    return per_tenant.withColumn("business_type_revenue", total).withColumn(
        "market_share", safe_div("client_revenue", "business_type_revenue")
    )
