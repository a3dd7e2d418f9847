"""Per-tenant executive dashboard and the reports it folds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div
from marketlens.operators.windows import current, previous

PERIOD_MEASURES = {
    "revenue": "double",
    "cost": "double",
    "transactions": "double",
    "sessions": "bigint",
    "users": "bigint",
}


def reporting_tenants(tenants: DataFrame) -> DataFrame:
    """Valid tenants that have at least one source."""
    return tenants.where(F.col("source_mode") != "none").select("client_name")


def tenant_period_totals(unified: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last ``period_days`` against the period before, one row per tenant.

    One conditional aggregation reads the mart once for both periods. Sums
    have no ``otherwise``, so a period without rows is NULL, and a tenant
    without any rows still gets its row through the left join.
    """
    n = cfg.period_days
    periods = {"30d": current(cfg, n), "prev_30d": previous(cfg, n)}
    aggs = [
        F.sum(F.when(cond, F.col(m))).cast(t).alias(f"{m}_{p}")
        for m, t in PERIOD_MEASURES.items()
        for p, cond in periods.items()
    ]
    sums = unified.where(periods["30d"] | periods["prev_30d"]).groupBy("client_name").agg(*aggs)
    out = reporting_tenants(tenants).join(sums, "client_name", "left")
    for p in periods:
        out = out.withColumns(
            {
                f"roas_{p}": safe_div(f"revenue_{p}", f"cost_{p}"),
                f"conversion_rate_{p}": safe_div(f"transactions_{p}", f"sessions_{p}"),
                f"aov_{p}": safe_div(f"revenue_{p}", f"transactions_{p}"),
            }
        )
    cols = [f"{m}_{p}" for m in PERIOD_MEASURES for p in periods]
    ratios = [f"{r}_{p}" for r in ("roas", "conversion_rate", "aov") for p in periods]
    return out.select("client_name", *cols, *ratios)


def tenant_channel_performance(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Current-window revenue, cost, transactions, sessions and rates per channel."""
    return (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("client_name", "channel_grouping")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
            F.sum("transactions").alias("transactions"),
            F.sum("sessions").alias("sessions"),
        )
        .withColumn("roas", safe_div("revenue", "cost"))
        .withColumn("conversion_rate", safe_div("transactions", "sessions"))
    )


def tenant_daily_trend(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Current-window daily totals per tenant; days without rows stay absent."""
    return (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("client_name", "date")
        .agg(
            F.sum("revenue").alias("daily_revenue"),
            F.sum("cost").alias("daily_cost"),
            F.sum("transactions").alias("daily_transactions"),
        )
        .withColumn("daily_roas", safe_div("daily_revenue", "daily_cost"))
    )


def tenant_top_campaigns(unified: DataFrame, cfg: RunConfig, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` highest-revenue (campaign, channel) pairs.

    Ties go to the smaller campaign, then channel (NULL channel last). The
    ``row_number() <= k`` filter lets Spark keep only k rows per tenant
    before the window's shuffle.
    """
    pairs = (
        unified.where(current(cfg, cfg.period_days) & F.col("campaign").isNotNull())
        .groupBy("client_name", "campaign", "channel_grouping")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
            F.sum("transactions").alias("transactions"),
        )
        .withColumn("roas", safe_div("revenue", "cost"))
    )
    w = Window.partitionBy("client_name").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("campaign").asc(), F.col("channel_grouping").asc_nulls_last()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("client_name", "rank", "campaign", "channel_grouping", "revenue", "cost", "transactions", "roas")


def json_payload(df: DataFrame, key: str, sort_fields: list, fields: list[str], name: str) -> DataFrame:
    """Fold rows into one ordered JSON array per ``key`` value.

    Rows are collected with their sort keys in front, sorted, stripped of the
    sort keys and written with NULL fields kept. Each array is bounded by
    the report behind it (channels, top-k campaigns, days of a window).
    """
    sort_struct = F.struct(*[c.alias(f"_s{i}") for i, c in enumerate(sort_fields)])
    item = F.struct(sort_struct.alias("_sort"), F.struct(*fields).alias("_row"))
    folded = df.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return folded.select(
        key,
        F.to_json(F.transform("_items", lambda x: x["_row"]), {"ignoreNullFields": "false"}).alias(name),
    )


def tenant_dashboard(
    totals: DataFrame,
    channels: DataFrame,
    top_campaigns: DataFrame,
    trend: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """One row per tenant: period totals, changes and three JSON payloads.

    Changes are relative for revenue and cost and a difference for ROAS. A
    payload over no rows is the JSON text ``null``.
    """
    ch = json_payload(
        channels,
        "client_name",
        [-F.col("revenue"), F.col("channel_grouping")],
        ["channel_grouping", "revenue", "cost", "roas", "conversion_rate"],
        "channel_performance_json",
    )
    tc = json_payload(
        top_campaigns, "client_name", [F.col("rank")],
        ["campaign", "channel_grouping", "revenue", "roas"], "top_campaigns_json",
    )
    tr = json_payload(
        trend, "client_name", [F.col("date")],
        ["date", "daily_revenue", "daily_cost", "daily_roas"], "daily_trend_json",
    )
    out = totals.join(ch, "client_name", "left").join(tc, "client_name", "left").join(tr, "client_name", "left")
    return out.select(
        "client_name",
        F.lit(cfg.as_of).cast("date").alias("report_date"),
        "revenue_30d",
        "revenue_prev_30d",
        safe_div(F.col("revenue_30d") - F.col("revenue_prev_30d"), "revenue_prev_30d").alias("revenue_change"),
        "cost_30d",
        "cost_prev_30d",
        safe_div(F.col("cost_30d") - F.col("cost_prev_30d"), "cost_prev_30d").alias("cost_change"),
        "roas_30d",
        "roas_prev_30d",
        (F.col("roas_30d") - F.col("roas_prev_30d")).alias("roas_change"),
        "transactions_30d",
        "conversion_rate_30d",
        "aov_30d",
        *[F.coalesce(F.col(c), F.lit("null")).alias(c) for c in ("channel_performance_json", "top_campaigns_json", "daily_trend_json")],
    )
