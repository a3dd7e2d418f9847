"""Week-over-week metrics, prioritised alerts, KPI grades and trend alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div
from marketlens.operators.windows import current, previous

# Alert rules in priority order: (rule number, status).
ALERT_RULES = [
    (1, "Revenue down >20%"),
    (2, "Transactions down >20%"),
    (3, "ROAS below threshold"),
    (4, "Cost ratio too high"),
]


def week_over_week(unified: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per tenant: last-week and previous-week totals plus 30-day mean rates.

    Weekly sums are 0 for an empty week. The 30-day means average row-level
    ratios (rows without cost are skipped for ROAS), not ratios of sums.
    """
    n = cfg.week_days
    cur, prev = current(cfg, n), previous(cfg, n)
    month = current(cfg, cfg.period_days)
    weekly = [
        F.sum(F.when(c, F.col(m)).otherwise(F.lit(0))).cast("double").alias(f"{m}_{p}")
        for p, c in (("7d", cur), ("prev_7d", prev))
        for m in ("revenue", "cost", "transactions")
    ]
    return unified.groupBy("client_name", "business_type").agg(
        *weekly,
        F.avg(F.when(month, safe_div("revenue", "cost"))).alias("avg_roas_30d"),
        F.avg(F.when(month, F.col("conversion_rate"))).alias("avg_conversion_rate_30d"),
    ).select(
        "client_name", "business_type", "revenue_7d", "cost_7d", "transactions_7d",
        "revenue_prev_7d", "cost_prev_7d", "transactions_prev_7d", "avg_roas_30d",
        "avg_conversion_rate_30d",
    )


def performance_alerts(wow: DataFrame, thresholds: DataFrame) -> DataFrame:
    """At most one alert per tenant: the first of four rules that holds.

    The ROAS thresholds are filtered to their metric before the (fixed,
    twelve-row) threshold table is broadcast. Tenants with no rule holding
    are omitted; rows come in rule order, then revenue descending.
    """
    roas = F.broadcast(
        thresholds.where(F.col("metric_name") == "roas").select(
            "business_type", F.col("good_threshold").alias("roas_target"), F.col("warning_threshold").alias("_warning")
        )
    )
    x = wow.join(roas, "business_type", "left").select(
        "*",
        safe_div(F.col("revenue_7d") - F.col("revenue_prev_7d"), "revenue_prev_7d").alias("revenue_change"),
        safe_div(F.col("transactions_7d") - F.col("transactions_prev_7d"), "transactions_prev_7d").alias("transaction_change"),
        safe_div("cost_7d", "revenue_7d").alias("current_cost_ratio"),
    )
    conditions = [
        F.col("revenue_change") < -0.2,
        F.col("transaction_change") < -0.2,
        F.col("avg_roas_30d") < F.col("_warning"),
        F.col("cost_7d") > F.col("revenue_7d") * 0.5,
    ]
    rule = F.lit(None).cast("int")
    status = F.lit(None).cast("string")
    for (number, text), cond in reversed(list(zip(ALERT_RULES, conditions))):
        rule = F.when(cond, F.lit(number)).otherwise(rule)
        status = F.when(cond, F.lit(text)).otherwise(status)
    flagged = x.withColumn("_rule", rule).withColumn("alert_status", status).where(F.col("_rule").isNotNull())
    return flagged.orderBy("_rule", F.col("revenue_7d").desc_nulls_last(), "client_name").select(
        "client_name", "business_type", "alert_status", "revenue_7d", "revenue_change",
        "transaction_change", "avg_roas_30d", "roas_target", "current_cost_ratio",
    )


KPI_FORMULAS = {
    "conversion_rate": ("transactions", "sessions"),
    "avg_order_value": ("revenue", "transactions"),
    "roas": ("revenue", "cost"),
    "cost_per_acquisition": ("cost", "transactions"),
    "ctr": ("clicks", "impressions"),
    "avg_cpc": ("cost", "clicks"),
}


def grade_kpis(unified: DataFrame, thresholds: DataFrame, cfg: RunConfig) -> DataFrame:
    """Grade each tenant's 30-day KPIs Good, Warning or Alert.

    Higher is better when good >= warning, lower is better otherwise.
    Only threshold rows with both thresholds set are graded.
    """
    sums = (
        unified.where(current(cfg, cfg.period_days))
        .groupBy("client_name", "business_type")
        .agg(*[F.sum(m).alias(m) for m in ("transactions", "sessions", "revenue", "cost", "clicks", "impressions")])
    )
    kpis = sums.select(
        "client_name", "business_type", *[safe_div(n, d).alias(k) for k, (n, d) in KPI_FORMULAS.items()]
    ).unpivot(["client_name", "business_type"], list(KPI_FORMULAS), "metric_name", "value")
    limits = F.broadcast(
        thresholds.where(F.col("good_threshold").isNotNull() & F.col("warning_threshold").isNotNull()).select(
            "business_type", "metric_name", "good_threshold", "warning_threshold"
        )
    )
    v, good, warn = F.col("value"), F.col("good_threshold"), F.col("warning_threshold")
    higher = good >= warn
    grade = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(higher & (v >= good), "Good")
        .when(higher & (v >= warn), "Warning")
        .when(higher, "Alert")
        .when(v <= good, "Good")
        .when(v <= warn, "Warning")
        .otherwise("Alert")
    )
    return kpis.join(limits, ["business_type", "metric_name"]).select(
        "client_name", "business_type", "metric_name", "value", "good_threshold", "warning_threshold",
        grade.alias("grade"),
    )


def trend_alerts(unified: DataFrame, cfg: RunConfig, cost_spike: float = 1.5, rate_drop: float = 0.8) -> DataFrame:
    """Week-over-week cost spikes and conversion-rate drops, one row per firing alert."""
    n = cfg.week_days
    cur, prev = current(cfg, n), previous(cfg, n)

    def wsum(c, m):
        return F.sum(F.when(c, F.col(m)).otherwise(F.lit(0)))

    t = unified.groupBy("client_name").agg(
        wsum(cur, "cost").cast("double").alias("c1"),
        wsum(prev, "cost").cast("double").alias("c0"),
        safe_div(wsum(cur, "transactions"), wsum(cur, "sessions")).alias("r1"),
        safe_div(wsum(prev, "transactions"), wsum(prev, "sessions")).alias("r0"),
    )

    def alert(name, fires, cur_v, prev_v):
        return F.when(
            fires,
            F.struct(
                F.lit(name).alias("alert_type"),
                cur_v.alias("current_value"),
                prev_v.alias("previous_value"),
                (cur_v / prev_v - F.lit(1.0)).alias("relative_change"),
            ),
        )

    c1, c0, r1, r0 = (F.col(x) for x in ("c1", "c0", "r1", "r0"))
    spike = (c0 > 0) & (c1 / c0 > cost_spike)
    drop = r1.isNotNull() & r0.isNotNull() & (r0 > 0) & (r1 / r0 < rate_drop)
    fired = t.select(
        "client_name",
        F.explode(F.array(alert("Cost spike", spike, c1, c0), alert("Conversion rate drop", drop, r1, r0))).alias("a"),
    ).where(F.col("a").isNotNull())
    return fired.select("client_name", "a.*")


def dashboard_with_alerts(portfolio: DataFrame, alerts: DataFrame) -> DataFrame:
    """Portfolio rows blended with the performance alerts of their business type."""
    return portfolio.select("business_type", "revenue_30d", "cost_30d", "avg_roas_30d").join(
        alerts.select("business_type", "client_name", "alert_status", "revenue_7d"), "business_type", "left"
    )
