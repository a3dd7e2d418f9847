"""Per-campaign revenue and cost forecasts from the unified mart.

Each campaign's daily revenue and cost since its first day in the history
window are fitted with a least-squares line, days without mart rows
counting as zero. Because missing days contribute nothing to the sums of
y and x*y, the fit needs only one aggregation over the observed rows plus
closed-form sums over the day index: no calendar of days is built and no
series is collected into one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import safe_div


def _line(n, sx, sxx, sy, sxy):
    """Slope and intercept of the least-squares line (slope 0 for a single day)."""
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    return slope, (sy - slope * sx) / n


def forecast_campaign_revenue(
    unified: DataFrame, cfg: RunConfig, horizon_days: int = 7, history_days: int | None = None
) -> DataFrame:
    """Daily revenue, cost and ROAS forecasts for the ``horizon_days`` after the run date.

    History is the campaign's rows (all channels summed per day) from
    ``history_days`` before the run date (default: the mart window) up to
    the run date. x is the day offset from the run date, so day -n+1 is the
    campaign's first day and the forecast for day k is intercept + slope*k,
    floored at zero.
    """
    history_days = history_days or cfg.mart_days
    start = cfg.days_before(history_days)
    run_date = F.lit(cfg.as_of)
    daily = (
        unified.where(
            F.col("campaign").isNotNull() & (F.col("date") >= F.lit(start)) & (F.col("date") <= run_date)
        )
        .groupBy("client_name", "campaign", "date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
        .withColumn("x", F.datediff("date", run_date).cast("double"))
    )
    agg = daily.groupBy("client_name", "campaign").agg(
        F.min("date").alias("first_date"),
        F.sum("revenue").alias("sy_r"),
        F.sum(F.col("x") * F.col("revenue")).alias("sxy_r"),
        F.sum("cost").alias("sy_c"),
        F.sum(F.col("x") * F.col("cost")).alias("sxy_c"),
        F.count(F.lit(1)).alias("active_days"),
    )
    n = (F.datediff(run_date, F.col("first_date")) + 1).cast("double")
    # x runs over -(n-1) .. 0
    sx = -n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope_r, icpt_r = _line(n, sx, sxx, F.col("sy_r"), F.col("sxy_r"))
    slope_c, icpt_c = _line(n, sx, sxx, F.col("sy_c"), F.col("sxy_c"))
    fitted = agg.select(
        "client_name", "campaign", "active_days",
        n.cast("long").alias("history_days"),
        slope_r.alias("revenue_trend"), icpt_r.alias("_a_r"),
        slope_c.alias("cost_trend"), icpt_c.alias("_a_c"),
    )
    ahead = fitted.withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    k = F.col("days_ahead").cast("double")
    out = ahead.select(
        "client_name", "campaign",
        F.date_add(run_date, F.col("days_ahead")).alias("forecast_date"),
        "days_ahead",
        F.greatest(F.col("_a_r") + F.col("revenue_trend") * k, F.lit(0.0)).alias("revenue_forecast"),
        F.greatest(F.col("_a_c") + F.col("cost_trend") * k, F.lit(0.0)).alias("cost_forecast"),
        "revenue_trend", "cost_trend", "history_days", "active_days",
    )
    return out.withColumn("roas_forecast", safe_div("revenue_forecast", "cost_forecast"))


