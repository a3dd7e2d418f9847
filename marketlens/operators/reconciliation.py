"""Where conversion revenue goes between the raw events and the campaign mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import CONVERSION_EVENT_NAMES, RunConfig
from marketlens.functions import broadcast_if_small, event_param, to_utc_date
from marketlens.operators.conversions import attribute_to_sessions
from marketlens.operators.staging import attach_tenants, dated_events

PARTS = ["integer_revenue", "undated_revenue", "unkeyed_revenue", "mart_revenue"]


def revenue_reconciliation(events: DataFrame, sessions: DataFrame, tenants: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each web tenant's reported conversion revenue, split by what keeps it out of the campaign mart.

    Revenue is lost when a site sends it as an integer, which staging does not read as revenue; when the
    conversion has no date or one before the mart's window; and, where web and ad data are matched, when a
    part of the campaign key is missing. The first cause counts. The parts add up to what was reported.
    """
    value = lambda slot: event_param("event_params", "value", slot)
    sold = dated_events(events, cfg).where(F.col("event_name").isin(*CONVERSION_EVENT_NAMES)).select(
        "property_id",
        "user_pseudo_id",
        event_param("event_params", "ga_session_id", "int_value").alias("session_id"),
        to_utc_date("event_timestamp").alias("conversion_date"),
        *[F.col(f"traffic_source.{name}").alias(name) for name in ("source", "medium", "name")],
        value("double_value").alias("revenue"),
        value("int_value").alias("integer"),
    )
    modes = broadcast_if_small(tenants.where("has_web").select("client_name", "source_mode"))
    rows = attribute_to_sessions(attach_tenants(sold, tenants), sessions).join(modes, "client_name")
    keyed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("channel_grouping", "source", "medium", "name")])
    part = (
        F.when(F.col("revenue").isNull(), PARTS[0])
        .when(F.col("conversion_date").isNull() | (F.col("conversion_date") < F.lit(cfg.days_before(cfg.mart_days))), PARTS[1])
        .when((F.col("source_mode") == "full") & ~keyed, PARTS[2])
        .otherwise(PARTS[3])
    )
    amount = F.coalesce("revenue", F.col("integer").cast("double"), F.lit(0.0))
    sums = rows.groupBy("client_name").agg(*[F.sum(F.when(part == name, amount)).alias(name) for name in PARTS])
    filled = modes.join(sums, "client_name", "left").fillna(0.0, PARTS)
    return filled.select("client_name", reduce(lambda a, b: a + b, map(F.col, PARTS)).alias("reported_revenue"), *PARTS)
