"""Tenant registry: validation, source modes and metric thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import BUSINESS_TYPES, RunConfig


def validate_tenant_registry(tenants: DataFrame) -> DataFrame:
    """One row per registry row with its source flags, mode and validity.

    ``has_web`` needs a property; ``has_ads`` needs both an ads dataset and
    an account id. A tenant with only one of the two ads settings, or with
    an unknown business type, is invalid (first failing rule names the
    problem) and every other job skips it.
    """
    has_web = F.col("property_id").isNotNull()
    has_ads = F.col("ads_dataset").isNotNull() & F.col("ads_customer_id").isNotNull()
    half_ads = F.col("ads_dataset").isNull() != F.col("ads_customer_id").isNull()
    known_type = F.coalesce(F.col("business_type").isin(*BUSINESS_TYPES), F.lit(False))
    problem = (
        F.when(half_ads, F.lit("half-configured ads source"))
        .when(~known_type, F.lit("unknown business type"))
    )
    return tenants.select(
        "client_name",
        "business_type",
        has_web.alias("has_web"),
        has_ads.alias("has_ads"),
        F.when(has_web & has_ads, "full")
        .when(has_web, "web")
        .when(has_ads, "ads")
        .otherwise("none")
        .alias("source_mode"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )


def active_tenants(tenants: DataFrame) -> DataFrame:
    """Valid tenants with their registry settings, flags and source mode.

    Tenants with mode ``none`` are kept here (some reports list every valid
    tenant); jobs filter on ``source_mode`` themselves.
    """
    checked = validate_tenant_registry(tenants).where("valid").select(
        "client_name", "has_web", "has_ads", "source_mode"
    )
    return tenants.join(checked, "client_name")


def tenant_run_record(registry: DataFrame, staged_events: DataFrame, staged_cost: DataFrame, cfg: RunConfig) -> DataFrame:
    """What the run of ``cfg.as_of`` had for every registered tenant, and why a tenant was left out."""

    def rows_of(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("client_name").alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name))

    out = registry
    for name, df, source in (("staged_events", staged_events, "has_web"), ("staged_cost", staged_cost, "has_ads")):
        counted = out.join(rows_of(df, name), F.col("client_name") == F.col(f"_{name}"), "left")
        out = counted.withColumn(name, F.when(F.col("valid") & F.col(source), F.coalesce(name, F.lit(0)))).drop(f"_{name}")
    events, cost = F.col("staged_events"), F.col("staged_cost")
    status = (
        F.when(~F.col("valid"), "rejected")
        .when(F.col("source_mode") == "none", "no source")
        .when(F.coalesce(events, F.lit(0)) + F.coalesce(cost, F.lit(0)) == 0, "no data")
        .when((events == 0) | (cost == 0), "incomplete")
        .otherwise("complete")
    )
    return out.select(F.lit(cfg.as_of).alias("run_date"), "client_name", status.alias("status"), "source_mode", "problem", "staged_events", "staged_cost")


# Good and warning thresholds per business type: business_type, metric_name,
# good_threshold, warning_threshold.
# Where good < warning, lower values are better.
METRIC_THRESHOLDS = [
    ("hotel", "conversion_rate", 0.02, 0.01),
    ("hotel", "avg_order_value", 5000.0, 3000.0),
    ("hotel", "roas", 4.0, 2.0),
    ("hotel", "cost_per_acquisition", 1500.0, 2500.0),
    ("beach_club", "conversion_rate", 0.03, 0.015),
    ("beach_club", "avg_order_value", 3000.0, 1500.0),
    ("beach_club", "roas", 5.0, 2.5),
    ("beach_club", "cost_per_acquisition", 1000.0, 1800.0),
    ("restaurant", "clicks", None, None),
    ("restaurant", "impressions", None, None),
    ("restaurant", "ctr", 0.03, 0.015),
    ("restaurant", "avg_cpc", 30.0, 50.0),
]

METRIC_THRESHOLDS_DDL = (
    "business_type string, metric_name string, "
    "good_threshold double, warning_threshold double"
)


def metric_definitions(spark: SparkSession) -> DataFrame:
    """The twelve-row threshold table (small and fixed, safe to broadcast)."""
    return spark.createDataFrame(METRIC_THRESHOLDS, METRIC_THRESHOLDS_DDL)
