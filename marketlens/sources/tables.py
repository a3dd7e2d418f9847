"""Declared schemas and readers of the four raw inputs.

Reading with a declared schema skips schema inference, makes a missing or
retyped column fail at read time, and lets Spark prune nested fields of the
event export down to the ones a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TENANTS_SCHEMA = _s(
    ("client_name", StringType()),
    ("business_type", StringType()),
    ("property_id", LongType()),
    ("ads_dataset", StringType()),
    ("ads_customer_id", LongType()),
    ("reporting_time_zone", StringType()),
    ("currency", StringType()),
    ("conversion_events", ArrayType(StringType())),
    ("engagement_events", ArrayType(StringType())),
)

PARAM_VALUE = _s(
    ("string_value", StringType()),
    ("int_value", LongType()),
    ("float_value", DoubleType()),
    ("double_value", DoubleType()),
)

WEB_EVENTS_SCHEMA = _s(
    ("property_id", LongType()),
    ("shard", StringType()),
    ("event_date", StringType()),
    ("event_timestamp", LongType()),
    ("event_name", StringType()),
    ("event_params", ArrayType(_s(("key", StringType()), ("value", PARAM_VALUE)))),
    ("user_pseudo_id", StringType()),
    ("traffic_source", _s(("name", StringType()), ("medium", StringType()), ("source", StringType()))),
    ("geo", _s(("country", StringType()), ("city", StringType()))),
    ("device", _s(("category", StringType()), ("operating_system", StringType()))),
    ("platform", StringType()),
)

WEB_USERS_SCHEMA = _s(
    ("property_id", LongType()),
    ("user_pseudo_id", StringType()),
    ("first_visit", TimestampType()),
    ("device", StringType()),
    ("country", StringType()),
    ("lifetime_revenue", DoubleType()),
    ("last_updated_date", DateType()),
)

AD_STATS_SCHEMA = _s(
    ("customer_id", LongType()),
    ("segments_date", DateType()),
    ("campaign_id", LongType()),
    ("campaign_base_campaign", StringType()),
    ("segments_ad_network_type", StringType()),
    ("segments_device", StringType()),
    ("metrics_cost_micros", LongType()),
    ("metrics_clicks", LongType()),
    ("metrics_impressions", LongType()),
    ("metrics_conversions", DoubleType()),
    ("metrics_conversions_value", DoubleType()),
    ("_loaded_at", TimestampType()),
)



def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "tenants", TENANTS_SCHEMA)


def read_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "web_events", WEB_EVENTS_SCHEMA)


def read_web_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "web_users", WEB_USERS_SCHEMA)


def read_ad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "ad_stats", AD_STATS_SCHEMA)
