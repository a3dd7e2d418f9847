"""Incremental refresh of the staged event table.

The table is a partitioned Spark table with one partition per tenant and daily
shard. A refresh drops the partitions that it is going to stage again and those
before the window, appends the fresh rows, and stores each tenant's high-water
mark last. A run that stops in between leaves the old marks, so the next run
drops and stages the same days again.

Spark's in-memory catalog forgets tables when the session ends; the next session
then starts from nothing. With a metastore the table stays.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import RunConfig
from marketlens.functions import broadcast_if_small
from marketlens.operators import staging
from marketlens.sources.sinks import dataset_slug, spread_by

PARTITION = ["client_name", "shard_date"]


def table_name(spark: SparkSession, data_dir: str) -> str:
    """The catalog's name for the staged events of ``data_dir``."""
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
    return f"staged_events_{dataset_slug(data_dir, '' if lasting else spark.sparkContext.applicationId)}"


def stored_partitions(spark: SparkSession, table: str) -> list[tuple[str, dt.date]]:
    """Tenant and day of every partition, from the catalog alone."""
    found = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        client, day = (unquote(part.split("=", 1)[1]) for part in row[0].split("/"))
        found.append((client, dt.date.fromisoformat(day)))
    return found


def drop_partitions(spark: SparkSession, table: str, partitions: list[tuple[str, dt.date]]) -> None:
    if partitions:
        quoted = [(client.replace("\\", "\\\\").replace("'", "\\'"), day) for client, day in partitions]
        specs = ", ".join(f"PARTITION (client_name = '{client}', shard_date = DATE'{day}')" for client, day in quoted)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def stage_from_marks(spark: SparkSession, table: str, tenants: DataFrame, cfg: RunConfig) -> dict[str, dt.date]:
    """The first day that each web tenant has to stage: its mark less the overlap, or the start of the window."""
    marks = {r.client_name: r.high_water for r in spark.table(f"{table}_marks").collect()}
    earliest = {}
    for row in tenants.where("has_web").select("client_name").collect():
        mark = marks.get(row.client_name)
        earliest[row.client_name] = max(cfg.stage_from, mark - dt.timedelta(days=cfg.overlap_days)) if mark else cfg.stage_from
    return earliest


def refresh_staged_events(spark: SparkSession, events: DataFrame, tenants: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Bring ``table`` up to run date ``cfg.as_of`` and return it, with the rows and columns of a full staging."""
    staged = staging.stage_web_events(events, tenants, cfg, keep=["shard"])
    rows = staged.withColumn("shard_date", F.try_to_date("shard", "yyyyMMdd")).drop("shard")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION)})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_marks (client_name string, high_water date) USING parquet")

    first = stage_from_marks(spark, table, tenants, cfg)
    again = [(client, day) for client, day in stored_partitions(spark, table) if day < cfg.stage_from or day >= first.get(client, dt.date.max)]
    drop_partitions(spark, table, again)
    if first:
        starts = broadcast_if_small(spark.createDataFrame(list(first.items()), "client_name string, first_day date"))
        recent = rows.where(F.col("shard_date") >= F.lit(min(first.values()))).join(starts, "client_name").where("shard_date >= first_day")
        fresh = recent.select(*spark.table(table).columns)
        spread_by(fresh, PARTITION).sortWithinPartitions(*PARTITION, "event_name", "user_pseudo_id").write.insertInto(table)
        spark.sql(f"INSERT OVERWRITE {table}_marks SELECT client_name, max(shard_date) FROM {table} GROUP BY client_name")
    current = broadcast_if_small(tenants.where("has_web").select("client_name"))
    return spark.table(table).join(current, "client_name", "left_semi").select(*staging.STAGED_EVENT_COLUMNS)
