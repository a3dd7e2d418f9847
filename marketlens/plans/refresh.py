"""The daily run: every layer for the run date, written in dependency order.

Each layer is written as partitioned Parquet under
``<shared>/daily/<inputs>/<run date>/<dataset>`` and read back to feed the
next layer, which cuts lineage so a lost executor only recomputes within
the current layer.

A small state table records the run id and whether the run finished, and
every layer records the run id that last completed it. A run that was
stopped resumes with its run id and skips the layers that id completed;
a run started after a finished one gets a new id and rewrites every layer
(overwrite, never append). ``rebuild=True`` forces a new run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import broadcast_if_small
from marketlens.plans.jobs import store_quality_checks
from marketlens.plans.layers import LAYOUT, Layers
from marketlens.sources.sinks import dataset_slug, shared_dir, write_partitioned
from marketlens.sources.storage import path_exists


class DailyRun:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, rebuild: bool = False):
        self.L = Layers(spark, data_dir)
        self.L.store = self.materialize
        self.spark = spark
        base = root or f"{shared_dir(spark)}/daily/{dataset_slug(data_dir)}"
        self.root = f"{base}/{self.L.cfg.as_of.isoformat()}"
        previous = self._read_state("run")
        if rebuild or previous is None or previous["status"] == "complete":
            stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}"
            self.run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
            self._write_state("run", "running")
        else:
            # A resumed run stamps its rows with the time at which it first started.
            self.run_id = previous["run_id"]
            self.L.cfg = replace(self.L.cfg, load_time=dt.datetime.fromisoformat(previous["load_time"]))

    def _read_state(self, name: str):
        path = f"{self.root}/_state/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path).first()

    def _write_state(self, name: str, status: str) -> None:
        values = (self.run_id, status, self.L.cfg.load_time.isoformat())
        row = self.spark.createDataFrame([values], "run_id string, status string, load_time string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_state/{name}")

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as layer ``name`` unless this run completed it; return the stored table."""
        path = f"{self.root}/{name}"
        partition_by, cluster_by = LAYOUT.get(name, (["client_name"], []))
        done = self._read_state(f"layer_{name}")
        if done is None or done["run_id"] != self.run_id:
            stamped = df if "_loaded_at" in df.columns else df.withColumn(
                "_loaded_at", F.lit(self.L.cfg.load_time).cast("timestamp")
            )
            write_partitioned(stamped, path, partition_by, cluster_by)
            self._write_state(f"layer_{name}", "complete")
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def run(self) -> DataFrame:
        self.rejected_tenants().coalesce(1).write.mode("overwrite").parquet(f"{self.root}/rejected_tenants")
        for layer in ("staged_events", "staged_cost", "sessions", "conversions", "mart", "unified"):
            getattr(self.L, layer)
        report = store_quality_checks(self.L, f"{self.root}/quality")
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/quality/report")
        counts = self.row_counts()
        self._write_state("run", "complete")
        return counts

    def rejected_tenants(self) -> DataFrame:
        """Registry rows that fail validation, with the reason; no layer holds their data."""
        return self.L.registry.where("NOT valid")

    def row_counts(self) -> DataFrame:
        """Rows per dataset and tenant, zero for a tenant that has the dataset but no rows."""
        L = self.L
        t = L.tenants
        scopes = {
            "staged_events": t.where("has_web"),
            "staged_cost": t.where("has_ads"),
            "sessions": t.where("has_web"),
            "conversions": t.where("has_web"),
            "campaign_mart": t.where(F.col("source_mode") != "none"),
            "unified_mart": t.where(F.col("source_mode") != "none"),
        }
        stored = {
            "staged_events": L.staged_events, "staged_cost": L.staged_cost, "sessions": L.sessions,
            "conversions": L.conversions, "campaign_mart": L.mart, "unified_mart": L.unified,
        }
        counts = None
        scope = None
        for name, df in stored.items():
            c = df.groupBy("client_name").agg(F.count(F.lit(1)).alias("row_count")).withColumn("dataset", F.lit(name))
            s = scopes[name].select("client_name").withColumn("dataset", F.lit(name))
            counts = c if counts is None else counts.unionByName(c)
            scope = s if scope is None else scope.unionByName(s)
        return broadcast_if_small(scope).join(counts, ["dataset", "client_name"], "left").select(
            "dataset", "client_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
        )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the daily run for the session's run date; rows written per dataset and tenant."""
    return DailyRun(spark, data_dir).run()
