"""Laws of the stateful jobs: incremental refresh, upserts, daily run and streaming."""

import dataclasses
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_connection
from marketlens.config import RunConfig
from marketlens.operators import staging
from marketlens.plans import duckdb_sql, incremental, jobs
from marketlens.plans.deliveries import upsert_ad_deliveries
from marketlens.plans.incremental import refresh_staged_events
from marketlens.plans.layers import LAYOUT, Layers
from marketlens.plans.refresh import DailyRun
from marketlens.sources import tables
from marketlens.streaming.staging import (
    StreamStager,
    stream_session_counts,
    stream_tenant_revenue,
    stream_stage_events,
)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def stop_at(start, run):
    """``run`` for every statement but those that begin with ``start``."""

    def checked(statement, *args, **kwargs):
        if statement.startswith(start):
            raise InterruptedError(statement)
        return run(statement, *args, **kwargs)

    return checked


def same_rows(df):
    return sorted(map(tuple, df.collect()))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def table(spark):
    """A table name of its own for each test."""
    return f"staged_{uuid.uuid4().hex}"


def test_incremental_refresh_equals_full_refresh(spark, small, table):
    L = Layers(spark, small)
    earlier = dataclasses.replace(L.cfg, as_of=L.cfg.as_of - dt.timedelta(days=5), until=L.cfg.as_of - dt.timedelta(days=5))
    refresh_staged_events(spark, L.web_events, L.tenants, table, earlier)
    full = staging.stage_web_events(L.web_events, L.tenants, L.cfg)
    assert same(refresh_staged_events(spark, L.web_events, L.tenants, table, L.cfg), full)
    days = {day for _, day in incremental.stored_partitions(spark, table)}
    assert min(days) == L.cfg.stage_from  # five days before that were stored and are gone
    again = refresh_staged_events(spark, L.web_events, L.tenants, table, L.cfg)
    assert same(again, full)


def test_incremental_refresh_after_a_stop(spark, small, table, monkeypatch):
    L = Layers(spark, small)
    earlier = dataclasses.replace(L.cfg, as_of=L.cfg.as_of - dt.timedelta(days=5), until=L.cfg.as_of - dt.timedelta(days=5))
    refresh_staged_events(spark, L.web_events, L.tenants, table, earlier)
    marks = same_rows(spark.table(f"{table}_marks"))
    # The run stops after it has written half of its rows and before it stores the marks.
    half = L.web_events.where(F.xxhash64("event_timestamp", "user_pseudo_id") % 2 == 0)
    monkeypatch.setattr(spark, "sql", stop_at("INSERT OVERWRITE", spark.sql))
    with pytest.raises(InterruptedError):
        refresh_staged_events(spark, half, L.tenants, table, L.cfg)
    monkeypatch.undo()
    assert same_rows(spark.table(f"{table}_marks")) == marks
    got = refresh_staged_events(spark, L.web_events, L.tenants, table, L.cfg)
    assert same(got, staging.stage_web_events(L.web_events, L.tenants, L.cfg))


def test_refresh_leaves_days_before_the_overlap_alone(spark, small, table):
    L = Layers(spark, small)
    refresh_staged_events(spark, L.web_events, L.tenants, table, L.cfg)
    before = spark.table(table).count()
    # Nothing before the overlap is read again: the source no longer has it, the table does.
    starts = incremental.stage_from_marks(spark, table, L.tenants, L.cfg)
    first = max(starts.values())
    assert first > L.cfg.stage_from
    recent = L.web_events.where(F.col("shard") >= first.strftime("%Y%m%d"))
    busy = L.tenants.where(F.col("client_name").isin([client for client, day in starts.items() if day == first]))
    refresh_staged_events(spark, recent, busy, table, L.cfg)
    assert spark.table(table).count() == before


def test_upserts_in_any_order_and_repeated(spark, small, tmp_path):
    ads = Layers(spark, small).ad_stats
    loads = sorted(r[0] for r in ads.select("_loaded_at").distinct().collect())
    cut = loads[len(loads) // 2]
    early, late = ads.where(F.col("_loaded_at") < cut), ads.where(F.col("_loaded_at") >= cut)
    want = staging.current_ad_deliveries(ads)
    a = upsert_ad_deliveries(spark, early, str(tmp_path / "a"))
    a = upsert_ad_deliveries(spark, late, str(tmp_path / "a"))
    b = upsert_ad_deliveries(spark, late, str(tmp_path / "b"))
    b = upsert_ad_deliveries(spark, early, str(tmp_path / "b"))
    b = upsert_ad_deliveries(spark, early, str(tmp_path / "b"))
    assert same(a, want) and same(b, want)


def test_daily_run_resumes_with_identical_counts(spark, small, tmp_path):
    root = str(tmp_path / "daily")
    first = DailyRun(spark, small, root=root).run()
    rows = sorted(first.collect())
    # a finished run is followed by a full rewrite with a new run id
    rerun = DailyRun(spark, small, root=root)
    assert sorted(rerun.run().collect()) == rows
    # a stopped run resumes with its run id and keeps the layers it finished
    stopped = DailyRun(spark, small, root=root)
    assert stopped.L.staged_events.count() > 0
    resumed = DailyRun(spark, small, root=root)
    assert resumed.run_id == stopped.run_id != rerun.run_id
    assert resumed.L.cfg.load_time == stopped.L.cfg.load_time
    assert sorted(resumed.run().collect()) == rows
    stamps = [spark.read.parquet(f"{resumed.root}/{name}").select("_loaded_at").distinct() for name in ("staged_events", "sessions")]
    assert stamps[0].count() == 1 and same(*stamps)
    rejected = spark.read.parquet(f"{resumed.root}/rejected_tenants")
    assert same(rejected, resumed.L.registry.where("NOT valid"))


def test_incremental_refresh_of_an_empty_window(spark, small, table):
    L = Layers(spark, small)
    later = dataclasses.replace(L.cfg, as_of=dt.date(2030, 1, 31))
    refresh_staged_events(spark, L.web_events, L.tenants, table, L.cfg)
    assert refresh_staged_events(spark, L.web_events, L.tenants, table, later).count() == 0
    assert incremental.stored_partitions(spark, table) == []


def test_written_layers_and_longer_history(spark, small):
    cfg = Layers(spark, small).cfg
    lazy, kept = Layers(spark, small, cfg, keep=[]), Layers(spark, small, cfg, publish=LAYOUT)
    for name in ("staged_events", "staged_cost", "sessions"):
        assert same(getattr(kept, name), getattr(lazy, name)), name
    # 60 days of staging give the 30 days before a value, and no day after `until` is read
    assert jobs.tenant_period_comparison(spark, small).where("sessions_prev_30d > 0 AND revenue_prev_30d > 0").count() > 0
    until = cfg.as_of - dt.timedelta(days=10)
    backfill = Layers(spark, small, dataclasses.replace(cfg, until=until), keep=[])
    assert same(backfill.staged_cost, lazy.staged_cost.where(F.col("date") <= F.lit(until)))
    assert 0 < backfill.staged_events.count() < lazy.staged_events.count()


@pytest.mark.parametrize("intraday_first", [True, False])
def test_stream_staging_independent_of_arrival_order(spark, small, tmp_path, intraday_first):
    # Split the export into one file per shard kind so the stream sees them in two batches.
    events = Layers(spark, small).web_events
    src = tmp_path / "export"
    daily = events.where(F.col("shard").rlike("^[0-9]{8}$"))
    intraday = events.where(~F.col("shard").rlike("^[0-9]{8}$"))
    first, second = (intraday, daily) if intraday_first else (daily, intraday)
    first.coalesce(1).write.parquet(str(src / "a"))
    second.coalesce(1).write.parquet(str(src / "b"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i, part in enumerate(("a", "b")):
        (f,) = [p for p in (src / part).iterdir() if p.suffix == ".parquet"]
        os.link(f, inbox / f"part-{i}.parquet")
    L = Layers(spark, small)
    stager = StreamStager(spark, L.tenants, str(tmp_path / "stream"))
    stager.run(str(inbox), files_per_trigger=1)
    got = stream_stage_events(stager)
    con = duckdb_connection(small)
    _, missing, extra = diff(got, con, duckdb_sql.query_sql("stream_stage_events"))
    assert not missing and not extra
    for name, tally in (("stream_session_counts", stream_session_counts), ("stream_tenant_revenue", stream_tenant_revenue)):
        _, missing, extra = diff(tally(stager), con, duckdb_sql.query_sql(name))
        assert not missing and not extra, name
    # a restart from the checkpoint with nothing new changes nothing
    stager.run(str(inbox), files_per_trigger=1)
    assert same(stream_stage_events(stager), got)


def test_stream_replays_a_stopped_batch(spark, small, tmp_path, monkeypatch):
    L = Layers(spark, small)
    stager = StreamStager(spark, L.tenants, str(tmp_path / "stream"))
    whole = stager.write

    def stopped(name, batch_id, df):
        whole(name, batch_id, df.sample(0.5, seed=1) if name == "sessions" else df)
        if name == "sessions":
            raise InterruptedError(name)

    monkeypatch.setattr(stager, "write", stopped)
    with pytest.raises(Exception, match="InterruptedError"):
        stager.run(tables.table_path(small, "web_events"))
    monkeypatch.undo()
    stager.run(tables.table_path(small, "web_events"))
    con = duckdb_connection(small)
    for name, result in (("stream_stage_events", stream_stage_events), ("stream_session_counts", stream_session_counts), ("stream_tenant_revenue", stream_tenant_revenue)):
        _, missing, extra = diff(result(stager), con, duckdb_sql.query_sql(name))
        assert not missing and not extra, name


def test_registered_queries_cover_the_jobs():
    names = [n for n in dir(jobs) if not n.startswith("_")]
    assert "campaign_daily_roas" in names and "daily_refresh" in names
    assert isinstance(RunConfig().as_of, dt.date)
