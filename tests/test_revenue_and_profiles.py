"""Lost revenue, the worth of each channel and profiles over time (all rows made up for the tests)."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import event, frames, param, tenant
from marketlens.config import RunConfig
from marketlens.operators import attribution, reconciliation, registry, sessions, staging
from marketlens.plans import jobs, publish
from marketlens.plans.layers import Layers
from marketlens.sources import WEB_USERS_SCHEMA

CFG = RunConfig()


def test_revenue_goes_to_its_first_cause(spark):
    sale = lambda when, user, value, **rest: event(when, "purchase", user, 1, params=[value, param("value", d=1000.0)], **rest)
    rows = [
        sale("2026-12-20 10:00:00", "u", param("value", d=10.0)),
        sale("2026-12-20 10:00:00", "u", param("value", d=10.0)),
        sale("2026-12-20 10:05:00", "u", param("value", i=7)),
        sale("2026-12-20 10:05:00", "u", param("value", s="9")),
        sale("2026-01-02 10:00:00", "u", param("value", d=3.0), shard="20261220"),
        sale(None, "u", param("value", i=2), shard="20261220"),
        sale(None, "u", param("value", d=5.0), shard="20261220"),
        sale("2026-12-20 10:00:00", None, param("value", d=20.0)),
        sale("2026-12-20 10:00:00", "v", param("value", d=40.0), campaign=None),
        sale("2026-12-20 10:00:00", "v", param("value", d=80.0), property_id=2, campaign=None),
        sale("2026-12-20 10:00:00", "v", param("value", d=500.0), shard="intraday_20261220"),
        event("2026-12-20 10:00:00", "page_view", "v", 1, params=[param("value", d=500.0)]),
    ]
    registered = [tenant("full"), tenant("web", property_id=2, ads_dataset=None, ads_customer_id=None), tenant("silent", property_id=3)]
    raw_tenants, events, _ = frames(spark, registered, rows, [])
    tenants = registry.active_tenants(raw_tenants)
    visits = sessions.build_sessions(staging.stage_web_events(events, tenants, CFG), tenants, CFG)
    found = {r.client_name: tuple(r)[1:] for r in reconciliation.revenue_reconciliation(events, visits, tenants, CFG).collect()}
    assert found == {"full": (97.0, 9.0, 8.0, 60.0, 20.0), "web": (80.0, 0.0, 0.0, 0.0, 80.0), "silent": (0.0,) * 5}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_revenue_left_is_that_of_the_mart(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    mart = {r.client_name: r.revenue for r in Layers(spark, folder).unified.groupBy("client_name").agg(F.sum("revenue").alias("revenue")).collect()}
    rows = jobs.revenue_reconciliation(spark, folder).collect()
    assert rows and all(r.mart_revenue == pytest.approx(mart.get(r.client_name, 0.0)) for r in rows)


def test_channels_earn_what_their_removal_costs(spark):
    hour = 3_600_000_000
    visits = [
        ("t", "u", 2, 5 * hour, "B"), ("t", "u", 1, None, "A"), ("t", "u", 3, 5 * hour, "A"),
        ("t", "v", 1, 7, "B"), ("t", None, 1, 7, "B"), ("none", "u", 2, 7, "A"),
    ]
    sales = [("t", "u", 2), ("t", "u", 2), ("t", "v", 1), ("t", None, 1), ("t", "v", None)]
    found = attribution.channel_removal_effect(
        spark.createDataFrame(visits, "client_name string, user_pseudo_id string, session_id long, session_start_timestamp long, channel_grouping string"),
        spark.createDataFrame(sales, "client_name string, user_pseudo_id string, session_id long"),
    )
    # Of three paths (A to B, A, B) those with B convert. Without A one of three still does, without B none.
    rows = {(r.client_name, r.channel_grouping): tuple(r)[2:] for r in found.collect()}
    assert rows.pop(("none", "A")) == (1, None, None)
    assert rows == {("t", "A"): (2, pytest.approx(1 / 2), pytest.approx(2 / 3)), ("t", "B"): (2, pytest.approx(1), pytest.approx(4 / 3))}


def expected_history(rows):
    """Periods by going through each user's days in order."""
    best = {}
    rank = lambda profile: [(value is not None, value or "") for value in profile]
    for user, day, *profile in rows:
        if user is not None:
            best[user, day] = max(best.get((user, day), profile), profile, key=rank)
    found = []
    for user, days in itertools.groupby(sorted(best), key=lambda key: key[0]):
        runs = [(day, best[user, day]) for day in (key[1] for key in days)]
        starts = [run for i, run in enumerate(runs) if i == 0 or run[1] != runs[i - 1][1]]
        ends = [day for day, _ in starts[1:]] + [None]
        found += [(1, user, day, end, *profile) for (day, profile), end in zip(starts, ends)]
    return found


def test_profile_history_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (rng.choice(["u", "v", "W", "w", None]), dt.date(2026, 12, rng.randint(1, 28)), rng.choice(["mobile", "Mobile", None]), rng.choice(["ES", None]))
        for _ in range(120)
    ]
    want = expected_history(rows)
    frame = lambda part: spark.createDataFrame([(1, user, None, device, country, 0.0, day) for user, day, device, country in part], WEB_USERS_SCHEMA)
    for name, batches in {"once": [rows], "parts": [rows[80:], [], rows[:50], rows[40:90], rows[80:]]}.items():
        for batch in batches:
            history = publish.merge_user_profiles(spark, frame(batch), str(tmp_path / name))
        assert sorted(map(tuple, history.collect()), key=lambda r: r[1:3]) == want
