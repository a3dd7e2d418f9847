"""Clicks before conversions, medians, cohorts and the way to the first conversion, against plain Python."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from builders import event, frames, param, tenant
from compare import check
from marketlens.config import RunConfig
from marketlens.functions import ranks, sequence
from marketlens.operators import behaviour, customers, registry, staging, uploads

CFG = RunConfig()
HOUR = 3_600_000_000


def test_latest_value_equals_a_search(spark):
    """One very active user over many hours, ties, and rows without a user or a time."""
    rng = random.Random(2)
    rows = [(rng.choice(["bot"] * 8 + ["u", "v", None]), rng.choice([None, *(rng.randrange(40 * HOUR) // 10**8 * 10**8 for _ in range(9))]), rng.choice([None, None, "a", "b", "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "user string, at long, value string, i int")
    got = {r.i: r.latest for r in sequence.latest_within_groups(df, ["user"], "at", "value", "latest").collect()}
    assert len(got) == len(rows)
    given = defaultdict(list)
    for user, at, value, _ in rows:
        if at is not None and value:
            given[user].append((at, value))
    for user, at, _, i in rows:
        before = [g for g in given[user] if at is not None and g[0] <= at]
        assert got[i] == (max(before)[1] if before else None)


def test_median_equals_sorting(spark):
    """Groups of odd and even size, one with most rows, equal values and values within one second."""
    rng = random.Random(3)
    rows = [("big", rng.choice([5, 700, rng.randrange(10**6), rng.randrange(300 * HOUR)])) for _ in range(5001)]
    rows += [(g, rng.randrange(5 * HOUR)) for g in ("a", None) for _ in range(10)] + [("one", 7), ("two", 1), ("two", 4), ("none", None), ("big", None)]
    values = defaultdict(list)
    for group, value in rows:
        if value is not None:
            values[group].append(value)
    got = ranks.exact_median(spark.createDataFrame(rows, "g string, v long"), ["g"], "v")
    assert {r.g: r.median for r in got.collect()} == {g: statistics.median(v) for g, v in values.items()}


def gclid(text):
    return [param("gclid", s=text)]


def sale(value, order, currency="EUR"):
    return [param("value", d=value), param("transaction_id", s=order), param("currency", s=currency)]


def test_uploaded_conversions(spark):
    """Events and orders are made up for this test."""
    events = [
        event("2026-12-10T10:00:00", "page_view", "a", params=gclid("g1")),
        event("2026-12-10T12:00:00", "page_view", "a", params=gclid("g2")),
        event("2026-12-10T12:00:00", "page_view", "a", params=gclid("g3")),
        event("2026-12-10T09:59:59", "purchase", "a", params=sale(1.0, "early")),
        event("2026-12-10T11:00:00", "purchase", "a", params=sale(20.0, "o1")),
        event("2026-12-10T13:00:00", "purchase", "a", params=sale(21.0, "o1")),
        event("2026-12-10T12:00:00", "purchase", "a", params=sale(30.0, "(not set)")),
        event("2026-12-10T12:00:00", "purchase", "a", params=sale(30.0, "(not set)")),
        event("2026-12-10T12:30:00", "purchase", "a", params=sale(5.0, None)),
        event("2026-12-10T13:00:00", "purchase", "b", params=sale(9.0, "o2")),
        event("2026-12-10T13:00:00", "purchase", None, params=[*gclid("g9"), *sale(9.0, "o3")]),
        event("2026-12-10T13:00:00", "sign_up", "c", params=gclid("g4"), property_id=2),
    ]
    raw, ev, _ = frames(spark, [tenant("t"), tenant("web", property_id=2, ads_dataset=None, ads_customer_id=None)], events, [])
    t = registry.active_tenants(raw)
    staged = staging.stage_web_events(ev, t, CFG)
    sold = staged.where("event_name IN ('purchase', 'sign_up')").withColumnRenamed("event_name", "conversion_type")
    got = uploads.click_conversion_upload(sold, staged, t)
    at = lambda hour, minute=0: dt.datetime(2026, 12, 10, hour, minute)
    assert Counter((r.click_id, r.conversion_time, r.value, r.order_id) for r in got.collect()) == Counter(
        [("g1", at(11), 20.0, "o1"), ("g3", at(12), 30.0, None), ("g3", at(12, 30), 5.0, None)]
    )
    assert {(r.client_name, r.customer_id, r.conversion_name, r.currency) for r in got.collect()} == {("t", 11, "purchase", "EUR")}


@pytest.fixture(scope="module")
def history(spark):
    """Made-up visits and purchases of five users over five months, and rows that don't count."""
    rows = [
        ("t", "a", "2026-10-31T22:00:00", "page_view", "google", "cpc", None), ("t", "a", "2026-11-01T00:30:00", "purchase", None, None, 10.0),
        ("t", "a", "2026-12-05T00:00:00", "purchase", None, None, 5.0), ("t", "a", "2026-12-06T00:00:00", "sign_up", None, None, None),
        ("t", "b", "2026-11-10T10:00:00", "purchase", "google", "cpc", 20.0), ("t", "b", "2026-11-10T10:00:00", "page_view", "x", "email", None),
        ("t", "c", "2026-11-10T08:00:00", "page_view", "google", "cpc", None), ("t", "c", "2026-11-10T12:00:00", "generate_lead", None, None, None),
        ("t", "d", "2026-11-20T08:00:00", "page_view", "google", "cpc", None), ("t", "e", "2026-12-31T23:00:00", "purchase", "google", "cpc", 1.0),
        ("t", None, "2026-11-10T12:00:00", "purchase", None, None, 99.0), ("t", "f", None, "purchase", None, None, 99.0),
        ("t", "a", "2024-12-31T05:59:59", "purchase", None, None, 99.0), ("t", "a", "2027-01-01T00:00:00", "purchase", None, None, 99.0),
    ]
    micros = lambda s: s and int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    df = spark.createDataFrame([(c, u, micros(at), *rest) for c, u, at, *rest in rows], "client_name string, user_pseudo_id string, event_timestamp long, event_name string, source string, medium string, revenue double")
    return customers.events_of_known_users(df, CFG)


def test_cohorts(history):
    columns = "customers active_customers conversions revenue cumulative_revenue value_per_customer"
    check(customers.customer_cohort_value(history, CFG), "cohort_month months_since", columns, {
        ("2026-11-01", 0): (3, 3, 3, 30.0, 30.0, 10.0), ("2026-11-01", 1): (3, 1, 2, 5.0, 35.0, 35 / 3), ("2026-12-01", 0): (1, 1, 1, 1.0, 1.0, 1.0)})
    later = CFG.with_as_of(dt.date(2027, 2, 1))
    grid = customers.customer_cohort_value(history, later).where("cohort_month = '2026-11-01' AND months_since > 1")
    check(grid, "months_since", columns, {2: (3, 0, 0, 0.0, 35.0, 35 / 3), 3: (3, 0, 0, 0.0, 35.0, 35 / 3)})


def test_way_to_the_first_conversion(history):
    # b's first events share a time: Email comes before Google Ads. a took 2.5 hours over midnight, c 4, e none.
    columns = "users converting_users conversion_share same_day_users mean_hours median_hours"
    check(customers.conversion_velocity(history), "first_channel", columns, {"Google Ads": (4, 3, 0.75, 2, 6.5 / 3, 2.5), "Email": (1, 1, 1.0, 1, 0.0, 0.0)})


def test_entry_pages(spark):
    page = lambda url: [param("page_location", s=url)]
    events = [
        event("2026-12-10T10:00:00", "session_start", "a", 1),
        event("2026-12-10T10:00:01", "page_view", "a", 1, params=page("https://x.example/b?utm=1#top")),
        event("2026-12-10T10:00:01", "page_view", "a", 1, params=page("https://x.example/a#top?x")),
        event(None, "page_view", "a", 1, params=page("https://x.example/0")),
        event(None, "page_view", None, 2, params=page("https://x.example/a")),
        event("2026-12-10T10:00:00", "session_start", "c", 3),
        event("2026-12-10T10:00:00", "page_view", "d", None, params=page("https://x.example/z")),
    ]
    raw, ev, _ = frames(spark, [tenant("t")], events, [])
    sessions = spark.createDataFrame(
        [("t", "a", 1, 0, 1, 1, 5.0), ("t", None, 2, 1, 0, 1, None), ("t", "c", 3, 1, 0, 0, None)],
        "client_name string, user_pseudo_id string, session_id long, is_bounce long, has_engagement long, has_conversion long, session_revenue double",
    )
    pages = behaviour.entry_pages(ev, registry.active_tenants(raw), CFG)
    columns = "client_name sessions bounces engaged_sessions goal_sessions goal_revenue bounce_rate goal_rate"
    check(behaviour.landing_page_performance(sessions, pages), "landing_page", columns, {
        "https://x.example/a": ("t", 2, 1, 1, 2, 5.0, 0.5, 1.0), None: ("t", 1, 1, 0, 0, None, 1.0, 0.0)})
