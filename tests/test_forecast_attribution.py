"""Forecast and attribution checked against brute-force versions on made-up rows."""

import datetime as dt
import math

import numpy as np

from marketlens.config import RunConfig
from marketlens.operators import attribution, forecast

CFG = RunConfig()
D = CFG.as_of


def test_forecast_matches_least_squares(spark):
    # made-up daily rows: campaign a on days -5, -3, 0 (two channels on day 0); b on one day only
    rows = [
        ("t", D - dt.timedelta(days=5), "a", 10.0, 4.0),
        ("t", D - dt.timedelta(days=3), "a", 14.0, 5.0),
        ("t", D, "a", 9.0, 2.0),
        ("t", D, "a", 11.0, 3.0),
        ("t", D - dt.timedelta(days=2), "b", 7.0, 0.0),
        ("t", D + dt.timedelta(days=3), "a", 1000.0, 1.0),  # after the run date: not history
        ("t", D, None, 50.0, 5.0),  # no campaign
    ]
    df = spark.createDataFrame(rows, "client_name string, date date, campaign string, revenue double, cost double")
    out = {(r.campaign, r.days_ahead): r for r in forecast.forecast_campaign_revenue(df, CFG, horizon_days=3).collect()}
    assert len(out) == 6
    x = np.arange(-5, 1)
    y = np.zeros(6)
    y[[0, 2, 5]] = [10.0, 14.0, 20.0]
    slope, icpt = np.polyfit(x, y, 1)
    for k in (1, 2, 3):
        assert math.isclose(out[("a", k)].revenue_forecast, max(icpt + slope * k, 0.0), rel_tol=1e-9, abs_tol=1e-9)
    # b: three days of history (7, 0, 0) from its first day
    xb, yb = np.arange(-2, 1), np.array([7.0, 0.0, 0.0])
    sb, ib = np.polyfit(xb, yb, 1)
    assert math.isclose(out[("b", 1)].revenue_forecast, max(ib + sb, 0.0), abs_tol=1e-9)
    assert out[("b", 1)].roas_forecast is None  # no cost ever


def _touch(user, ts, channel):
    return ("t", user, ts, channel)


def test_multi_touch_credit_matches_brute_force(spark):
    touches = [_touch("u", 10, "A"), _touch("u", 20, "B"), _touch("u", 40, "A"), _touch("v", 5, "C"),
               _touch(None, 1, "Z")]
    convs = [("t", "u", 30, 100.0), ("t", "u", 50, 10.0), ("t", "v", 1, 7.0), ("t", "v", 6, None),
             ("t", None, 2, 3.0)]
    _check_multi_touch(spark, touches, convs)


def test_multi_touch_very_active_user(spark):
    # made-up timeline: one very active user plus a few quiet ones
    hour = 3_600_000_000
    touches = [_touch("hot", 7 * i * hour // 20, "ABCD"[i % 4]) for i in range(1500)]
    touches += [_touch(f"q{i}", 3 * i * hour, "E") for i in range(40)]
    convs = [("t", "hot", (7 * i + 3) * hour // 20, float(i % 5) if i % 9 else None) for i in range(0, 1500, 11)]
    convs += [("t", f"q{i}", 3 * i * hour + (1 if i % 2 else -1), 2.0) for i in range(40)]
    _check_multi_touch(spark, touches, convs)


def _check_multi_touch(spark, touches, convs):
    s = spark.createDataFrame(touches, "client_name string, user_pseudo_id string, session_start_timestamp long, channel_grouping string")
    c = spark.createDataFrame(convs, "client_name string, user_pseudo_id string, event_timestamp long, revenue double")
    got = {}
    for r in attribution.multi_touch_paths(s, c).collect():
        for model in ("first_touch", "last_touch", "linear"):
            credit, revenue = got.get((model, r.channel_grouping), (0.0, 0.0))
            got[model, r.channel_grouping] = credit + r[model], revenue + r[f"{model}_revenue"]

    expect = {}

    def add(model, ch, conv, rev):
        a, b = expect.get((model, ch), (0.0, None))
        expect[(model, ch)] = (a + conv, (b or 0.0) + rev if rev is not None else b)

    for _, user, ts, rev in convs:
        if user is None:
            continue
        path = sorted((t[2], t[3]) for t in touches if t[1] == user and t[2] <= ts)
        if not path:
            for m in ("first_touch", "last_touch", "linear"):
                add(m, None, 1.0, rev)
            continue
        first_all = sorted((t[2], t[3]) for t in touches if t[1] == user)[0][1]
        add("first_touch", first_all, 1.0, rev)
        add("last_touch", path[-1][1], 1.0, rev)
        for _, ch in path:
            add("linear", ch, 1.0 / len(path), rev / len(path) if rev is not None else None)
    assert {key for key, (credit, _) in got.items() if credit > 1e-9} == set(expect)
    for key, (credit, revenue) in expect.items():
        assert math.isclose(got[key][0], credit, rel_tol=1e-9)
        assert math.isclose(got[key][1], revenue or 0.0, rel_tol=1e-9, abs_tol=1e-6)


def test_click_id_cost_attribution(spark):
    ses = spark.createDataFrame(
        [
            ("t", "u1", 1, D, "brand", "g1,g2"),
            ("t", "u2", 2, D, "brand", "g2"),
            ("t", "u3", 3, D, "brand", None),
            ("t", "u4", 4, D, "other", "g9"),
        ],
        "client_name string, user_pseudo_id string, session_id long, session_date date, campaign string, gclids string",
    )
    conv = spark.createDataFrame(
        [("t", "u1", 1, dt.datetime(2026, 12, 31, 1), 40.0), ("t", "u1", 1, dt.datetime(2026, 12, 31, 2), 10.0),
         ("t", "u3", 3, dt.datetime(2026, 12, 31, 3), 99.0)],
        "client_name string, user_pseudo_id string, session_id long, session_start_time timestamp, revenue double",
    )
    cost = spark.createDataFrame(
        [("t", D, "brand", 30.0, 5), ("t", D, "nobody", 8.0, 2)],
        "client_name string, date date, campaign string, cost double, clicks long",
    )
    rows = attribution.click_id_cost_attribution(ses, conv, cost.unionByName(spark.createDataFrame(
        [("t", D - dt.timedelta(days=1), "brand", 5.0, 1)], cost.schema))).collect()
    got = {(r.gclid, r.user_pseudo_id): (round(r.cost, 6), r.conversions, r.revenue) for r in rows}
    # 38 over three click ids; g2 splits its cost over two sessions, u1 its conversions over two click ids
    assert got == {
        ("g1", "u1"): (12.666667, 1.0, 25.0), ("g2", "u1"): (6.333333, 1.0, 25.0), ("g2", "u2"): (6.333333, 0.0, 0.0),
        ("g9", "u4"): (12.666667, 0.0, 0.0), (None, None): (5.0, 0.0, 0.0),
    }


def test_conversion_paths_match_brute_force(spark):
    touches = [_touch("u", 10, "A"), _touch("u", 20, "B"), _touch("u", 40, "A"), _touch("v", 5, "C"),
               _touch("w", 9, "D")]
    convs = [("t", "u", 30, 100.0), ("t", "u", 50, 10.0), ("t", "v", 1, 7.0), ("t", "w", 3, None)]
    s = spark.createDataFrame(touches, "client_name string, user_pseudo_id string, session_start_timestamp long, channel_grouping string")
    c = spark.createDataFrame(convs, "client_name string, user_pseudo_id string, event_timestamp long, revenue double")
    got = {(r.user_pseudo_id, r.touch_number): (r.channel_grouping, r.conversions_after, r.linear_credit)
           for r in attribution.conversion_paths(s, c).collect()}
    want = {}
    for user in {t[1] for t in touches}:
        path = sorted((t[2], t[3]) for t in touches if t[1] == user)
        n_of = {cv[2]: sum(1 for ts, _ in path if ts <= cv[2]) for cv in convs if cv[1] == user}
        if not any(n > 0 for n in n_of.values()):
            continue  # v and w only converted before their first touch
        for i, (ts, ch) in enumerate(path, start=1):
            after = [n for cts, n in n_of.items() if cts >= ts and n > 0]
            want[(user, i)] = (ch, len(after), sum(1.0 / n for n in after))
    assert set(got) == set(want)
    for k, (ch, cnt, credit) in want.items():
        assert got[k][0] == ch and got[k][1] == cnt and math.isclose(got[k][2], credit, abs_tol=1e-12)
