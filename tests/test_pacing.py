"""Budget pacing on a few made-up campaigns."""

import datetime as dt

import pytest

from builders import ad_row
from marketlens.operators.pacing import campaign_pacing
from marketlens.sources import AD_STATS_SCHEMA


def test_pacing(spark):
    ads = spark.createDataFrame(
        [
            ad_row("2026-12-01", "brand", 30_000_000, 1, 1),
            ad_row("2026-12-10", "brand", 30_000_000, 1, 1),
            ad_row("2026-12-11", "brand", 99_000_000, 1, 1),  # after the last day counted
            ad_row("2026-12-02", "free", 5_000_000, 1, 1, campaign_id=2),
        ],
        AD_STATS_SCHEMA,
    )
    at = lambda day, hour=0: dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)
    month = dt.date(2026, 12, 1)
    budgets = spark.createDataFrame(
        [
            (1, 11, month, 50_000_000, at(1)),
            (1, 11, month, 155_000_000, at(10, 23)),
            (1, 11, month, 1_000_000, at(11)),  # set too late
            (3, 11, month, 0, at(2)),
            (4, 11, month, 7_000_000, at(2)),
            (4, 11, month, None, at(3)),  # withdrawn
        ],
        "campaign_id long, customer_id long, budget_month date, budget_micros long, changed_at timestamp",
    )
    tenants = spark.createDataFrame([("a", True, 11), ("b", False, 11)], "client_name string, has_ads boolean, ads_customer_id long")
    got = {r.campaign_id: tuple(r)[2:] for r in campaign_pacing(ads, budgets, tenants, dt.date(2026, 12, 10)).collect()}
    assert got[1] == ("brand", 155.0, 60.0, pytest.approx(50.0), pytest.approx(10.0), pytest.approx(1.2))
    assert got[2] == ("free", None, 5.0, None, None, None)
    assert got[3] == (None, 0.0, 0.0, 0.0, 0.0, None)
    assert got[4] == (None, None, 0.0, None, None, None) and len(got) == 4
