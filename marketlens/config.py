"""Run settings and the fixed business constants the operators share."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Event names that make a conversion row (a fixed list, independent of the
# tenant's own goal events).
CONVERSION_EVENT_NAMES = (
    "purchase",
    "generate_lead",
    "sign_up",
    "submit_form",
    "complete_booking",
    "add_payment_info",
)

# Conversion names the conversion-name check accepts.
CHECKED_CONVERSION_NAMES = ("purchase", "generate_lead")

# The business types a tenant may have.
BUSINESS_TYPES = ("hotel", "beach_club", "restaurant")

# The mart grain, after the tenant.
MART_KEY = ("date", "channel_grouping", "source", "medium", "campaign")

# Constants stamped on every ad-cost rollup row: cost is paid search.
PAID_SEARCH_CHANNEL = "Google Ads"
PAID_SEARCH_SOURCE = "google"
PAID_SEARCH_MEDIUM = "cpc"

# Before any event or ad delivery.
HISTORY_START = dt.date(2000, 1, 1)

# Default run date and run time of the sample tables; both can be set per run
# with the session settings ``marketlens.asOf`` (yyyy-MM-dd) and
# ``marketlens.now`` (ISO timestamp, UTC).
DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_NOW = dt.datetime(2026, 12, 31, 6, 0, 0)


@dataclass(frozen=True)
class RunConfig:
    """Everything a run depends on besides its input tables.

    ``as_of`` is the run date D and ``now`` the run time (naive, UTC). Window
    lengths follow the daily pipeline: staging holds ``lookback_days``, the
    mart keeps ``mart_days``, reports compare ``period_days`` against the
    period before, and alerts compare ``week_days``. Staging reads no day after
    ``until``, so an earlier date can be run again without later data.
    """

    as_of: dt.date = DEFAULT_AS_OF
    now: dt.datetime = DEFAULT_NOW
    lookback_days: int = 30
    mart_days: int = 90
    period_days: int = 30
    week_days: int = 7
    reactivation_gap_days: int = 90
    overlap_days: int = 3
    until: dt.date | None = None
    load_time: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    )

    def days_before(self, n: int) -> dt.date:
        return self.as_of - dt.timedelta(days=n)

    @property
    def stage_from(self) -> dt.date:
        return self.days_before(self.lookback_days)

    def over_history(self, as_of: dt.date) -> "RunConfig":
        """This run for ``as_of``, with everything before it and nothing after."""
        return replace(self, as_of=as_of, until=as_of, lookback_days=(as_of - HISTORY_START).days)

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return replace(self, as_of=as_of)

    @classmethod
    def from_session(cls, spark) -> "RunConfig":
        """Read the settings ``marketlens.asOf``, ``now``, ``lookbackDays`` and ``until``, else the defaults."""
        as_of = spark.conf.get("marketlens.asOf", None)
        now = spark.conf.get("marketlens.now", None)
        kwargs = {}
        if as_of:
            kwargs["as_of"] = dt.date.fromisoformat(as_of)
        if now:
            kwargs["now"] = dt.datetime.fromisoformat(now).replace(tzinfo=None)
        lookback = spark.conf.get("marketlens.lookbackDays", None)
        until = spark.conf.get("marketlens.until", None)
        if lookback:
            kwargs["lookback_days"] = int(lookback)
        if until:
            kwargs["until"] = dt.date.fromisoformat(until)
        return cls(**kwargs)
