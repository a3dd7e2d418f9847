"""Trailing date windows relative to the run date.

A current window of n days is ``date >= D - n`` with no upper bound (so it
spans n + 1 dates up to D and keeps later dates); the previous window is
``D - 2n <= date < D - n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.config import RunConfig


def current(cfg: RunConfig, days: int, date: str = "date") -> Column:
    return F.col(date) >= F.lit(cfg.days_before(days))


def previous(cfg: RunConfig, days: int, date: str = "date") -> Column:
    d = F.col(date)
    return (d >= F.lit(cfg.days_before(2 * days))) & (d < F.lit(cfg.days_before(days)))
