"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def static_max_rows(df: DataFrame) -> int | None:
    """Upper bound on the rows of ``df`` that the optimizer can prove from the
    plan alone (an in-memory table, a LIMIT, a global aggregate), else None."""
    bound = df._jdf.queryExecution().optimizedPlan().maxRows()
    return int(bound.get()) if bound.isDefined() else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it is within ``max_rows``.

    The bound comes from the plan when the optimizer can prove one (no job
    runs); otherwise at most ``max_rows + 1`` rows are counted. Beyond the
    bound the DataFrame is returned unmarked, so Spark plans an ordinary
    shuffle join (and adaptive execution may still pick a broadcast from
    runtime sizes).
    """
    n = static_max_rows(df)
    if n is None:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
