"""Row numbers, previous values and running sums within groups of any size.

A window over a whole group puts it into one task, which a bot or the shared
NULL id of consent-mode traffic can overload. Time cuts every group into blocks
of one hour instead. Each block is numbered or summed by itself, and a summary
with one row per block supplies what the earlier blocks add. Rows without a time
form the first block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import stored

HOUR_MICROS = 3_600_000_000
BEFORE_ALL = -(2**63)


def in_hours(df: DataFrame, time_col: str) -> DataFrame:
    """``df`` with ``_block``, the hour of ``time_col`` (microseconds)."""
    hour = F.floor(F.col(time_col) / F.lit(HOUR_MICROS)).cast("long")
    return df.withColumn("_block", F.coalesce(hour, F.lit(BEFORE_ALL)))


def _with_summary(rows: DataFrame, summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Each row beside its block's summary; NULL group keys meet their own."""
    same = [rows["_block"] == summary["_block"]] + [rows[c].eqNullSafe(summary[c]) for c in group_cols]
    added = [summary[c] for c in summary.columns if c not in ("_block", *group_cols)]
    return rows.join(summary, same).select(rows["*"], *added)


def sequence_within_groups(
    df: DataFrame, group_cols: list[str], time_col: str, ties: list[Column], number_col: str, previous_col: str, value: str | None = None
) -> DataFrame:
    """Number each group's rows from 1 by ``time_col`` (NULL first), then ``ties``.

    ``previous_col`` is the column ``value`` (by default the time) of the row before, NULL for the first row.
    """
    value = value or time_col
    local = Window.partitionBy(*group_cols, "_block").orderBy(F.col(time_col).asc_nulls_first(), *ties)
    numbered = stored(
        in_hours(df, time_col).withColumns({"_local": F.row_number().over(local), "_before": F.lag(value).over(local)})
    )
    blocks = numbered.groupBy(*group_cols, "_block").agg(F.count(F.lit(1)).alias("_rows"), F.max_by(value, "_local").alias("_last"))
    across = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = blocks.select(
        *group_cols,
        "_block",
        (F.sum("_rows").over(across) - F.col("_rows")).alias("_offset"),
        F.lag("_last").over(across).alias("_last_before"),
    )
    return _with_summary(numbered, offsets, group_cols).select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).alias(number_col),
        F.when(F.col("_local") == 1, F.col("_last_before")).otherwise(F.col("_before")).alias(previous_col),
    )


def running_sums(df: DataFrame, group_cols: list[str], time_col: str, ties: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add each of ``sums`` up to and including the row, and its group total as ``<name>_total``.

    NULLs add nothing. Rows are in the order of ``time_col`` (NULL first), then ``ties``.
    """
    local = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(F.col(time_col).asc_nulls_first(), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    values = {name: F.coalesce(value, F.lit(0)) for name, value in sums.items()}
    summed = stored(
        in_hours(df, time_col)
        .withColumns({f"_own_{name}": value for name, value in values.items()})
        .withColumns({f"_local_{name}": F.sum(f"_own_{name}").over(local) for name in sums})
    )
    blocks = summed.groupBy(*group_cols, "_block").agg(*[F.sum(f"_own_{name}").alias(f"_sum_{name}") for name in sums])
    across = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *group_cols,
        "_block",
        *[F.coalesce(F.sum(f"_sum_{name}").over(across), F.lit(0)).alias(f"_offset_{name}") for name in sums],
        *[F.sum(f"_sum_{name}").over(Window.partitionBy(*group_cols)).alias(f"{name}_total") for name in sums],
    )
    return _with_summary(summed, offsets, group_cols).select(
        *df.columns,
        *[(F.col(f"_offset_{name}") + F.col(f"_local_{name}")).alias(name) for name in sums],
        *[f"{name}_total" for name in sums],
    )


def latest_within_groups(df: DataFrame, group_cols: list[str], time_col: str, value: str, name: str) -> DataFrame:
    """Add as ``name`` the group's latest non-NULL ``value`` up to each row's time; of several at one time the greatest.

    Rows without a time get NULL and give nothing.
    """
    given = F.when(F.col(value).isNotNull() & F.col(time_col).isNotNull(), F.struct(F.col(time_col), F.col(value)))
    local = Window.partitionBy(*group_cols, "_block").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = stored(in_hours(df, time_col).withColumn("_given", given).withColumn("_latest", F.max("_given").over(local)))
    blocks = found.groupBy(*group_cols, "_block").agg(F.max("_given").alias("_last"))
    across = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select(*group_cols, "_block", F.max("_last").over(across).alias("_earlier"))
    latest = F.when(F.col(time_col).isNotNull(), F.coalesce("_latest", "_earlier").getField(value))
    return _with_summary(found, earlier, group_cols).select(*df.columns, latest.alias(name))
