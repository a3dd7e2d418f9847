"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.joins import broadcast_if_small
from marketlens.sources.sinks import stored

# Widths by which values are told apart, from coarse to exact: an hour, a second and a microsecond.
WIDTHS = (3_600_000_000, 1_000_000, 1)


def exact_median(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The median of the whole number ``value`` per group, the mean of the middle two for an even count.

    Rows are only counted, never sorted or gathered: first by hour, then within the hour that holds the
    middle by second, then by microsecond. A group costs one row per distinct hour or part of it, however many
    values it has. NULL values are ignored; a group without others has no row.
    """
    rows = stored(df.where(F.col(value).isNotNull()).select(*groups, value))
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    middle = F.array_distinct(F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))
    sought = sizes.select(*groups, F.posexplode(middle).alias("_side", "_rank"), F.lit(0).cast("long").alias("_from"))
    wider = None
    for width in WIDTHS:
        targets = broadcast_if_small(stored(sought).withColumnsRenamed({c: f"_of_{c}" for c in groups}))
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups]
        if wider:
            same.append((F.col(value) >= F.col("_from")) & (F.col(value) < F.col("_from") + wider))
        part = (F.floor(F.col(value) / F.lit(width)) * width).cast("long")
        counts = rows.join(targets, same).groupBy(*groups, "_side", "_rank", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        below = F.sum("_n").over(Window.partitionBy(*groups, "_side").orderBy("_part")) - F.col("_n")
        placed = counts.withColumn("_below", below).where((F.col("_below") < F.col("_rank")) & (F.col("_rank") <= F.col("_below") + F.col("_n")))
        sought = placed.select(*groups, "_side", (F.col("_rank") - F.col("_below")).alias("_rank"), F.col("_part").alias("_from"))
        wider = width
    return sought.groupBy(*groups).agg(F.avg("_from").alias(name))
