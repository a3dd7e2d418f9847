"""Users' device and country over time, from daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = ["property_id", "user_pseudo_id"]
HISTORY_COLUMNS = [*USER, "valid_from", "valid_to", "device", "country"]


def daily_profiles(snapshots: DataFrame) -> DataFrame:
    """One ``profile`` (device, country) per user and ``day``: of several the greatest, NULL being smallest."""
    dated = snapshots.where(F.col("user_pseudo_id").isNotNull() & F.col("last_updated_date").isNotNull())
    return dated.groupBy(*USER, F.col("last_updated_date").alias("day")).agg(F.max(F.struct("device", "country")).alias("profile"))


def profile_periods(profiles: DataFrame) -> DataFrame:
    """Successive equal profiles as one period each, from its first day to the start of the next.

    ``days`` keeps the days of the snapshots behind a period, so that one that arrives late can split it.
    """
    in_order = Window.partitionBy(*USER).orderBy("day")
    same = F.col("profile").eqNullSafe(F.lag("profile").over(in_order))
    runs = profiles.withColumn("_new", (~same).cast("int")).withColumn("_run", F.sum("_new").over(in_order))
    periods = runs.groupBy(*USER, "_run").agg(
        F.min("day").alias("valid_from"), F.first("profile").alias("profile"), F.sort_array(F.collect_list("day")).alias("days")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*USER).orderBy("_run"))
    return periods.withColumn("valid_to", following).select(*USER, "valid_from", "valid_to", "profile.*", "days")


def merge_profiles(history: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """``history`` with further snapshots, of earlier days or later ones.

    The order in which snapshots arrive, and how often, makes no difference.
    """
    profiles = daily_profiles(snapshots)
    if history is not None:
        known = history.select(*USER, F.explode("days").alias("day"), F.struct("device", "country").alias("profile"))
        profiles = known.unionByName(profiles).groupBy(*USER, "day").agg(F.max("profile").alias("profile"))
    return profile_periods(profiles)
