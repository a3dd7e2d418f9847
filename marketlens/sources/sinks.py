"""Writers of published datasets and the shared working folder.

Published tables are Parquet, partitioned by tenant and date and sorted
within files on the columns readers filter by, so date and tenant filters
prune folders and the Parquet min/max statistics skip row groups.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    A session that names none keeps its tables below its SQL warehouse, in a
    folder of its own; stateful jobs then start afresh in the next session.
    Either way it is also the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_marketlens/{sc.applicationId}"
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so several readers do not repeat it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


# Version of the layout of stored state (tables, commit logs, stream
# checkpoints). Changing a layout changes it, so state written under an
# older layout is never read by newer code.
STATE_LAYOUT_VERSION = "5"


def dataset_slug(*parts: str) -> str:
    """Short stable name for a set of inputs and the state layout, used to key stored state."""
    return hashlib.sha1("|".join((STATE_LAYOUT_VERSION, *parts)).encode()).hexdigest()[:12]


def published_dir(spark: SparkSession, data_dir: str, as_of: dt.date) -> str:
    """Where other tools find the tables of a run date. It does not change when the date is run again."""
    return f"{shared_dir(spark)}/published/{dataset_slug(data_dir)}/{as_of.isoformat()}"


def spread_by(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Deal rows by their table partition, so that few tasks write to each.

    A partition goes to one task, and to one more for every thousand shuffle
    partitions that the session is set to; rows are spread over those by hash. Unlike range partitioning
    this reads the input only once.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(1 + tasks // 1000))
    return df.repartition(tasks, *partition_by, share)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by`` and sorted by ``sort_by`` within files.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = spread_by(df, partition_by).sortWithinPartitions(*partition_by, *(sort_by or [])).write.mode(mode).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
