"""Reading the corpus and the word rule that the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.sinks import shared_dir
from marketlens.sources.tables import table_path

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder, so later steps do not repeat it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made in here leave no shuffle files; otherwise those stay until Spark's driver collects its garbage."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def stored_alone(df: DataFrame) -> DataFrame:
    """:func:`stored`, without the shuffle files that ``df`` took."""
    with shuffles_removed(df.sparkSession):
        return stored(df.select("*"))  # a query of its own, as the setting counts when one is made


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    Unlike :func:`stored`, Spark then knows its size and picks a broadcast join only if it is small.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` without the rows listed in ``dropped`` by ``doc_id`` and ``text_hash`` (xxhash64 of the text)."""
    listed = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct().alias("dropped")
    same = F.col("docs.doc_id").eqNullSafe(F.col("dropped.dropped_id")) & (F.xxhash64("docs.text") == F.col("dropped.dropped_hash"))
    return documents.alias("docs").join(listed, same, "left_anti")
