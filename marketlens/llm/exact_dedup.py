"""Exact duplicates by sorting the contents.

The normalised texts are range-partitioned by sampled splitters and sorted,
so equal texts are neighbours and are compared in full. The splitters hold
only the start of a text, its hash and a salt: they stay small however long
the texts are, and a text that fills a third of the corpus is spread over
``SALTS`` runs. Each run reports its size and smallest id once; only these
reports are combined, through the text's SHA-256, and sent back to their runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import SPACE, read_table, written

SALTS = 64
SPLITTER_CHARS = 32


def find_exact_copies(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """For every row of ``documents`` (``doc_id``, ``text``), the row that stays in its place.

    Texts are equal when identical after each run of ASCII white space becomes one space; NULL counts
    as empty. Returns the columns to ``carry`` in the struct ``document``, ``text_sha256`` (of the normalised text), ``keep_id`` (smallest id
    among the equal texts; NULL only if none has an id), ``group_size`` and ``kept``. Of repeated rows
    with the smallest id exactly one is kept. Texts of any length are compared whole; an empty table gives an empty
    result.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE + "+", " ")
    keyed = documents.select(F.struct(*carry).alias("document"), "doc_id", normal.alias("normal")).select(
        "document",
        "doc_id",
        "normal",
        F.substring("normal", 1, SPLITTER_CHARS).alias("start"),
        F.xxhash64("normal").alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    splitters = ["start", "hash", "salt"]
    run = Window.partitionBy(*splitters, "normal").orderBy(F.col("doc_id").asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = written(
        keyed.repartitionByRange(*splitters)
        .withColumns({"place": F.row_number().over(run), "run_size": F.count("*").over(whole), "run_id": F.first("doc_id").over(whole)})
        .select("document", "doc_id", "salt", "run_size", "run_id", (F.col("place") == 1).alias("first"), F.sha2("normal", 256).alias("text_sha256"))
    )
    # One row per run. NULL ids come last, and equal ids share a salt, so the winner is one row.
    runs = compared.where("first").select(F.col("text_sha256").alias("sha"), F.col("salt").alias("run_salt"), "run_size", "run_id")
    rank = F.struct(F.col("run_id").isNull().alias("no_id"), "run_id", "run_salt")
    groups = runs.groupBy("sha").agg(F.min(rank).alias("winner"), F.sum("run_size").alias("group_size"), F.collect_list("run_salt").alias("salts"))
    answers = groups.select("sha", "winner", "group_size", F.explode("salts").alias("run_salt"))
    return compared.join(answers, (F.col("text_sha256") == F.col("sha")) & (F.col("salt") == F.col("run_salt"))).select(
        "document",
        F.col("winner.run_id").alias("keep_id"),
        "group_size",
        (F.col("first") & (F.col("salt") == F.col("winner.run_salt"))).alias("kept"),
        "text_sha256",
    )


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay: one for each distinct text."""
    return find_exact_copies(documents, carry=["*"]).where("kept").select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays, if it is not itself the one."""
    return find_exact_copies(read_table(spark, data_dir, "documents")).select("document.*", "keep_id", "group_size", "kept", "text_sha256")
