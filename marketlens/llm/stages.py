"""Corpus preparation as steps that each take documents and return documents.

Every step reads ``docs`` and returns its columns, so steps can be written to
storage and read back in between; ``data_dir`` names the stored tables for steps
that need more than the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, without the template lines of their hosts."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    cleaned = quality_rules.clean_documents(docs, carry=[c for c in docs.columns if c not in changed])
    return cleaned.where("kept").select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that near-duplicate links connect: the one with the smallest id."""
    return jaccard_join.keep_one_per_component(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences, stored in buckets of equal length: token ids with the document and the place they come from."""
    return packing.in_buckets(packing.pack_documents(docs, packing.default_vocabulary()))
