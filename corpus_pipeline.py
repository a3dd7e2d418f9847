"""Prepare a training corpus from the stored documents.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import stages
from marketlens.llm.text import read_table
from marketlens.sources.sinks import shared_dir

STAGES = [
    ("quality rules", stages.drop_low_quality),
    ("exact dedup", stages.drop_exact_copies),
    ("n-gram Jaccard join", stages.drop_near_copies),
    ("mixing sources to target weights", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the whole corpus, as the last step stored them; each step's result is stored before the next one starts."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    *steps, (_, last) = STAGES
    for number, (_, stage) in enumerate(steps):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return last(spark, docs, data_dir)
