"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import stored_alone


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger neighbours, then its smaller
    ones and itself, to the smallest node it knows. The number of rounds grows with the logarithm of a
    component's size. Minima are combined before each shuffle and no node's neighbours are gathered.
    """
    known = stored_alone(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = known.unionAll(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        tied = both.where("b < a").groupBy("a").agg(F.min("b").alias("b")).unionAll(larger).where("a <> b").distinct()
        lowest = tied.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lowest"))
        smaller = tied.join(lowest, F.col("a") == F.col("node")).where("b <> lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        known = stored_alone(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b")).unionAll(smaller).distinct())
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
