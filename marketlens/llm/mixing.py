"""Mix sources to target weights.

Each source gets a budget of words. A budget above the source's size is met
by complete passes over the source; what is left after them is met by a
weighted random selection without replacement (Efraimidis and Spirakis): each
document draws an exponential key divided by its quality weight, documents
are taken in order of their keys, and the running sum of their sizes stops at
the budget.

A source may hold most of the corpus, so no task ever orders a whole source.
The keys are cut into ranges; the sizes per range are summed first (a small
table), and each range is then ordered by itself and starts from the sum of
the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import read_table, word_count

KEY_RANGES = 1024


def letter_share(text: Column) -> Column:
    """Quality weight from 0.2 to 1: the share of the text's bytes that are neither digits nor symbols.

    Texts without content weigh 0.2.
    """
    noise = F.regexp_count(text, F.lit(r"[0-9#*$%&|<>!_=+/\\{}\[\]]"))
    share = F.coalesce(noise / F.nullif(F.octet_length(text), F.lit(0)), F.lit(1.0))
    return F.greatest(F.lit(0.2), 1 - 2 * share)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: int) -> DataFrame:
    """Each source's share of the budget, from a table (source, source_size) with one row per source.

    The budget is ``budget_share`` times all sizes. Sources in code-point order, NULL last, take the
    ``weights`` in turn and share the budget by weight; no target exceeds ``max_epochs`` times its
    source's size, and what a source cannot take goes to the others by weight. The sources that reach
    their limit are those with the smallest limit per weight, so one ordering finds the final split.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("limit", limit)
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # The budget per unit of weight if exactly the sources before this one are at their limit.
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(float(budget_share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(F.col("limit") / F.col("weight") >= rest / open_weight, rest / open_weight)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("level").isNull(), F.col("limit"))
            .otherwise(F.least("limit", F.col("weight") * F.col("level")))
            .alias("target"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text`` and returns every row once, with the columns to
    ``carry`` in the struct ``document`` (so no column name can clash) and

    * ``size``: words of the text, 0 for NULL or empty texts,
    * ``source_size``, ``target``: words in the source and its budget; NULL is a source of its own,
    * ``copies``: how often the mix takes the document, from 0 to ``max_epochs``.

    The last document that a budget reaches is taken if that brings the total nearer to the budget, so
    a source misses its target by at most half a document. Draws depend on the seed, the id and the
    text: reruns agree, and repeated rows draw the same key and are ordered arbitrarily among
    themselves. An empty table gives an empty result.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    keyed = (
        documents.select(
            F.struct(*carry).alias("document"),
            "source",
            word_count(F.col("text")).alias("size"),
            (-F.log(draw) / letter_share(F.col("text"))).alias("key"),
        )
        # Keys follow an exponential law, so this spreads them over the ranges and keeps their order.
        .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    )
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("s"), F.col("key_range").alias("k"), "offset", "source_size", "target")
    )
    within = Window.partitionBy("source", "key_range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    epochs = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(max_epochs))
    middle = F.col("offset") + F.col("sum_to_here") - F.col("size") / 2
    selected = (middle <= F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (
        keyed.withColumn("sum_to_here", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("key_range") == F.col("k")))
        .withColumn("epochs", F.coalesce(epochs, F.lit(0)))
        .withColumn("copies", F.least(F.col("epochs") + selected, F.lit(max_epochs)).cast("long"))
        .select("document", "size", "source_size", "target", "copies")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150 % of the corpus takes of every document, with sources weighing 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of ``documents`` as often as the mix takes it."""
    mixed = mix_sources(documents)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where("copies > 0").select("document.*")
