"""Find benchmark passages in documents by a prefix-filtered set join.

An item is looked for window by window. A document can only hold a window if it
holds all the short n-grams of that window, so one of them is enough to find it:

1. Every place where a document has an n-gram of any item is noted with the words
   around it. N-grams that long are rare outside of copied text.
2. Each window's n-grams are ordered by how often they were found. The rarest one is
   its prefix, and only that one is joined. A window with an n-gram that was never
   found is left out.
3. The n-gram's place in the window fixes where the window has to start. It must lie
   within the document, and its words must equal those of the document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import read_table, stored
from marketlens.sources.sinks import shared_dir

WINDOW_WORDS = 10
GRAM_WORDS = 5
# N-grams that are sent to every task at a time (16 bytes each); more take further passes over the documents.
BROADCAST_GRAMS = 2_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What parts words: ASCII but for letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; NULL has none."""
    plain = F.octet_length(text) == F.length(text)  # then lower() changes A-Z only
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def gram_at(words: str | Column, place: Column, width: int) -> Column:
    """A hash of the ``width`` words from ``place`` (from 0) on, or of those that are left."""
    return F.xxhash64(F.lit(width), *(F.get(words, place + i) for i in range(width)))


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each item's runs of ``width`` words (``item_id``, ``window``); the whole item if it has fewer."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("first")).select("item_id", F.slice("words", F.col("first"), width).alias("window")).distinct()


def window_grams(windows: DataFrame, width: int = GRAM_WORDS) -> DataFrame:
    """The n-grams of each distinct window with their place in it; a shorter window is one n-gram."""
    size = F.size("window")
    grams = [F.when(size == n, F.array(F.struct(F.lit(0).alias("place"), gram_at("window", F.lit(0), n).alias("gram")))) for n in range(1, width)]
    long = F.transform(F.sequence(F.lit(0), size - width), lambda i: F.struct(i.alias("place"), gram_at("window", i, width).alias("gram")))
    return windows.select("window").distinct().select("window", F.inline(F.coalesce(*grams, long)))


def gram_places(documents: DataFrame, grams: DataFrame, widths: list[int], reach: int) -> DataFrame:
    """Where documents have one of ``grams``, with the words up to ``reach`` before and after.

    Every document has one row with ``opens``, with or without a gram.
    """
    words = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    each = words.select("*", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("place", "word"))
    each = each.withColumn("width", F.explode(F.array(*map(F.lit, widths))) if len(widths) > 1 else F.lit(widths[0]))
    at = F.coalesce(*(F.when(F.col("width") == n, gram_at("words", F.col("place"), n)) for n in widths))
    opens = (F.coalesce("place", F.lit(0)) == 0) & (F.col("width") == widths[0])
    found = each.select("*", at.alias("at"), opens.alias("opens")).join(F.broadcast(grams.select(F.col("gram").alias("known"))), F.col("at") == F.col("known"), "left")
    before = F.greatest(F.col("place") - reach, F.lit(0))
    around = F.when(F.col("known").isNotNull(), F.slice("words", before + 1, F.lit(2 * reach)))
    return found.where("opens OR known IS NOT NULL").select(
        "doc_id", "text_hash", "n_words", "opens", "place", F.col("known").alias("gram"), before.alias("before"), around.alias("around")
    )


def find_windows(places: DataFrame, grams: DataFrame) -> DataFrame:
    """Where whole windows occur: ``doc_id``, ``text_hash``, ``window``, and the words from ``first`` up to ``end`` that it covers."""
    counts = places.groupBy(F.col("gram").alias("counted")).agg(F.count("*").alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "gram")
    ordered = grams.join(counts, F.col("gram") == F.col("counted"), "left").groupBy("window").agg(F.min(rarity).alias("rarest"))
    prefixes = ordered.where("rarest.n > 0").select("window", F.col("rarest.gram").alias("prefix"), F.col("rarest.place").alias("offset"))
    first = F.col("place") - F.col("offset")
    end = first + F.size("window")
    same = F.slice("around", first - F.col("before") + 1, F.size("window")) == F.col("window")
    candidates = places.join(prefixes, F.col("gram") == F.col("prefix")).where((first >= F.col("before")) & (end <= F.col("n_words")))
    return candidates.where(same).select("doc_id", "text_hash", "window", first.alias("first"), end.alias("end")).distinct()


def find_overlap(documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document repeats ``width`` words in a row of an item, or a whole shorter item.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the items. Words are runs
    of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z. Returns one row per row of
    ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence) and ``item_ids`` (the items found, sorted as text).
    NULL, empty and blank texts have no words; an item without words is never found. Repeated rows, rows
    without an id and texts of any length are judged like others; items without an id count as hits but
    are not listed. An empty table of items leaves all documents clean. Other columns are ignored.
    """
    windows = stored(item_windows(items, width))
    grams = stored(window_grams(windows))
    known = stored(grams.select("gram").distinct())
    lengths = sorted({min(r.n, GRAM_WORDS) for r in windows.select(F.least(F.size("window"), F.lit(GRAM_WORDS)).alias("n")).distinct().collect()}) or [GRAM_WORDS]
    path = f"{shared_dir(documents.sparkSession)}/places-{uuid.uuid4()}"
    blocks = max(1, -(-known.count() // BROADCAST_GRAMS))
    for block in range(blocks):
        found = gram_places(documents, known.where(F.pmod("gram", F.lit(blocks)) == block), lengths, width)
        (found if block == 0 else found.where("gram IS NOT NULL").withColumn("opens", F.lit(False))).write.mode("append").parquet(path)
    places = documents.sparkSession.read.schema(found.schema).parquet(path)

    hits = stored(find_windows(places.where("gram IS NOT NULL"), grams))
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("first", "end")
    reached = F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    covered = hits.select("doc_id", "text_hash", F.greatest(F.col("end") - F.greatest("first", reached), F.lit(0)).alias("new"))
    words = covered.groupBy("doc_id", "text_hash").agg(F.sum("new").alias("n_hit"))
    held = hits.select("doc_id", "text_hash", "window").distinct().join(windows, "window")
    listed = held.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))

    def of_document(name: str) -> Column:
        return F.col("docs.doc_id").eqNullSafe(F.col(f"{name}.doc_id")) & (F.col("docs.text_hash") == F.col(f"{name}.text_hash"))

    rows = places.where("opens").select("doc_id", "text_hash", "n_words").alias("docs")
    rows = rows.join(words.alias("words"), of_document("words"), "left").join(listed.alias("listed"), of_document("listed"), "left")
    return rows.select(
        "docs.doc_id",
        "docs.n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item, and which items."""
    found = find_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
