"""Quality rules for documents, and lines that too many documents of a host share.

Lines that many documents repeat (menus, notices, licence lines) are
templates, not content. The rule counts, for each host and normalised line,
the distinct documents that hold it; lines above the limit are removed, and a
document that loses nearly everything this way is rejected. The limit is a
share of the host's documents, so that it means the same on hosts of any size.

Equal texts count as one document: copies are the business of deduplication,
and a copied article must not turn its own paragraphs into templates. A long
line therefore counts by the different lines next to it. A notice stands among
different texts; the paragraphs of an article, however often it is copied with
small changes, mostly stand next to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import SPACE, WORD, read_table, stored

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCUMENT_SHARE = 0.02
MAX_DOCUMENTS_PER_LINE = 10
MAX_LINE_WORDS = 30
MIN_CONTENT_SHARE = 0.2
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# Words inside 3-word windows that occur at least twice, from the array ``words``. A window's hash and
# position share one integer: sorted, equal windows are neighbours in the order of their positions. The
# hash keeps all bits that the last position leaves free. In very long texts these can be too few to tell all
# windows apart, so windows with equal hashes are compared by their words, with up to two others between them.
# A list of one value binds a name to it.
WINDOWS = """
    transform(slice(words, 1, greatest(size(words) - 2, 0)),
              (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))
"""
REPEATED_WORDS = """
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
      transform(array(length(bin(size(windows)))), bits ->
        transform(array(sort_array(transform(windows, (hash, i) -> shiftleft(hash, bits) | i))), keys ->
          aggregate(
            array_sort(transform(
              filter(keys, (key, i) -> exists(array(1, -1, 2, -2), by ->
                (key ^ get(keys, i + by)) BETWEEN 0 AND shiftleft(1L, bits) - 1
                AND slice(words, CAST(key & (shiftleft(1L, bits) - 1) AS INT) + 1, 3)
                  = slice(words, CAST(get(keys, i + by) & (shiftleft(1L, bits) - 1) AS INT) + 1, 3))),
              key -> key & (shiftleft(1L, bits) - 1))),
            struct(-3L AS last, 0L AS n),
            (sum, at) -> struct(at AS last, sum.n + least(3L, at - sum.last) AS n),
            sum -> sum.n))[0])[0]
    END
"""


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of the quality rules for the column ``text`` (NULL: all 0).

    Adds ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in repeated 3-word windows.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return (
        documents.withColumns({"words": words, "lines": lines})
        .withColumn("windows", F.expr(WINDOWS))
        .withColumns(
            {
                "n_words": count(F.size("words")),
                "word_chars": count(F.length("text") - F.regexp_count("text", F.lit(SPACE))),
                "n_symbols": count(F.regexp_count("text", F.lit(SYMBOLS))),
                "n_dup_lines": count(F.size("lines") - F.size(F.array_distinct("lines"))),
                "n_repeat_words": count(F.expr(REPEATED_WORDS)),
            }
        )
        .drop("words", "windows")
    )


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, surrounding white space or digits."""
    return F.xxhash64(F.regexp_replace(F.trim(F.lower(line)), "[0-9]+", "0"))


def template_words(described: DataFrame, templates: DataFrame) -> DataFrame:
    """For each ``row`` with lines among the ``templates`` of its host: these lines, their words and the longest one's."""
    lines = described.select("row", "source", F.inline("lines"))
    return (
        lines.join(templates.select("host", "template"), F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("template")))
        .groupBy(F.col("row").alias("judged"))
        .agg(F.sum("words").alias("template_words"), F.max("words").alias("longest"), F.collect_set("line").alias("templates"))
    )


def different_neighbours(described: DataFrame, shared: DataFrame, max_line_words: int) -> DataFrame:
    """How many different lines precede or follow each long line in ``shared``, whichever are more.

    Short lines in ``shared`` are passed over: a notice often stands between menus.
    """
    found = template_words(described, shared).where(F.col("longest") > max_line_words)
    is_long = lambda line: line["words"] > max_line_words
    is_shared = lambda line: F.array_contains("templates", line["line"])
    placed = F.transform(
        "seen",
        lambda line, i: F.struct(
            line["line"].alias("line"), line["words"].alias("words"), F.array(F.get("seen", i - 1)["line"], F.get("seen", i + 1)["line"]).alias("sides")
        ),
    )
    return (
        described.select("row", "source", "lines").join(found, F.col("row") == F.col("judged"))
        .select("source", "templates", F.filter("lines", lambda line: is_long(line) | ~is_shared(line)).alias("seen"))
        .select("source", F.inline(F.filter(placed, lambda line: is_long(line) & is_shared(line))))
        .select("source", "line", F.posexplode("sides").alias("side", "neighbour")).distinct()
        .groupBy("source", "line", "side").agg(F.count("*").alias("neighbours"))
        .groupBy(F.col("source").alias("near_host"), F.col("line").alias("near_line")).agg(F.max("neighbours").alias("neighbours"))
    )


def find_templates(described: DataFrame, max_document_share: float, max_documents_per_line: int, max_line_words: int) -> DataFrame:
    """The template lines (``template``) of each ``host``, from rows with ``source``, ``text_hash`` and ``lines``."""
    sizes = described.select("source", "text_hash").distinct().groupBy(F.col("source").alias("sized")).agg(F.count("*").alias("host_size"))
    counted = (
        described.select("source", "text_hash", F.inline("lines")).distinct()
        .groupBy(F.col("source").alias("host"), F.col("line").alias("template"), "words").agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents_per_line)
    )
    limit = F.greatest(F.lit(max_documents_per_line), max_document_share * F.col("host_size"))
    shared = stored(counted.join(sizes, F.col("host").eqNullSafe(F.col("sized")) & (F.col("documents") > limit)))
    near = different_neighbours(described, shared, max_line_words)
    among_different = (F.col("neighbours") > limit) & (2 * F.col("neighbours") > F.col("documents"))
    return (
        shared.join(near, F.col("host").eqNullSafe(F.col("near_host")) & (F.col("template") == F.col("near_line")), "left")
        .where((F.col("words") <= max_line_words) | among_different)
        .select("host", "template")
    )


def judge_documents(
    documents: DataFrame,
    max_document_share: float = MAX_DOCUMENT_SHARE,
    max_documents_per_line: int = MAX_DOCUMENTS_PER_LINE,
    max_line_words: int = MAX_LINE_WORDS,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Statistics and verdict for every row of ``documents`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``text_hash``, the counts of :func:`text_statistics`, ``n_template_words`` (words in lines
    above the limit), ``templates`` (the :func:`line_hash` of each such line; NULL if there is none),
    ``base_failed`` (fewer than 50 words, or over half of them in repeated windows) and ``kept``: false if ``base_failed``, or if fewer than ``min_content_share`` of the words are
    outside template lines. A line is above the limit if more than ``max_document_share`` of the host's
    documents hold it, and more than ``max_documents_per_line``; with more than ``max_line_words`` words it
    must also have that many different lines before or after it, in over half of the documents that hold it.
    Lines are compared in lower case, without surrounding white space and with
    digits as one sign. A NULL source is a
    host of its own; equal texts count as one document; repeated rows are judged alike. Other columns
    are ignored.
    """
    described = text_statistics(documents.select("doc_id", "source", "text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        *STATISTICS,
        F.transform("lines", lambda line: F.struct(line_hash(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))).alias("lines"),
    )
    described = stored(described)
    removed = template_words(described, find_templates(described, max_document_share, max_documents_per_line, max_line_words))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    n_template_words = F.coalesce("template_words", F.lit(0))
    depleted = F.col("n_words") - n_template_words < min_content_share * F.col("n_words")
    return described.join(removed, F.col("row") == F.col("judged"), "left").select(
        "doc_id",
        "source",
        "text_hash",
        *STATISTICS,
        n_template_words.alias("n_template_words"),
        "templates",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
    )


def clean_documents(documents: DataFrame, carry: Sequence[str] = ("doc_id",), **limits: float) -> DataFrame:
    """Verdict for every row of ``documents``, and its text without the template lines of its host.

    Returns the columns to ``carry`` in the struct ``document``, the counts and verdict of
    :func:`judge_documents`, which takes the ``limits``, and ``clean_text``.
    """
    keys = ["doc_id", "source", "text_hash"]
    verdicts = judge_documents(documents, **limits).dropDuplicates(keys).alias("verdict")
    texts = documents.select(F.struct(*carry).alias("document"), "doc_id", "source", "text", F.xxhash64("text").alias("text_hash")).alias("own")
    same = [F.col(f"own.{key}").eqNullSafe(F.col(f"verdict.{key}")) for key in keys]
    content = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("templates", line_hash(line)))
    clean_text = F.when(F.col("templates").isNull(), F.col("text")).otherwise(F.array_join(content, "\n"))
    return texts.join(verdicts, same).select("document", *STATISTICS, "base_failed", "kept", "n_template_words", clean_text.alias("clean_text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, and its text without template lines."""
    return clean_documents(read_table(spark, data_dir, "documents")).select("document.doc_id", "*").drop("document")
