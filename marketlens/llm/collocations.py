"""Find phrases whose words occur together far more often than alone.

Phrases are counted in a suffix tree of the corpus that never exists as a whole. It is
cut vertically, by the words that suffixes begin with, and to the depth of the longest phrase:

1. Words, then pairs of frequent words are counted. A phrase is only frequent if all
   its pairs are, so a suffix begins at a frequent pair and ends before the first rare one.
2. The pairs are the prefixes. They are dealt to groups by hash, with borders that keep
   the suffixes of a group within a memory budget. A pair that exceeds the budget
   alone has its suffixes dealt by all their words instead.
3. Every group sorts its suffixes, so that each node of its subtree is a run of rows. The
   count of a phrase is the total of the leaves below its node.

A word is known by 64 bits of its hash until its phrases are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.jaccard_join import mixed
from marketlens.llm.packing import slices
from marketlens.llm.text import read_table, stored
from marketlens.llm.tokens import byte_table, split_words, translated

WORDS = 5
MIN_COUNT = 100
KEPT = 2000
GROUP_SUFFIXES = 2_000_000
# Size of the filters that tell frequent words and pairs: 2 ** 26 bits are 8 MB, whatever the input.
FILTER_BITS = 26
BITMAP_BITS = 32_768  # of a row of Spark's bitmap functions
# A pair's key is only used to leave out rare pairs and to deal the others, so it is shorter than a word's.
PAIR_BITS = 40
PIECES = byte_table(spaces=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")


class Run(NamedTuple):
    """Words of one language in order. ``joined`` tells which are followed by another word of the same piece."""

    lang: str
    distinct: pa.StringArray
    keys: np.ndarray
    index: np.ndarray
    joined: np.ndarray


def word_keys(words: pa.Array, langs: pa.Array) -> np.ndarray:
    """64 bits for each word of a language, never 0, which stands for no word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    word, lang = (pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False) for x in (words, langs))
    return np.maximum(mixed(word ^ mixed(lang)), np.uint64(1))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    for rows in (part for batch in batches for part in slices(batch)):
        for lang in pc.unique(rows["lang"]):
            texts = rows["text"].filter(pc.equal(rows["lang"], lang))
            words = split_words(pc.split_pattern(translated(texts, PIECES), "\n").flatten())
            keys = word_keys(words.distinct, pa.array([lang.as_py()], pa.string()))
            yield Run(lang.as_py(), words.distinct, keys, words.index, np.append(words.owner[1:] == words.owner[:-1], False)[: len(words.index)])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches):
        counts = np.bincount(run.index, minlength=len(run.keys))
        rows = pa.RecordBatch.from_pydict({"lang": pa.array([run.lang] * len(counts), pa.string()), "word": run.distinct, "n": counts})
        yield rows.filter(pa.array(counts > 0))


def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(word_keys(rows["word"], rows["lang"]).view(np.int64))], ["lang", "word", "n", "key"])


def bit_filter(keys: DataFrame) -> bytes:
    """A bit for each value that the last ``FILTER_BITS`` bits of ``key`` take."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        start = (row.row - 1) * BITMAP_BITS // 8
        found[start : start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found.tobytes()


def passes(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the filter: all that are, and a few others."""
    place = keys & np.uint64((1 << FILTER_BITS) - 1)
    return np.frombuffer(bits, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first + mixed(second)) >> np.uint64(64 - PAIR_BITS)


def frequent_pairs(run: Run, frequent: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs that consist of frequent words, and the pairs' keys."""
    known = passes(frequent, run.keys)[run.index]
    places = np.flatnonzero(run.joined & known & np.append(known[1:], False)[: len(known)])
    return places, pair_keys(run.keys[run.index[places]], run.keys[run.index[np.minimum(places + 1, len(run.index) - 1)]])


def count_pairs(frequent) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            keys, counts = np.unique(frequent_pairs(run, frequent.value)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": counts})

    return count


class Groups(NamedTuple):
    """How suffixes are dealt: by the range of their prefix, or in ``spread`` further groups for each prefix in ``wide``."""

    starts: np.ndarray
    wide: np.ndarray
    spread: int


def group_prefixes(prefixes: DataFrame, budget: int) -> Groups:
    """Borders between groups of up to ``budget`` suffixes, from the totals of fine ranges of the prefixes' hash."""
    total = prefixes.agg(F.sum("n")).first()[0] or 0
    bits = max(1, (8 * total // budget).bit_length())
    wide = prefixes.where(F.col("n") > budget).collect()  # total / budget at most
    span = F.shiftright("key", PAIR_BITS - bits)
    sums = {r.span: r.n for r in prefixes.where(F.col("n") <= budget).groupBy(span.alias("span")).agg(F.sum("n").alias("n")).collect()}
    starts, held = [0], 0
    for k in sorted(sums):
        if held and held + sums[k] > budget:
            starts.append(k << (PAIR_BITS - bits))
            held = 0
        held += sums[k]
    return Groups(np.array(starts, np.uint64), np.sort(np.array([r.key for r in wide], np.int64).view(np.uint64)), 1 + sum(r.n for r in wide) // budget)


def deal_suffixes(frequent, prefixes, groups: Groups) -> Callable:
    """Cut each run into suffixes of up to ``WORDS`` words and send each group the distinct ones with their counts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            places, pairs = frequent_pairs(run, frequent.value)
            held = passes(prefixes.value, pairs)
            places, pairs = places[held], pairs[held]
            if not len(places):
                continue
            linked = np.zeros(len(run.index) + WORDS, bool)
            linked[places] = True
            suffixes, going = np.zeros((len(places), WORDS), np.uint64), np.ones(len(places), bool)
            for k in range(WORDS):
                going = going & linked[places + k - 1] if k else going
                suffixes[going, k] = run.keys[run.index[places[going] + k]]
            whole = pairs
            for k in range(2, WORDS):
                whole = mixed(whole + mixed(suffixes[:, k] + np.uint64(k)))
            group = np.searchsorted(groups.starts, pairs, "right") - 1
            group = np.where(np.isin(pairs, groups.wide), len(groups.starts) + (whole % np.uint64(groups.spread)).astype(np.int64), group)
            order = np.lexsort([whole, group])
            suffixes, group = suffixes[order], group[order]
            first = np.flatnonzero(np.append(True, (suffixes[1:] != suffixes[:-1]).any(axis=1)))
            counts = np.diff(first, append=len(suffixes))
            suffixes, group = suffixes[first], group[first]
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            yield pa.RecordBatch.from_pydict(
                {
                    "group": group[cuts[:-1]],
                    "suffixes": pa.array([suffixes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                }
            )

    return deal


def build_subtree(whole_groups: int, min_count: int) -> Callable:
    """The nodes of one group's subtree at every depth from 2, with the totals of their leaves."""

    def build(table: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(b"".join(x.as_py() for x in table["suffixes"]), np.uint64).reshape(-1, WORDS)
        counts = np.frombuffer(b"".join(x.as_py() for x in table["counts"]), np.int64)
        order = np.lexsort(suffixes.T[::-1])
        suffixes, counts = suffixes[order], counts[order]
        # Totals are only complete where a group has all suffixes of its prefixes.
        least = min_count if table["group"][0].as_py() < whole_groups else 1
        found, differs = [], np.append(True, suffixes[1:, 0] != suffixes[:-1, 0])
        for depth in range(2, WORDS + 1):
            differs[1:] |= suffixes[1:, depth - 1] != suffixes[:-1, depth - 1]
            starts = np.flatnonzero(differs)
            totals = np.add.reduceat(counts, starts)
            kept = (totals >= least) & (suffixes[starts, depth - 1] != 0)
            keys = suffixes[starts[kept], :depth].view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, depth, dtype=np.int32), pa.array(keys.ravel()))
            found.append(pa.table({"keys": lists, "n": totals[kept]}))
        return pa.concat_tables(found)

    return build


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of 1 to 5 words (``lang``, ``phrase``, ``size``, ``n``), and all words of each ``lang`` (``total``)."""
    broadcast = documents.sparkSession.sparkContext.broadcast
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(counts.mapInArrow(add_keys, "lang string, word string, n long, key long"))
    common = words.where(F.col("n") >= min_count)
    frequent = broadcast(bit_filter(common))

    pairs = texts.mapInArrow(count_pairs(frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    prefixes = stored(pairs.where(F.col("n") >= min_count))
    groups = group_prefixes(prefixes, budget)
    dealt = texts.mapInArrow(deal_suffixes(frequent, broadcast(bit_filter(prefixes)), groups), "group long, suffixes binary, counts binary")
    nodes = dealt.groupBy("group").applyInArrow(build_subtree(len(groups.starts), min_count), "keys array<long>, n long")
    phrases = stored(nodes.groupBy("keys").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))

    spelled = phrases.select("keys", "n", F.posexplode("keys").alias("place", "key")).join(common.select("lang", "word", "key"), "key")
    named = spelled.groupBy("keys", "n", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    long = named.select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("keys").alias("size"), "n")
    short = common.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    return stored(long.unionAll(short)), words.groupBy("lang").agg(F.sum("n").alias("total"))


def part(phrase: str, first: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def cut_score() -> Column:
    """``1000 * a * n / (l * r)`` rounded down; the products have up to 38 digits."""
    a, n, l, r = (f"CAST({c} AS DECIMAL(17,0))" for c in "anlr")
    return F.expr(f"(CAST(1000 AS DECIMAL(4,0)) * {a} * {n}) DIV ({l} * {r})")


def find_collocations(documents: DataFrame, min_count: int = MIN_COUNT, kept: int = KEPT, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``kept`` highest-scoring phrases of 2 to 5 words of each language.

    Reads ``text`` and ``lang`` (NULL is ``und``). Phrases never cross one of ``.,;:!?`` or a line end; A-Z
    count as a-z. A phrase scores by how much more often it occurs (``a``) than its two parts (``l``, ``r``)
    would meet by chance among ``n`` words, at the cut where that is least: ``1000 * a * n / (l * r)``. One
    that never occurs outside of a longer frequent phrase is left out. NULL, empty and blank texts have no words;
    repeated rows count each; texts of any length are counted whole. An empty table has no phrases. Ties go to
    the more frequent phrase, then by text. Other columns are ignored.
    """
    phrases, totals = count_phrases(documents, min_count, budget)
    longer = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = longer.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", part("phrase", F.lit(1), F.col("k")).alias("left"), part("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    counted = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals.withColumnRenamed("total", "n"), "lang")
    lowest = counted.withColumn("score", cut_score()).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: part("phrase", i, s))))
    covers = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    own = lowest.join(covers, ["lang", "phrase"], "left").where("covered IS NULL OR covered < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out most in each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))
