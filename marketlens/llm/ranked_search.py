"""Rank documents for a set of queries, by term at a time and document at a time together.

Documents are indexed in blocks that each hold their own inverted lists. In every
block, a query's short lists are added up first, one term after the other. Their sums
then act as one more list with a known highest score. That list and the long ones are
read document by document: lists whose highest scores together cannot reach the
query's best results so far are not read, but only looked up for documents that the
others bring up and that can still succeed.

All scores are integers, so the ranking does not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.packing import slices
from marketlens.llm.text import read_table, stored, written
from marketlens.llm.tokens import byte_table, split_words, translated

RESULTS = 10
# Lists with up to this share of a block's documents are short.
SHORT_SHARE = 0.05
# Bytes of query text that are answered in one pass.
QUERY_BYTES = 16_000_000
# How strongly longer documents score lower, in per cent.
LENGTH_PERCENT = 75
TERMS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
NO_ID = np.iinfo(np.int64).max


def index_blocks(documents: DataFrame, terms: pa.StringArray) -> DataFrame:
    """Inverted lists of ``terms``, a block of documents per row.

    ``ids`` and ``lengths`` describe the documents that have a term of any kind; ``ends`` says where each
    list ends in ``holders`` (places in ``ids``) and ``counts``. All are arrays of 64-bit integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            words = split_words(translated(rows["text"], TERMS))
            sizes = np.bincount(words.owner, minlength=rows.num_rows)
            place = np.cumsum(sizes > 0) - 1
            term = pc.fill_null(pc.index_in(words.distinct, shared.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.index]
            n = int((sizes > 0).sum())
            entries, counts = np.unique(term[term >= 0] * n + place[words.owner[term >= 0]], return_counts=True)
            found = {
                "ids": pc.fill_null(rows["doc_id"], NO_ID).to_numpy(zero_copy_only=False)[sizes > 0],
                "lengths": sizes[sizes > 0],
                "ends": np.searchsorted(entries, np.arange(1, len(shared.value) + 1) * n),
                "holders": entries % max(n, 1),
                "counts": counts,
            }
            yield pa.RecordBatch.from_pydict({k: pa.array([v.astype(np.int64).tobytes()], pa.binary()) for k, v in found.items()})

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(index, "ids binary, lengths binary, ends binary, holders binary, counts binary")


def numbers(row: dict, name: str) -> np.ndarray:
    return np.frombuffer(row[name], np.int64)


def collection_statistics(blocks: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and the documents that hold each listed term."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, holders = 0, 0, np.zeros(n_terms, np.int64)
        for row in (row for batch in rows for row in batch.to_pylist()):
            lengths, ends = numbers(row, "lengths"), numbers(row, "ends")
            documents, words, holders = documents + len(lengths), words + int(lengths.sum()), holders + np.diff(ends, prepend=0)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-2, n_terms), "n": np.concatenate([[documents, words], holders])})

    sums = blocks.select("lengths", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(n_terms + 2, np.int64)
    for row in sums.collect():
        found[row.term + 2] = row.n
    return int(found[0]), int(found[1]), found[2:]


def search_block(terms: np.ndarray, factors: np.ndarray, n_documents: int, lists: list, highest: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of those of a block's documents that score ``least`` or more, and possibly others.

    ``lists`` has each term's documents and what an occurrence there is worth, ``highest`` the most of it;
    ``factors`` are the query's weights of its ``terms``.
    """
    short = np.array([len(lists[t][0]) <= SHORT_SHARE * n_documents for t in terms], bool)
    sums = np.zeros(n_documents, np.int64)
    for term, factor in zip(terms[short], factors[short]):
        holders, worth = lists[term]
        sums[holders] += factor * worth
    summed = np.flatnonzero(sums)
    # (highest score, documents, scores) of the sums and of each long list
    read = [(int(sums.max(initial=0)), summed, sums[summed])]
    read += [(int(factor * highest[term]), lists[term][0], factor * lists[term][1]) for term, factor in zip(terms[~short], factors[~short])]
    read.sort(key=lambda x: x[0])
    below = np.cumsum([x[0] for x in read])
    skipped = int(np.searchsorted(below, least, "left"))  # these cannot reach it even together
    scores = np.zeros(n_documents, np.int64)
    for _, holders, worth in read[skipped:]:
        scores[holders] += worth
    found = np.flatnonzero(scores)
    total = scores[found]
    for k in range(skipped - 1, -1, -1):
        able = total + below[k] >= least
        found, total = found[able], total[able]
        _, holders, worth = read[k]
        if len(holders) and len(found):
            at = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
            total = total + np.where(holders[at] == found, worth[at], 0)
    return found, total


class Question(NamedTuple):
    """A query's distinct terms and what each occurrence is multiplied by."""

    terms: np.ndarray
    factors: np.ndarray


def search_blocks(questions: list[Question], n_documents: int, n_words: int, results: int):
    """For every question, the best documents of a task's blocks (``query``, ``doc_id``, ``score``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 2 for _ in questions]
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, lengths, ends, holders, counts = (numbers(row, name) for name in ("ids", "lengths", "ends", "holders", "counts"))
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_documents // max(n_words, 1)
            worth = 1_000_000_000 * counts // (1000 * counts + 8 * length[holders])
            lists = [(holders[a:b], worth[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            highest = np.array([x[1].max(initial=0) for x in lists])
            for k, question in enumerate(questions):
                least = max(1, int(best[k][0][-1])) if len(best[k][0]) == results else 1
                found, scores = search_block(*question, len(ids), lists, highest, least)
                enough = scores >= least
                scores, found = np.append(best[k][0], scores[enough]), np.append(best[k][1], ids[found[enough]])
                order = np.lexsort([found, -scores])[:results]
                best[k] = scores[order], found[order]
        query = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
        scores, ids = (np.concatenate([x[i] for x in best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({"query": query, "doc_id": ids, "score": scores})

    return search


def rank_documents(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` highest-scoring documents of every query.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the queries. Terms are runs
    of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z. A document scores for each term of
    the query, repeats included: the more the rarer the term is, the more often it has it and the shorter
    it is. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only for scores above 0; equal
    scores go by id, missing ids last. NULL, empty and blank texts are never found and find nothing. Repeated
    documents are ranked one by one, repeated items answered once. Texts of any length are searched whole.
    Empty tables give an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = stored(queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // QUERY_BYTES))
    answers = []
    for k in range(passes):
        # A bounded share of the queries at a time; each goes against all documents.
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        words = split_words(translated(pa.array([r.text for r in asked], pa.string()), TERMS))
        blocks = written(index_blocks(documents, words.distinct))
        n_documents, n_words, holders = collection_statistics(blocks, len(words.distinct))
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        questions = []
        for number in range(len(asked)):
            terms, repeats = np.unique(words.index[words.owner == number], return_counts=True)
            questions.append(Question(terms, repeats * weights[terms]))
        found = blocks.mapInArrow(search_blocks(questions, n_documents, n_words, results), "query long, doc_id long, score long")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]]))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
        answers.append(ranked.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return reduce(DataFrame.unionAll, answers)


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
