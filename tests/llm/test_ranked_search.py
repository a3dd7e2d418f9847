"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import ranked_search


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(documents, items, results=10):
    texts = [(i, Counter(terms_of(t))) for i, t in documents if terms_of(t)]
    n_words = sum(c.total() for _, c in texts)
    holders = Counter(t for _, c in texts for t in c)
    for item, text in items:
        scores = []
        for doc, counts in texts:
            m = 25 + 75 * counts.total() * len(texts) // n_words
            score = 0
            for term in terms_of(text):
                if tf := counts[term]:
                    score += math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holders[term] + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores)[:results], 1):
            yield item, rank, doc, -score


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents and queries with common, rare and repeated terms, ties, and empty, missing and long texts."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "zü"]
    common = ["the", "of", "and", "to"]
    pick = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else words[min(int(rng.expovariate(0.02)), 301)] for _ in range(n))
    documents = [(i * 7 % 601, pick(rng.randint(1, 80)).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(600)]
    documents += [(700, None), (701, ""), (702, " ;\x01"), (703, "the " * 50_000), (None, "w1 w2"), *documents[:5], (704, documents[0][1])]
    items = [(i, pick(rng.randint(1, 40)).upper()) for i in range(25)] + [(30, None), (31, ""), (32, "nowhere"), (33, "the THE the"), (None, "w1")]
    return documents, items


@pytest.mark.parametrize("query_bytes,slice_rows", [(ranked_search.QUERY_BYTES, 10_000), (1500, 40)])
def test_ranking_equals_scoring_every_document(spark, corpus, query_bytes, slice_rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    documents, items = corpus
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", slice_rows)
    try:
        got = ranked_search.rank_documents(
            spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, ids string, score int").repartition(3),
            spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, rank int"),
        )
        assert Counter(tuple(r) for r in got.collect()) == Counter(expected(documents, items))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_lists_are_only_looked_up():
    """Documents that only the long list has are not read, and one whose sum is too low is dropped before it."""
    holders = np.arange(100)
    lists = [(holders, np.full(100, 5)), (np.array([7, 90]), np.array([50, 60]))]
    found, scores = ranked_search.search_block(np.array([0, 1]), np.array([1, 2]), 100, lists, np.array([5, 60]), 106)
    assert (found.tolist(), scores.tolist()) == ([90], [125])


def test_empty_tables_and_stored_tables(spark, corpus, tmp_path):
    documents, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(corpus, ("doc_id long, text string", "item_id long, text string")))
    assert ranked_search.rank_documents(documents.limit(0), items).collect() == []
    assert ranked_search.rank_documents(documents, items.limit(0)).collect() == []
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = ranked_search.benchmark_sources(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected(*corpus))
