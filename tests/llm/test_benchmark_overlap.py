"""Benchmark passages in documents against a plain search for every window."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm import benchmark_overlap


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(documents, items, width=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(item)
    for doc, text in documents:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for n in range(1, width + 1):
                window = tuple(words[i : i + n])
                if len(window) == n and window in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[window]
        yield doc, len(words), len(hit), tuple(sorted(str(x) for x in found if x is not None))


@pytest.fixture(scope="module")
def items():
    """Made-up benchmark items, short, empty, repeated and missing ones among them."""
    rng = random.Random(3)
    words = ["a", "b", "c", "the", "Été", "x1", "y2", "of", "zü"]
    long = [(i, " ".join(rng.choice(words) + str(rng.randrange(4)) for _ in range(rng.randint(11, 25)))) for i in range(12)]
    return [*long, (20, "Only Here"), (21, "short item of six words here"), (22, ""), (23, None), (24, " ,;"), (None, long[2][1]), (25, long[3][1]), (3, long[3][1]), (26, "a " * 14)]


def overlapping(rows, items):
    rng = random.Random(4)
    found = [(i, t) for i, t, _ in rows]
    for k, (_, text) in enumerate(items * 3):
        words = (text or "").split()
        a, b = sorted(rng.choices(range(len(words) + 1), k=2))
        found.append((300 + k, ", ".join(["Some", "text", *words[a:b], "only", "HERE", *words[: b // 2], "a", *words]).upper() if k % 2 else "x " + (text or "")))
    return [*found, found[-1], (None, found[-2][1]), (400, "a " * 30_000), (401, "Short item, of six words; HERE")]


@pytest.mark.parametrize("broadcast", [benchmark_overlap.BROADCAST_GRAMS, 40])
def test_overlap_equals_a_search_for_every_window(spark, rows, items, broadcast, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_GRAMS", broadcast)
    documents = overlapping(rows, items)
    got = benchmark_overlap.find_overlap(
        spark.createDataFrame([(*row, "x", 1, "y") for row in documents], "doc_id long, text string, window string, gram int, words string").repartition(3),
        spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, place int"),
    )
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect()) == Counter(expected(documents, items))


def test_empty_tables(spark, make, rows):
    none = spark.createDataFrame([], "item_id long, text string")
    clean = benchmark_overlap.find_overlap(make(rows), none).collect()
    assert len(clean) == len(rows) and not any(r.n_hit or r.item_ids for r in clean)
    assert benchmark_overlap.find_overlap(make(rows).limit(0), none).collect() == []


def test_stored_tables(spark, tmp_path, rows, items):
    documents = overlapping(rows, items)
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = benchmark_overlap.benchmark_hits(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_hit, r.n_items, r.contaminated) for r in got) == Counter((d, h, len(i), h > 0) for d, _, h, i in expected(documents, items))
