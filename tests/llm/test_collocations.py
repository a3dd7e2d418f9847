"""Collocations against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import collocations


def expected(rows, min_count, kept):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        found = []
        for p, a in frequent.items():
            if covered[p] < a:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:kept], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with recurring phrases, several languages, and missing, empty and very long texts."""
    rng = random.Random(6)
    phrases = ["new york city", "as well as", "in the end", "São Paulo", "a b c d e f", "to be or not to be", "the the the"]
    words = ["the", "of", "Ça", "x", "y", "#1", "new", "as", "b", "c"]
    make = lambda n: "".join(rng.choice([*phrases, *words, *words]) + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n", " "]) for _ in range(n))
    found = [(make(rng.randint(1, 60)), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(150)]
    return [*found, (None, "en"), ("", "en"), (" \n", "xx"), (make(20_000).upper(), "fr"), *found[:4], ("only here", "de")]


@pytest.mark.parametrize("min_count,kept,budget", [(5, 40, collocations.GROUP_SUFFIXES), (3, 2000, 300), (100, 2000, 4000)])
def test_collocations_equal_counting_every_phrase(spark, texts, min_count, kept, budget):
    documents = spark.createDataFrame([(*t, 1, "x") for t in texts], "text string, lang string, n int, phrase string").repartition(3)
    got = collocations.find_collocations(documents, min_count, kept, budget)
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected(texts, min_count, kept))


def test_large_products_stay_exact(spark):
    """Counts far beyond what texts in a test can hold."""
    f = collocations.F
    row = spark.range(1).select(f.lit(10**13).alias("a"), f.lit(10**15 + 7).alias("n"), f.lit(10**13 + 1).alias("l"), f.lit(10**14 - 3).alias("r"))
    assert row.select(collocations.cut_score()).first()[0] == 1000 * 10**13 * (10**15 + 7) // ((10**13 + 1) * (10**14 - 3))


def test_empty_and_stored_tables(spark, texts, tmp_path):
    documents = spark.createDataFrame(texts, "text string, lang string")
    assert collocations.find_collocations(documents.limit(0)).collect() == []
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = collocations.frequent_collocations(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected(texts, 100, 2000))
