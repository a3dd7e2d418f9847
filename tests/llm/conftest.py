import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, bucket string, part string, row string, document string"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: variants of a few texts, and rows with missing, empty, blank, repeated and long values."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(60, 160))] for _ in range(12)]
    found = []
    for i in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = rng.choice(words)
        found.append((i * 3 % 97, rng.choice([" ", " ", "\n", " \t"]).join(text), rng.choice(["a", "b", "c", None])))
    odd = [None, "", "  \n\t", "One", "one two", "Ça va? 𝄞 b", "x" * 60, "y " * 5000, "a b c d e f"]
    found += [(200 + i, text, "b") for i, text in enumerate(odd)]
    found += [(None, "no id at all", "a"), (None, "one two", None), (210, "a b c d e f", "c"), *found[:3]]
    return found


@pytest.fixture(scope="session")
def make(spark):
    """Documents with further columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "en", s, 0, 1, "x", "x", "x", "x") for i, t, s in rows], SCHEMA).repartition(3)
