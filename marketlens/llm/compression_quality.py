"""Score the quality of texts by how well known good and bad texts help to compress them.

One zstandard dictionary is trained from good texts and one from bad texts. A
text like the bad ones grows smaller with their dictionary than with the
other. The difference of the two compressed sizes, relative to the larger
one, and how far the text compresses by itself (repetition) go through a
logistic curve fitted to further labelled texts, which makes the score a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import read_table, stored

TEXTS_PER_LABEL = 2500
TRAINING_BYTES = 50_000_000
DICTIONARY_TEXTS = 500
DICTIONARY_BYTES = 110_000


def train_dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too little text to find what repeats: all of it is the dictionary
        return b"\n".join(texts)[:DICTIONARY_BYTES]


class Features:
    """How much better a text compresses with one dictionary than with the other, and how far it does with none."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = [zstandard.ZstdCompressor(write_content_size=False)]
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))

    def __call__(self, text: bytes) -> list[float]:
        alone, good, bad = (len(c.compress(text)) for c in self.compressors)
        return [(good - bad) / max(good, bad), np.log(alone / (len(text) + 1))]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -5, 5)
        return np.column_stack([np.ones(len(z)), z, z**2, z[:, 0] * z[:, 1]])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.expand(features) @ self.weights, -30, 30)))

    def fit_curve(self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 0.5) -> None:
        """Penalised logistic regression by Newton steps, halved until they lower the loss.

        Each text stands for ``counts`` texts like it.
        """
        x = self.expand(features)
        self.weights = np.zeros(x.shape[1])

        def loss(w: np.ndarray) -> float:
            return counts @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)) + penalty / 2 * w @ w

        for _ in range(50):
            p = self.score(features)
            slope = x.T @ (counts * (p - labels)) + penalty * self.weights
            step = np.linalg.solve(x.T * (counts * p * (1 - p)) @ x + penalty * np.eye(len(slope)), slope)
            size = 1.0
            while size > 1e-6 and loss(self.weights - size * step) > loss(self.weights):
                size /= 2
            self.weights = self.weights - size * step
            if size * np.abs(step).max() < 1e-6:
                break


def train(texts: list[tuple[str, int]], good_share: float) -> QualityModel:
    """Fit a model to (text, label) pairs; label 1 is good, as is ``good_share`` of all texts.

    A share of each label's texts makes the dictionary and the others fit the curve, as texts inside a
    dictionary compress better than new ones. A label with one text uses it for both.
    """
    by_label = {label: [t.encode() for t, own in texts if own == label] for label in (1, 0)}
    uses = {label: min(DICTIONARY_TEXTS, max(1, len(own) // 2)) for label, own in by_label.items()}
    good, bad = (train_dictionary(own[: uses[label]]) for label, own in by_label.items())
    extract = Features(good, bad)
    rest = [(t, label) for label, own in by_label.items() for t in (own[uses[label] :] or own)]
    features = np.array([extract(t) for t, _ in rest])
    model = QualityModel(good, bad, features.mean(0), features.std(0) + 1e-9, np.zeros(0))
    is_good = np.array([label for _, label in rest])
    counts = np.where(is_good == 1, good_share / is_good.mean(), (1 - good_share) / (1 - is_good.mean()))
    model.fit_curve(features, is_good, counts)
    return model


def score_documents(
    documents: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, training_bytes: int = TRAINING_BYTES
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``documents`` (``doc_id``, ``text``).

    The model learns from documents of each label in ``labels`` (``doc_id``, ``quality`` 0 or 1): up to
    ``texts_per_label`` of them, and no more once they have ``training_bytes`` together. Texts of any length
    but empty ones take part, in the order of a hash of their id; of repeated labels the lowest counts. Every text is
    scored whole; NULL counts as empty, and an empty table gives an empty result.
    Without labels of both kinds all scores are 0.5. Other columns are ignored.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
        .withColumn("turn", F.xxhash64("labelled"))
    )
    # Some labels have no document with text, so twice as many are looked up.
    chosen = [known.where(F.col("quality") == label).orderBy("turn").limit(2 * texts_per_label) for label in (0, 1)]
    found = documents.where(F.length("text") > 0).join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("labelled"))
    found = stored(found.select("text", "quality", "turn", F.xxhash64("text").alias("hash")).dropDuplicates(["turn", "hash"]))
    # The order needs only sizes and hashes: a window over the texts would hold them all in one task.
    turns = Window.partitionBy("quality").orderBy("turn", "hash")
    before = F.coalesce(F.sum("size").over(turns.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = found.select("quality", "turn", "hash", F.octet_length("text").alias("size")).select(
        F.col("turn").alias("own_turn"), F.col("hash").alias("own_hash"), F.row_number().over(turns).alias("n"), before.alias("before")
    )
    taken = F.broadcast(places.where((F.col("n") <= texts_per_label) & (F.col("before") < training_bytes)))
    sample = found.join(taken, (F.col("turn") == F.col("own_turn")) & (F.col("hash") == F.col("own_hash"))).orderBy("quality", "n")
    texts = [(row.text, row.quality) for row in sample.toLocalIterator()]
    if len({label for _, label in texts}) < 2:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    model = train(texts, known.agg(F.avg("quality")).first()[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = Features(model.good, model.bad)
        for batch in batches:
            if batch.num_rows:
                features = np.array([extract((text.as_py() or "").encode()) for text in batch["text"]])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(features))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training to measure it."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_documents(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
