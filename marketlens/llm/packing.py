"""Pack token sequences by power-of-two decomposition.

A document of n tokens is cut into full-length pieces and one piece for each
binary digit of what remains. Every piece is a power of two long and is a
training sequence of its own: no sequence crosses documents and none needs
padding. Batches are drawn from buckets of equal length.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.text import read_table
from marketlens.sources.sinks import shared_dir

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
CACHED_WORDS = 500_000
SLICE_BYTES = 8_000_000
SLICE_ROWS = 50_000
BORDER = "\x01"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of up to ``CACHED_WORDS`` words.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those of
    its words one after the other.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new words in one call, with a control character of one token between them."""
        [border] = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        plain = [w for w in words if BORDER not in w]
        [encoded] = self.tokenizer.encode_batch_fast([f" {BORDER} ".join([*plain, ""])], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        tokens, start = ids.tobytes(), 0
        for word, end in zip(plain, (4 * np.flatnonzero(ids == border)).tolist(), strict=True):
            self.known[word] = tokens[start:end]
            start = end + 4
        for word in words:
            if BORDER in word:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        # Lower case and a space between a letter and a sign change no id but leave fewer distinct
        # words. Texts that may name a special token stay as they are.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([\pL\pN])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        pieces = [self.known[w] for w in distinct]
        lengths = np.fromiter(map(len, pieces), dtype=np.int32, count=len(pieces)) // 4
        vocabulary, starts = np.frombuffer(b"".join(pieces), dtype="<u4"), np.cumsum(lengths, dtype=np.int32) - lengths
        used = words.indices.to_numpy()
        counts = lengths[used]
        ends = np.cumsum(counts, dtype=np.int32)
        # Token k of a word lies k places after the word's start in the vocabulary.
        places = np.repeat(starts[used] - (ends - counts), counts)
        places += np.arange(len(places), dtype=np.int32)
        ids = vocabulary[places]
        borders = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(borders, borders[1:])]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python process, which serves one task after another."""
    return WordEncoder(vocabulary)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to ``SLICE_ROWS`` rows and ``size`` bytes of text each, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        end = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))))
        yield batch.slice(start, end - start)
        start = end


def piece_lengths(n_tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Lengths of a document's pieces in order: full ones, then the binary digits of the rest from the highest."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(documents: DataFrame, vocabulary_path: str, longest: int = MAX_TOKENS) -> DataFrame:
    """Cut every document (``doc_id``, ``text``) into sequences of power-of-two length.

    ``vocabulary_path`` is a tokenizer file in JSON whose tokens never hold white space; it is read on
    the driver. A document is its ids, then an end-of-document id; NULL and empty texts are that id
    alone. Returns one row per piece and sequence: ``sequence_id`` (unique), ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers). Repeated rows are packed once each; other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for part in (part for batch in batches for part in slices(batch)):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"]), strict=True):
                tokens = ids.tobytes() + END_OF_DOCUMENT.to_bytes(4, "little")
                start, total = 0, len(tokens) // 4
                for length in piece_lengths(total, longest):
                    rows.append((length, doc_id, start, total, tokens[4 * start : 4 * (start + length)]))
                    start += length
            rows.sort(key=lambda row: row[0])
            lengths, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns[:2], (pa.int64(),) * 2), pa.array(lengths, pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    packed = texts.mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences with one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)


def in_buckets(sequences: DataFrame) -> DataFrame:
    """``sequences`` as a table in the shared checkpoint folder that :func:`write_buckets` wrote."""
    path = f"{shared_dir(sequences.sparkSession)}/sequences-{uuid.uuid4()}"
    write_buckets(sequences, path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(sequences.columns)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every document lies in the packed corpus, with a checksum of its tokens."""
    packed = in_buckets(pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary()))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
