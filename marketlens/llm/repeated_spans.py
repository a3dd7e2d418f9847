"""Remove text that an earlier document already holds, down to matches of 50 bytes.

Every 50-byte string is filed under its anchor: the 16-byte string inside it
with the smallest hash. Equal strings have equal anchors, and neighbouring
strings mostly share one, so the corpus falls into short segments that can be
compared apart from each other:

1. Anchors that occur in one document only are dropped, with their segments.
2. The other segments are dealt by anchor. Each task builds the Burrows-Wheeler
   transform of its collection column by column, adding one symbol of every
   segment per round, which leaves all suffixes in order. Strings with 50 bytes
   in common are neighbours there, and the smallest id among them keeps its own.
3. Each document gets its answers back and loses the covered bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.jaccard_join import OWNER_BITS, deal_entries, joined, mixed, shared_columns
from marketlens.llm.packing import slices
from marketlens.llm.text import read_table, written

MATCH = 50
ANCHOR = 16
STARTS = MATCH - ANCHOR + 1
LONGEST = MATCH + STARTS - 1
PART_BYTES = 8_000_000
HASHED_BYTES = 200_000
COMPARED_SEGMENTS = 5_000
PLACE_BITS = 31  # a text has up to 2 GB
SEGMENTS = ["segments", "lengths", "ids", "runs", "anchors"]
NO_ID = np.iinfo(np.int64).max


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one anchor: its hash, the document, the first and last start.

    ``ends`` are the documents' ends in ``data``; no string crosses them. Hashing takes many times the
    memory of the text, so documents are hashed some at a time.
    """
    found, document, start = [hashed_runs(data[:0], ends[:0])], 0, 0
    while document < len(ends):
        after = max(document + 1, int(np.searchsorted(ends, start + HASHED_BYTES, "right")))
        hashes, owner, first, last = hashed_runs(data[start : ends[after - 1]], ends[document:after] - start)
        found.append((hashes, owner + document, first + start, last + start))
        document, start = after, int(ends[after - 1])
    return tuple(np.concatenate(column) for column in zip(*found))


def hashed_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a few documents."""
    starts = len(data) - MATCH + 1
    if starts <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    hashes = mixed(np.arange(1, 257, dtype=np.uint64))[data]
    for width in (1, 2, 4, 8):
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
    hashes = mixed(hashes)
    places = np.uint64((1 << PLACE_BITS) - 1)
    # The place decides between equal hashes, so the leftmost one is the anchor.
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-width], least[width:])
    anchor = (np.minimum(least[:starts], least[STARTS - 32 :][:starts]) & places).astype(np.int64)
    owner = np.searchsorted(ends, np.arange(starts), "right")
    whole = np.arange(starts) + MATCH <= ends[owner]
    first = np.flatnonzero(whole & np.append(True, ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    last = np.flatnonzero(whole & np.append(~whole[1:] | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]), True))
    # Anchors have small hashes. Mixed once more, they spread evenly over the buckets.
    return mixed(hashes[anchor[first]]) >> np.uint64(OWNER_BITS), owner[first], first, last


def squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space: the steps between them, byte by byte, compressed."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), -1).T).tobytes(), 1)


def restored(data: bytes, kind: type) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(kind).ravel(), dtype=kind)


def entries_of(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return hashes << np.uint64(OWNER_BITS) | owner.astype(np.uint64)


def suffix_order(segments: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the segments in order, as segment numbers and starts.

    The transform of the collection starts with the last symbol of each segment. A round moves every
    segment's newest suffix to where its preceding symbol puts it among all suffixes, and adds the
    symbol before that one. A segment's end sorts before every byte.
    """
    count = len(lengths)
    alive = np.arange(count)
    before = np.where(lengths > 0, segments[alive, np.maximum(lengths - 1, 0)].astype(np.uint16) + 1, 0).astype(np.uint16)
    segment, start = alive.astype(np.int32), lengths.astype(np.int32)
    newest = alive.copy()
    for size in range(1, int(lengths.max(initial=0)) + 1):
        rank = np.empty(len(before), np.int64)
        rank[np.argsort(before, kind="stable")] = np.arange(len(before))
        going = lengths[alive] >= size
        alive, newest = alive[going], newest[going]
        newest = count + rank[newest] - np.count_nonzero(before == 0)
        left = lengths[alive] - size
        symbol = np.where(left > 0, segments[alive, np.maximum(left - 1, 0)].astype(np.uint16) + 1, 0)
        old = np.ones(len(before) + len(alive), bool)
        old[newest] = False
        columns = []
        for column, added in ((before, symbol), (segment, alive), (start, left)):
            merged = np.empty(len(old), column.dtype)
            merged[old], merged[newest] = column, added
            columns.append(merged)
        before, segment, start = columns
    return segment, start


def first_holders(segments: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each segment and start, the smallest id that holds the 50 bytes from there."""
    segment, start = suffix_order(segments, lengths)
    whole = start + MATCH <= lengths[segment]
    segment, start = segment[whole], start[whole]
    strings = np.lib.stride_tricks.sliding_window_view(segments, MATCH, axis=1)
    new = np.ones(len(segment), bool)
    for at in range(1, len(segment), 100_000):  # neighbours with 50 bytes in common, some at a time
        here = slice(at, at + 100_000)
        there = slice(at - 1, at - 1 + len(segment[here]))
        new[here] = (strings[segment[here], start[here]] != strings[segment[there], start[there]]).any(axis=1)
    holders = np.full((len(lengths), STARTS), NO_ID)
    if len(segment):
        least = np.minimum.reduceat(ids[segment], np.flatnonzero(new))
        holders[segment, start] = least[np.cumsum(new) - 1]
    return holders


def anchor_batches(anchor: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """``members`` in batches of about ``COMPARED_SEGMENTS`` that keep each anchor whole, so a transform stays small."""
    members = members[np.argsort(anchor[members], kind="stable")]
    starts = np.flatnonzero(np.diff(anchor[members], prepend=-1))
    return np.split(members, starts[1:][np.diff(starts // COMPARED_SEGMENTS) > 0])


def places_of(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all bytes of the segments that start at ``first``, one segment after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def padded(segments: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Segments that lie one after the other as rows of equal width."""
    block = np.zeros((len(size), LONGEST), np.uint8)
    block[np.arange(LONGEST) < size[:, None]] = segments
    return block


def distinct(block: np.ndarray, size: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An example of each distinct segment, the number of every segment's own, and the smallest id that holds each."""
    keyed = np.ascontiguousarray(np.column_stack([block, size.astype(np.uint8)])).view(f"V{LONGEST + 1}").ravel()
    _, sample, member = np.unique(keyed, return_index=True, return_inverse=True)
    least = np.full(len(sample), NO_ID)
    np.minimum.at(least, member, doc_id)
    return sample, member, least


def held_before(data: np.ndarray, first: np.ndarray, size: np.ndarray, anchor: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Which segments of a part are whole in another of its documents with a smaller id."""
    _, kind, count = np.unique(anchor, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[kind] > 1)
    block = padded(data[places_of(first[again], size[again])], size[again])
    _, member, least = distinct(block, size[again], doc_id[again])
    held = np.zeros(len(first), bool)
    held[again] = least[member] < doc_id[again]
    return held


def covered_starts(key: tuple, table: pa.Table) -> pa.Table:
    """For one bucket's segments, which of their strings a smaller id holds: a bit for each start, by part.

    Bucket -1 has the segments of which that is known for all starts.
    """
    if key[0].as_py() < 0:
        starts = [np.frombuffer(size, np.uint8).astype(np.uint64) - np.uint64(MATCH - 1) for size in table["lengths"].to_pylist()]
        bits = [((np.uint64(1) << count) - np.uint64(1)).tobytes() for count in starts]
        return pa.table({"part": table["part"], "runs": table["runs"], "bits": pa.array(bits, pa.binary())})
    texts, *numbers = (table[c].to_pylist() for c in SEGMENTS)
    text = np.concatenate([np.frombuffer(zstandard.decompress(x), np.uint8) for x in texts])
    lengths = [np.frombuffer(x, np.uint8) for x in numbers[0]]
    length = np.concatenate(lengths).astype(np.int64)
    doc_id, run, anchor = (np.concatenate([restored(x, kind) for x in column]) for column, kind in zip(numbers[1:], (np.int64, np.int32, np.uint32)))
    first, bits = np.cumsum(length) - length, np.zeros(len(length), np.uint64)
    for own in anchor_batches(anchor.astype(np.int64), np.arange(len(anchor))):
        bits[own] = covered_bits(padded(text[places_of(first[own], length[own])], length[own]), length[own], doc_id[own], anchor[own])
    cuts = np.cumsum([0, *map(len, lengths)])
    hits = [a + np.flatnonzero(bits[a:b]) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"part": table["part"], "runs": pa.array([run[x].tobytes() for x in hits], pa.binary()), "bits": pa.array([bits[x].tobytes() for x in hits], pa.binary())})


def covered_bits(block: np.ndarray, length: np.ndarray, doc_id: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For each segment a bit for each start whose string a smaller id holds, if all that share an anchor are here."""
    # Equal segments are one member of the collection, under their smallest id.
    sample, member, least = distinct(block, length, doc_id)
    holders = np.repeat(least[:, None], STARTS, axis=1)
    # Only segments that differ but share an anchor can have strings in common.
    _, kind, count = np.unique(anchor[sample], return_inverse=True, return_counts=True)
    differing = np.flatnonzero(count[kind] > 1)
    holders[differing] = first_holders(block[sample[differing]], length[sample[differing]], least[differing])
    holders[np.arange(STARTS) + MATCH > length[sample, None]] = NO_ID
    bits = np.zeros(len(doc_id), np.uint64)
    for k in range(STARTS):
        bits |= (holders[member, k] < doc_id).astype(np.uint64) << np.uint64(k)
    return bits


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (part for batch in batches for part in slices(batch, PART_BYTES)):
        texts = [text.encode() for text in rows["text"].to_pylist()]
        sizes = np.array([len(text) for text in texts], np.int64)
        packed = zstandard.compress(b"".join(texts), 3)
        yield pa.RecordBatch.from_pylist(
            [{"part": rows["part"][0].as_py(), "text": packed, "doc_ids": rows["doc_id"].to_pylist(), "sizes": sizes.tobytes()}],
            schema=pa.schema([("part", pa.int64()), ("text", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary())]),
        )


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row["text"]), np.uint8) if row["text"] else np.zeros(0, np.uint8), np.cumsum(np.frombuffer(row["sizes"], np.int64))


def deal_anchors(buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            hashes, owner, _, _ = anchored_runs(*unpack(row))
            known, parts = deal_entries(np.unique(entries_of(hashes, owner)), buckets)
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([-1, *range(buckets)], pa.int32()),
                    "part": pa.array([row["part"]] * (buckets + 1), pa.int64()),
                    "entries": pa.array([known, *parts], pa.binary()),
                }
            )

    return deal


def shared_anchors(key: tuple, table: pa.Table) -> pa.Table:
    return (table if key[0].as_py() < 0 else shared_columns(table)).select(["part", "entries"])


def deal_segments(buckets: int):
    """The segments of one part whose anchors other documents hold too.

    Of equal ones only those of the smallest id are compared with other parts, so a passage that very many
    documents share costs its bucket little more than one segment per part.
    """

    def deal(_: tuple, parts: pa.Table, answers: pa.Table) -> pa.Table:
        [row] = parts.to_pylist()
        data, ends = unpack(row)
        hashes, owner, first, last = anchored_runs(data, ends)
        run = np.flatnonzero(np.isin(entries_of(hashes, owner), joined(answers)))
        ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        sizes = last - first + MATCH
        held = held_before(data, first[run], sizes[run], hashes[run], ids[owner[run]])
        rows = [(b"", sizes[run[held]].astype(np.uint8).tobytes(), b"", run[held].astype(np.int32).tobytes(), b"")]
        run = run[~held]
        bucket = (hashes[run] >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        run, bucket = run[order], bucket[order]
        for own in np.split(run, np.flatnonzero(np.diff(bucket.astype(np.int64))) + 1) if len(run) else []:
            text = zstandard.compress(data[places_of(first[own], sizes[own])].tobytes(), 1)
            anchors = (hashes[own] & np.uint64(0xFFFFFF)).astype(np.uint32)  # enough to tell most of a bucket's anchors apart
            rows.append((text, sizes[own].astype(np.uint8).tobytes(), *map(squeezed, (ids[owner[own]], own.astype(np.int32), anchors))))
        dealt = {"bucket": pa.array([-1, *np.unique(bucket).tolist()], pa.int32()), "part": pa.array([row["part"]] * len(rows), pa.int64())}
        return pa.table(dealt | {name: pa.array(column, pa.binary()) for name, column in zip(SEGMENTS, zip(*rows))})

    return deal


def cut_documents(_: tuple, parts: pa.Table, answers: pa.Table) -> pa.Table:
    """What is left of each document of one part."""
    [row] = parts.to_pylist()
    data, ends = unpack(row)
    first = anchored_runs(data, ends)[2]
    runs = np.frombuffer(b"".join(x.as_py() for x in answers["runs"]), np.int32)
    bits = np.frombuffer(b"".join(x.as_py() for x in answers["bits"]), np.uint64)
    change = np.zeros(len(data) + 1, np.int32)
    for k in range(STARTS):
        starts = first[runs[bits >> np.uint64(k) & np.uint64(1) == 1]] + k
        np.add.at(change, starts, 1)
        np.add.at(change, starts + MATCH, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for doc_id, start, end in zip(row["doc_ids"], np.append(0, ends[:-1]), ends, strict=True):
        own = gone[start:end]
        spans = np.count_nonzero(own & ~np.append(False, own[:-1])[: len(own)])
        rows.append((doc_id, int(end - start), int(own.sum()), int(spans), data[start:end][~own].tobytes()))
    columns = zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))
    return pa.table({name: pa.array(column, kind) for name, column, kind in columns})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (``doc_id``, ``text``) without the bytes that smaller ids already hold.

    Texts are compared as UTF-8 bytes, NULL as empty. A byte goes if a 50-byte string that covers it
    also starts in a document with a smaller id, wherever that one's own bytes go. Rows with equal ids do
    not affect each other, and a missing id counts as larger than all others. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining bytes,
    which may end inside a character). Other columns are ignored.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each part sends each bucket a row. Fewer buckets for large corpora keep those rows long enough to compress.
    buckets = min(2 * partitions, max(128, partitions // 4))
    texts = documents.select(
        F.monotonically_increasing_id().alias("part"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    parts = written(texts.mapInArrow(cut_parts, "part long, text binary, doc_ids array<long>, sizes binary"))
    dealt = parts.mapInArrow(deal_anchors(buckets), "bucket int, part long, entries binary")
    own_part = F.when(F.col("bucket") < 0, F.col("part"))
    shared = dealt.groupBy("bucket", own_part.alias("own")).applyInArrow(shared_anchors, "part long, entries binary")
    segments = parts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        deal_segments(buckets), "bucket int, part long, " + ", ".join(f"{name} binary" for name in SEGMENTS)
    )
    # Comparing takes far longer than the size of the segments suggests, so Spark must not merge these tasks.
    spread = segments.withColumn("own", own_part).repartition(partitions, "bucket", "own")
    covered = spread.groupBy("bucket", "own").applyInArrow(covered_starts, "part long, runs binary, bits binary")
    return parts.groupBy("part").cogroup(covered.groupBy("part")).applyInArrow(
        cut_documents, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document smaller ids already hold, with a digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
