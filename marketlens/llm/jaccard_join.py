"""Join documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

Documents are the rows of a 0/1 matrix and n-grams its columns; the product of
the matrix with its transpose holds every pair's overlap. Bounds that follow
from the set sizes keep almost all of it from being computed. Two sets of sizes
a and b reach a similarity s only if they share at least s * max(a, b) n-grams:

1. Columns are dealt to tasks by hash. Each finds the n-grams that more than
   one document holds; a document that shares too few of its own leaves here.
2. Similar documents must also share one of the first few shared n-grams in a
   common order. Those tie the rest together into families. The rarest n-grams
   come first, so a passage that many documents quote ties none of them, and a
   family is small unless the corpus holds many variants of one text.
3. Each family is multiplied some rows at a time, and overlaps below the bound
   are dropped. A large family is cut into blocks that are compared two at a time.

Equal sets are one row of the matrix throughout. If much of the corpus is copies of
whole texts, each text is joined once and its copies take over the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.packing import SLICE_ROWS, slices
from marketlens.llm.text import read_table, shuffles_removed, stored_alone, without, written

WORDS = 5
PERCENT = 80
BLOCK_ROWS = 2000
PRODUCT_CELLS = 4_000_000
OWNER_BITS = 16
SHARED_MARK = (1 << OWNER_BITS) - 1
GRAM_BYTES = 8 - OWNER_BITS // 8
COPIED_PERCENT = 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, width: int = WORDS) -> np.ndarray:
    """Sorted distinct (n-gram, text) pairs: 48 bits of the n-gram's hash, then 16 bits of the text's number.

    A text with fewer than ``width`` words has its whole sequence as its one n-gram.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False)[words.indices.to_numpy()] if len(distinct) else np.zeros(0, np.uint64)
    starts = split.offsets.to_numpy().astype(np.int64)
    starts, ends = starts[:-1] - starts[0], starts[1:] - starts[0]
    ends = np.where(np.asarray(pc.equal(pc.ascii_trim_whitespace(texts), "")), starts, ends)
    counts = np.where(ends > starts, np.maximum(1, ends - starts - width + 1), 0)
    owner = np.repeat(np.arange(len(starts)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    grams = np.zeros(len(owner), np.uint64)
    for k in range(width):
        inside = first + k < ends[owner]
        word = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(hashes) else grams
        grams = mixed(grams + np.where(inside, word, np.uint64(k)))
    return np.unique(grams >> np.uint64(OWNER_BITS) << np.uint64(OWNER_BITS) | owner.astype(np.uint64))


def packed(entries: np.ndarray) -> bytes:
    """Sorted (hash, owner) entries in little space: the steps between hashes, byte by byte, compressed."""
    if not len(entries):
        return b""
    hashes = entries >> np.uint64(OWNER_BITS)
    steps = np.diff(hashes, prepend=np.uint64(0)) << np.uint64(OWNER_BITS) | entries & np.uint64(SHARED_MARK)
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes | None) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    steps = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps >> np.uint64(OWNER_BITS), dtype=np.uint64) << np.uint64(OWNER_BITS) | steps & np.uint64(SHARED_MARK)


def narrowed(grams: np.ndarray) -> bytes:
    """The bytes of n-gram hashes without the two that are always zero."""
    return np.ascontiguousarray(grams).view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def widened(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // GRAM_BYTES, 8), np.uint8)
    grams[:, :GRAM_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, GRAM_BYTES)
    return grams.view(np.uint64).ravel()


def deal_entries(entries: np.ndarray, buckets: int) -> tuple[bytes, list[bytes]]:
    """Sorted (hash, owner) entries of one part: those known to be shared within it, and what each bucket gets.

    A hash that several owners of a part hold is sent on once, so a common passage costs each bucket one
    entry per part. Instead of an owner it has a mark: ``SLICE_ROWS`` and the number of owners.
    """
    grams = entries >> np.uint64(OWNER_BITS)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    owners = np.diff(first, append=len(grams))
    marks = np.minimum(SLICE_ROWS + owners, SHARED_MARK).astype(np.uint64)
    sent = np.where(owners > 1, grams[first] << np.uint64(OWNER_BITS) | marks, entries[first])
    bucket = (sent >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    return packed(entries[np.repeat(owners > 1, owners)]), [packed(sent[a:b]) for a, b in zip(cuts, cuts[1:])]


def deal_columns(documents: DataFrame, buckets: int) -> DataFrame:
    """Cut the matrix into parts by rows (a part of a task's input) and columns (``bucket``).

    Bucket -1 has what stays with the part: its documents and the n-grams already known to be shared.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            entries = shingles(rows["text"])
            grams, owner = entries >> np.uint64(OWNER_BITS), (entries & np.uint64(SHARED_MARK)).astype(np.int64)
            sizes = np.bincount(owner, minlength=rows.num_rows)
            # Sums over a set do not depend on order: 128 bits identify it.
            identity = np.zeros((rows.num_rows, 2), np.uint64)
            np.add.at(identity[:, 0], owner, mixed(grams))
            np.add.at(identity[:, 1], owner, mixed(grams ^ np.uint64(0x9E3779B97F4A7C15)))
            known, parts = deal_entries(entries, buckets)
            part = rows["part"][0].as_py()
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([-1, *range(buckets)], pa.int32()),
                    "part": pa.array([part] * (buckets + 1), pa.int64()),
                    "entries": pa.array([known, *parts], pa.binary()),
                    "doc_ids": pa.array([rows["doc_id"].to_pylist()] + [None] * buckets, pa.list_(pa.int64())),
                    "text_hashes": pa.array([rows["text_hash"].to_pylist()] + [None] * buckets, pa.list_(pa.int64())),
                    "sizes": pa.array([sizes.tolist()] + [None] * buckets, pa.list_(pa.int64())),
                    "identities": pa.array([identity.tobytes()] + [None] * buckets, pa.binary()),
                }
            )

    rows = documents.select(
        F.monotonically_increasing_id().alias("part"),
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = "bucket int, part long, entries binary, doc_ids array<long>, text_hashes array<long>, sizes array<long>, identities binary"
    return rows.mapInArrow(deal, schema)


def joined(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(unpacked(x.as_py()) for x in table["entries"])])


def frequency_class(holders: np.ndarray) -> np.ndarray:
    """Numbers of holders as bytes, on a scale of six steps for each doubling."""
    return np.minimum(6 * np.log2(holders), 255).astype(np.uint8)


def shared_columns(table: pa.Table) -> pa.Table:
    """Of one bucket's entries, those whose n-gram another part holds too, by part, with how frequent it is."""
    blocks = [unpacked(x.as_py()) for x in table["entries"]]
    entries, part = np.concatenate(blocks), np.repeat(np.arange(len(blocks)), [len(x) for x in blocks])
    order = np.argsort(entries, kind="stable")
    entries, part = entries[order], part[order]
    grams, owner = entries >> np.uint64(OWNER_BITS), (entries & np.uint64(SHARED_MARK)).astype(np.int64)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    parts = np.diff(first, append=len(grams))
    holders = np.add.reduceat(np.where(owner > SLICE_ROWS, owner - SLICE_ROWS, 1), first) if len(first) else parts
    keep = np.repeat(parts > 1, parts)
    entries, part, frequency = entries[keep], part[keep], np.repeat(frequency_class(holders), parts)[keep]
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(table.num_rows + 1))
    answers = [(packed(entries[order[a:b]]), frequency[order[a:b]].tobytes()) for a, b in zip(cuts, cuts[1:])]
    columns = {name: pa.array(column, pa.binary()) for name, column in zip(("entries", "frequencies"), zip(*answers))}
    found = pa.table({"part": table["part"]} | columns)
    return found.filter(pc.greater(pc.binary_length(found["entries"]), 0))


def shared_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The entries of one part whose n-gram another document holds, and how frequent each is in the whole corpus."""
    own = pc.is_valid(table["doc_ids"])
    known, answers = joined(table.filter(own)), table.filter(pc.invert(own))
    found, frequency = joined(answers), np.frombuffer(b"".join(answers["frequencies"].to_pylist()), np.uint8)
    grams, kind, count = np.unique(known >> np.uint64(OWNER_BITS), return_inverse=True, return_counts=True)
    common = frequency_class(count)
    # What several documents of this part hold came back once, if other parts hold it too.
    marked = found & np.uint64(SHARED_MARK) > SLICE_ROWS
    common[np.searchsorted(grams, found[marked] >> np.uint64(OWNER_BITS))] = frequency[marked]
    return np.concatenate([known, found[~marked]]), np.concatenate([common[kind], frequency[~marked]])


def bounded_rows(percent: int):
    """Rows of one part: each document with its shared n-grams, rare ones first, or none if they are too few to reach the bound."""

    def rows(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["doc_ids"]))
        sizes = np.array(own["sizes"][0].as_py(), np.int64)
        entries, frequency = shared_entries(table)
        owner = (entries & np.uint64(SHARED_MARK)).astype(np.int64)
        order = np.lexsort([mixed(entries >> np.uint64(OWNER_BITS)), frequency, owner])
        grams, cuts = entries[order] >> np.uint64(OWNER_BITS), np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        enough = (np.diff(cuts) * 100 >= percent * sizes) & (sizes > 0)
        identities = own["identities"][0].as_py()
        return pa.table(
            {
                "doc_id": pa.array(own["doc_ids"][0].as_py(), pa.int64()),
                "text_hash": pa.array(own["text_hashes"][0].as_py(), pa.int64()),
                "n_shingles": pa.array(sizes),
                "identity": [identities[16 * i : 16 * i + 16].hex() for i in range(len(sizes))],
                "tie": pa.array(np.frombuffer(identities, np.int64)[::2]),
                "grams": pa.array([narrowed(grams[a:b]) if ok else None for a, b, ok in zip(cuts, cuts[1:], enough)], pa.binary()),
            }
        )

    return rows


def prefixes(percent: int):
    """The n-grams by which a set can be found: any similar set shares one of them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tie, size, grams in zip(*(batch[c].to_pylist() for c in ("tie", "n_shingles", "grams")), strict=True):
                ordered = widened(grams).view(np.int64)
                first = ordered[: len(ordered) - -(-percent * size // 100) + 1]
                yield pa.RecordBatch.from_pydict({"gram": pa.array(first), "tie": pa.array([tie] * len(first), pa.int64())})

    return find


def multiply(sizes: np.ndarray, rows: list[np.ndarray], percent: int) -> np.ndarray:
    """For each row, the first of those that links connect it with, from the matrix product some rows at a time.

    Of two rows only one has to be multiplied, so the largest group found so far waits until the others are done.
    """
    columns = np.unique(np.concatenate(rows), return_inverse=True)[1]
    lengths = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), lengths)
    by_column = owner[np.argsort(columns, kind="stable")]
    holders = np.bincount(columns)
    column_start = np.cumsum(holders) - holders
    work = np.bincount(owner, holders[columns], minlength=len(rows)) + len(rows)
    row_start = np.cumsum(lengths) - lengths
    label, waiting = np.arange(len(rows)), np.arange(len(rows))
    while len(rest := waiting[label[waiting] != np.bincount(label[waiting]).argmax()]):
        chosen = rest[: max(1, int(np.searchsorted(np.cumsum(work[rest]), PRODUCT_CELLS, "right")))]
        waiting = np.setdiff1d(waiting, chosen, assume_unique=True)
        size = lengths[chosen]
        own = columns[np.arange(size.sum()) + np.repeat(row_start[chosen] - np.cumsum(size) + size, size)]
        count = holders[own]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(column_start[own], count)
        cell = np.repeat(np.repeat(np.arange(len(chosen)), size), count) * len(rows) + by_column[at]
        overlap = np.bincount(cell, minlength=len(chosen) * len(rows)).reshape(len(chosen), len(rows))
        links = 100 * overlap >= percent * (sizes[chosen, None] + sizes[None, :] - overlap)
        links[np.arange(len(chosen)), chosen] = True  # also if few of a row's n-grams are shared ones
        for linked in links:
            groups = np.unique(label[linked])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    return label


def family_links(percent: int):
    """Links within one block, or between two, as a forest: enough to connect what is similar."""

    def links(table: pa.Table) -> pa.Table:
        names = table["identity"].to_pylist()
        label = multiply(table["n_shingles"].to_numpy(), [widened(g.as_py()) for g in table["grams"]], percent)
        tied = np.flatnonzero(label != np.arange(len(names)))
        return pa.table({"a": pa.array([names[i] for i in tied], pa.string()), "b": pa.array([names[label[i]] for i in tied], pa.string())})

    return links


def join_texts(documents: DataFrame, percent: int) -> DataFrame:
    """What :func:`join_similar` returns, with every row's n-grams compared."""
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions
    dealt = deal_columns(documents, buckets)
    own = dealt.where("bucket < 0").drop("bucket")
    answers = dealt.where("bucket >= 0").select("bucket", "part", "entries").groupBy("bucket").applyInArrow(
        shared_columns, "part long, entries binary, frequencies binary"
    )
    parts = own.unionByName(answers, allowMissingColumns=True)
    schema = "doc_id long, text_hash long, n_shingles long, identity string, tie long, grams binary"
    rows = stored_alone(parts.groupBy("part").applyInArrow(bounded_rows(percent), schema))

    sets = stored_alone(rows.where("grams IS NOT NULL").groupBy("identity").agg(*(F.first(c).alias(c) for c in ("n_shingles", "tie", "grams"))))
    # Half of an identity is enough here: should two sets have it in common, they are compared once more than needed.
    found = sets.mapInArrow(prefixes(percent), "gram long, tie long")
    hubs = found.groupBy(F.col("gram").alias("held")).agg(F.min("tie").alias("a"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(found.join(hubs, F.col("gram") == F.col("held")).select("a", F.col("tie").alias("b")))

    members = stored_alone(sets.join(families, F.col("tie") == F.col("node")).drop("node", "tie"))
    family_sizes = members.groupBy(F.col("component").alias("family")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sized = members.join(family_sizes, F.col("component") == F.col("family")).select("family", "blocks", "identity", "n_shingles", "grams")
    block = F.pmod(F.xxhash64("identity"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        sized.where("blocks > 1")
        .select("family", "identity", "n_shingles", "grams", block.alias("block"), other.alias("other"))
        .select("family", "identity", "n_shingles", "grams", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .repartition(partitions, "family", "low", "high")  # or all pairs of a family would stay in the task that joined it
    )
    find = family_links(percent), "a string, b string"
    links = sized.where("blocks = 1").groupBy("family").applyInArrow(*find).unionAll(pairs.groupBy("family", "low", "high").applyInArrow(*find))
    components = connected_components(links)

    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "identity"))
    labelled = rows.drop("grams", "tie").join(components, F.col("identity") == F.col("node"), "left").withColumn("group", group)
    smallest = labelled.where("group IS NOT NULL").groupBy(F.col("group").alias("key")).agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    return labelled.join(smallest, F.col("group") == F.col("key"), "left").select(
        "doc_id", "text_hash", "n_shingles", "group", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def join_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of the documents whose 5-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; A-Z is lower-cased and words are parted by ASCII white space. Returns a
    row per row: ``doc_id``, ``text_hash``, ``n_shingles``, ``group`` (equal within a component, NULL without
    shingles) and ``component_id``, the smallest id that links reach. NULL, empty and blank texts have no shingles and are linked with
    nothing. Repeated rows share a component. A document without an id can link others; alone, its
    component is NULL. Other columns are ignored.
    """
    keys = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"))
    texts = keys.groupBy("text_hash").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    copied, whole = texts.agg(F.sum(F.expr("(n - 1) * size")), F.sum(F.expr("n * size"))).first()
    if 100 * (copied or 0) <= COPIED_PERCENT * (whole or 0):
        return join_texts(documents, percent)
    with shuffles_removed(documents.sparkSession):
        once = written(documents.groupBy(F.xxhash64("text").alias("key")).agg(F.min(F.col("doc_id").cast("long")).alias("doc_id"), F.first("text").alias("text")))
    joined_once = join_texts(once, percent).withColumnRenamed("text_hash", "key").withColumnRenamed("doc_id", "first_id")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return keys.join(joined_once, F.col("text_hash") == F.col("key")).select("doc_id", "text_hash", "n_shingles", "group", component.alias("component_id"))


def keep_one_per_component(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one text of each component: that of the smallest id, then of the smallest hash.

    Rows without shingles all stay, as do repeats of a row that stays.
    """
    rows = stored_alone(join_similar(documents, percent).where("n_shingles > 0"))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = rows.groupBy(F.col("group").alias("key")).agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = rows.join(first, F.col("group") == F.col("key")).where(rank != F.col("first"))
    return without(documents, later)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return join_similar(read_table(spark, data_dir, "documents")).drop("text_hash", "group")
