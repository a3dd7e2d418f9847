"""The document operators against plain Python on small tables with odd rows."""

import hashlib
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules, repeated_spans, stages
from marketlens.llm.components import connected_components
from marketlens.llm.text import REMOVE_SHUFFLES, stored_alone

WORD = r"[^\x20\x09-\x0D]+"


def test_mix_meets_targets(make, rows):
    mixed = mixing.mix_sources(make(rows), carry=["doc_id", "source"]).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target, longest = Counter(), Counter(), {}, Counter()
    for r in mixed:
        s = r.document.source
        sizes[s] += r["size"]
        taken[s] += r["size"] * r.copies
        longest[s] = max(longest[s], r["size"])
        target[s] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in sizes:
        assert target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= longest[s] / 2 + 1


def test_targets_share_what_a_source_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # a stops at 200; the others share 4300 as 2 : 1 : 5, and NULL stops at 1800, which leaves 2500 as 2 : 1.
    assert got == pytest.approx({"a": 200, None: 1800, "b": 5000 / 3, "c": 2500 / 3})


def test_exact_copies(make, rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[norm(t)].append(i)
    got = exact_dedup.find_exact_copies(make(rows)).collect()
    want = Counter(
        (i, min((x for x in groups[norm(t)] if x is not None), default=None), len(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest())
        for i, t, _ in rows
    )
    assert Counter((r.document.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(k.encode()).hexdigest(): 1 for k in groups})
    assert exact_dedup.keep_first_copies(make(rows)).count() == len(groups)


def test_quality_statistics(make, rows):
    def count(text):
        text = text or ""
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    odd = rows + [(900, "a b c a b c a b\na b c\n\na b c\n#|", "a")]
    got = quality_rules.judge_documents(make(odd)).collect()
    assert Counter((r.doc_id, *(r[c] for c in quality_rules.STATISTICS)) for r in got) == Counter((i, *count(t)) for i, t, _ in odd)


def test_template_lines_deplete_documents(make):
    menu = "\n".join(f"menu entry {x} of this host is here to stay" for x in "abcdefgh")
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, f"{menu}\nvisit{'abcdefghij'[i]}", "a") for i in range(10)] + [(20 + i, f"{menu}\n{own(i)}", "b") for i in range(3)]
    got = {r.doc_id: r for r in quality_rules.judge_documents(make(rows), max_documents_per_line=5).collect()}
    assert all(not got[i].kept and got[i].n_template_words == 80 for i in range(10))
    assert all(got[20 + i].kept and got[20 + i].n_template_words == 0 for i in range(3))


def own_words(i, n=60):
    """``n`` words without digits that no other ``i`` has."""
    return " ".join(str(1000 * i + k).translate(str.maketrans("0123456789", "abcdefghij")) for k in range(1000, 1000 + n))


def test_template_lines_leave_the_text(spark, make):
    rows = [(i, f"Home | Page {i}\n{own_words(i)}\n\n  {own_words(500 + i, 5)}", "a" if i else "b") for i in range(120)]
    kept = {r.doc_id: r for r in stages.drop_low_quality(spark, make(rows), "").collect()}
    assert {i: r.text for i, r in kept.items()} == {i: text if source == "b" else text.split("\n", 1)[1] for i, text, source in rows}
    assert all(r.n_chars == len(r.text) and r.part == "x" for r in kept.values())


def test_template_limit_follows_the_size_of_the_host(make):
    menu = "\n".join(own_words(900 + i, 10) for i in range(8))
    small = [(i, f"{menu}\n{own_words(i, 2)}", None) for i in range(30)]
    got = quality_rules.judge_documents(make(small)).collect()
    assert len(got) == 30 and all(not r.kept and r.n_template_words == 80 for r in got)
    large = small + [(i, own_words(i), None) for i in range(100, 200)]
    for share, words in (0.2, 80), (0.25, 0):
        got = quality_rules.judge_documents(make(large), max_document_share=share).collect()
        assert {r.n_template_words for r in got if r.doc_id < 30} == {words}


def test_long_notices_are_templates_but_copied_paragraphs_are_not(make):
    notice = own_words(900, 55)
    pages = [(i, f"{own_words(i)}\nHome | About\n{notice}", "a") for i in range(40)]
    bare = [(i, f"{own_words(i, 3)}\nHome | About\n{notice}", "a") for i in range(40, 50)]
    got = quality_rules.judge_documents(make(pages + bare)).collect()
    assert all(r.n_template_words == 58 and r.kept == (r.doc_id < 40) for r in got)
    article = [own_words(800 + i, 40) for i in range(5)]
    copies = [(i, "\n".join([*article[: i % 5], f"{article[i % 5]} {own_words(i, 1)}", *article[i % 5 + 1 :]]), "a") for i in range(60)]
    got = quality_rules.judge_documents(make(copies)).collect()
    assert len(got) == 60 and all(r.kept and r.n_template_words == 0 for r in got)


def brute_components(rows):
    sets = []
    for _, text, _ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    ids = defaultdict(list)
    for x, row in zip(label, rows):
        ids[x].append(row[0])
    return Counter((row[0], len(s), min((i for i in ids[x] if i is not None), default=None)) for row, s, x in zip(rows, sets, label))


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_similar_documents(make, rows, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    got = jaccard_join.join_similar(make(rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(rows)


def test_a_passage_that_many_quote_ties_no_families(spark, make, monkeypatch):
    """Only documents that may be similar are compared: here each with its own near copy."""
    tied = []

    def components(edges):
        tied.append(connected_components(edges))
        return tied[-1]

    monkeypatch.setattr(jaccard_join, "connected_components", components)
    quoted = own_words(5000, 30)
    pairs = [(2 * i + k, f"{own_words(i, 45)} {quoted} {own_words(1000 + 2 * i + k, 1)}", "a") for i in range(40) for k in range(2)]
    kept = stages.drop_near_copies(spark, make(pairs), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))
    assert Counter(r["count"] for r in tied[0].groupBy("component").count().collect()) == {2: 40}


def test_links_do_not_depend_on_which_row_is_multiplied():
    """Sets of 170 and 172 with 152 n-grams in common are just similar enough, in either order."""
    common = np.arange(152, dtype=np.uint64)
    for sizes in ([170, 172], [172, 170]):
        assert jaccard_join.multiply(np.array(sizes), [common, common], 80).tolist() == [0, 0]


def test_copies_of_texts_are_joined_once(make, rows, monkeypatch):
    """If most of the corpus is copies, only one of each text has its n-grams compared; the result is the same."""
    copied = [(None if i is None else i + 1000 * k, text, source) for k in range(3) for i, text, source in rows]
    compared = []
    deal = jaccard_join.deal_columns
    monkeypatch.setattr(jaccard_join, "deal_columns", lambda docs, buckets: compared.append(docs) or deal(docs, buckets))
    got = jaccard_join.join_similar(make(copied)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(copied)
    assert compared[0].count() == len({text for _, text, _ in rows})


def test_stored_steps_leave_no_shuffle_files(spark):
    """What a stored step shuffled is removed at once, and the session's settings stay as they were."""

    def blocks():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in found.mkString(" ").split() if name.startswith("shuffle_")}

    before, setting = blocks(), spark.conf.get(REMOVE_SHUFFLES)
    counts = stored_alone(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20
    while blocks() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not blocks() - before and spark.conf.get(REMOVE_SHUFFLES) == setting
    assert counts.count() == 7


def test_shared_columns_travel_in_little_space():
    """Entries come back as they were, in less than their 8 bytes each."""
    hashes = np.random.default_rng(1).integers(0, 1 << 48, 100_000, np.uint64)
    entries = np.unique(hashes << np.uint64(16) | np.arange(len(hashes), dtype=np.uint64) % np.uint64(4000))
    sent = jaccard_join.deal_entries(entries, 20)[1]
    assert np.array_equal(np.concatenate([jaccard_join.unpacked(x) for x in sent]), entries)
    assert sum(map(len, sent)) < 6.5 * len(entries)


def test_repeated_spans(make, rows):
    first = {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    want = Counter()
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            holder = first.get(data[k : k + 50])
            if holder is not None and (i is None or holder < i):
                gone[k : k + 50] = True
        spans = int(np.count_nonzero(gone & ~np.append(False, gone)[:-1]))
        want[(i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))] += 1
    assert Counter(tuple(r)[:4] + (bytes(r.kept),) for r in repeated_spans.remove_repeats(make(rows)).collect()) == want


def test_common_passages_are_compared_once_per_part():
    """Of many documents of a part with one passage, only that of the smallest id sends it on."""
    passage = " ".join(f"word{i}" for i in range(40)).encode()
    texts = [b"%d " % i + passage for i in range(50)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    hashes, owner, first, last = repeated_spans.anchored_runs(data, ends)
    ids = np.array([7, *range(100, 149)])[owner]
    held = repeated_spans.held_before(data, first, last - first + repeated_spans.MATCH, hashes, ids)
    assert not held[ids == 7].any() and np.count_nonzero(~held[ids != 7]) <= 2 * 49


def test_anchors_spread_evenly_over_buckets():
    data = np.random.default_rng(2).integers(97, 123, 300_000).astype(np.uint8)
    hashes = repeated_spans.anchored_runs(data, np.array([len(data)]))[0]
    counts = np.histogram(hashes, 8, (0, 1 << 48))[0]
    assert counts.max() < 1.2 * counts.min()


def test_segments_are_sent_in_little_space():
    """What goes with each segment takes a few bytes, and parts are large enough to fill their buckets."""
    ids = np.arange(5_000_000_000, 5_000_000_000 + 3000)
    assert np.array_equal(repeated_spans.restored(repeated_spans.squeezed(ids), np.int64), ids)
    assert len(repeated_spans.squeezed(ids)) < len(ids)
    text = " ".join(str(i) for i in range(2000)).encode()
    parts = []
    for number in range(2):
        row = {"part": number, "text": repeated_spans.zstandard.compress(text), "doc_ids": [number], "sizes": np.array([len(text)]).tobytes()}
        data, ends = repeated_spans.unpack(row)
        hashes, owner, _, _ = repeated_spans.anchored_runs(data, ends)
        answers = pa.table({"entries": pa.array([jaccard_join.packed(np.unique(repeated_spans.entries_of(hashes, owner)))], pa.binary())})
        parts.append(repeated_spans.deal_segments(1)((), pa.Table.from_pylist([row]), answers).filter(pc.field("bucket") == 0))
    sent = pa.concat_tables(parts)
    assert sum(sent[name].nbytes for name in ("ids", "runs", "anchors")) < 8 * 2 * len(hashes)
    covered = repeated_spans.covered_starts((pa.scalar(0),), sent).to_pylist()
    assert [len(r["runs"]) // 4 for r in covered] == [0, len(hashes)]


def test_anchor_batches_keep_anchors_whole(monkeypatch):
    monkeypatch.setattr(repeated_spans, "COMPARED_SEGMENTS", 5)
    anchor = np.array([3, 0, 1, 0, 3, 2, 0, 1, 2, 2, 3, 4, 0, 0, 0])
    batches = repeated_spans.anchor_batches(anchor, np.arange(15))
    assert sorted(np.concatenate(batches)) == list(range(15)) and len(batches) > 2
    assert sum(len(set(anchor[batch])) for batch in batches) == 5
    assert [len(batch) for batch in repeated_spans.anchor_batches(anchor, np.arange(0))] == [0]


def test_suffix_order_is_sorted():
    texts = [b"banana", b"", b"anab", b"banana"]
    block = np.zeros((4, 6), np.uint8)
    for row, text in zip(block, texts):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    segment, start = repeated_spans.suffix_order(block, np.array([len(t) for t in texts]))
    found = [texts[s][k:] for s, k in zip(segment, start)]
    assert found == sorted(t[k:] for t in texts for k in range(len(t) + 1))


def test_packing_round_trip(make, rows):
    path = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    odd = rows + [(901, "IT'S <|endoftext|> á b.́ ΟΔΟΣ, \x01 ok\x0b(x)", "a")]
    docs = defaultdict(list)
    packed = packing.pack_documents(make(odd), path).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    for r in packed:
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and len(r.ids) == 4 * r.length
        docs[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    once = {i: t for i, t, _ in odd if i is not None and sum(x[0] == i for x in odd) == 1}
    for i, text in once.items():
        ids = np.frombuffer(b"".join(bytes(x) for _, x, _ in sorted(docs[i])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert docs[i][0][2] == len(ids)


def test_sequences_are_stored_by_length(spark, make, rows):
    stored = stages.pack_sequences(spark, make(rows), "")
    packed = packing.pack_documents(make(rows), packing.default_vocabulary())
    assert stored.dtypes == packed.dtypes
    content = lambda df: Counter((r.doc_id, r.start, r.length, r.doc_tokens, bytes(r.ids)) for r in df.collect())
    assert content(stored) == content(packed)
    folders = {(r.length, r.file.split("/")[-2]) for r in stored.select("length", F.input_file_name().alias("file")).distinct().collect()}
    assert len(folders) > 5 and all(folder == f"length={length}" for length, folder in folders)
    assert stages.pack_sequences(spark, make([]), "").count() == 0


def test_empty_tables(make):
    empty = make([])
    for result in (
        mixing.mix_sources(empty),
        exact_dedup.find_exact_copies(empty),
        quality_rules.judge_documents(empty),
        jaccard_join.join_similar(empty),
        repeated_spans.remove_repeats(empty),
        packing.pack_documents(empty, packing.default_vocabulary()),
    ):
        assert result.count() == 0


def test_owners_and_places_fit_their_bits():
    """A slice never has more texts than owners have numbers, and places reach to the end of the longest text."""
    batch = packing.pa.RecordBatch.from_pydict({"text": ["a b"] * 70_000})
    parts = list(packing.slices(batch))
    assert sum(p.num_rows for p in parts) == 70_000
    assert max(p.num_rows for p in parts) < jaccard_join.SHARED_MARK
    assert 1 << repeated_spans.PLACE_BITS >= 2**31


def test_windows_with_one_hash_are_compared_by_their_words(spark, monkeypatch):
    """If all windows had the same hash, different ones would still not count as repeated."""
    monkeypatch.setattr(quality_rules, "WINDOWS", quality_rules.WINDOWS.replace("xxhash64(word, words[i + 1], words[i + 2])", "0L"))
    rows = quality_rules.text_statistics(spark.createDataFrame([("a b c x a",), ("a a a a",)], "text string")).collect()
    assert [r.n_repeat_words for r in rows] == [0, 4]
