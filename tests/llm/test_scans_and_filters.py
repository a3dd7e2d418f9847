"""Secret scan, URL filter, quality scores and archives on small made-up inputs."""

import base64
import gzip
import hashlib
import random
import string
from collections import Counter

from marketlens.llm import compression_quality, secret_scan, url_filter, web_archive


def test_secrets_by_ownership(make):
    # All credentials here are made up for the test.
    shared, own = "Ab3" + "dEf9" * 6, "Zy8" + "xWv7" * 6
    rows = [(i, f"see {shared} é𝄞 password = 'hunter{i}22' token:ab", f"s{i}") for i in range(4)]
    rows += [(9, f"{own} AKIA{'Q' * 16}0", "s1"), (10, None, None), (11, "", "a"), (9, "PASSWD=abcdef", "s1")]
    got = [(r.doc_id, [(s.kind, s.start, s.end, s.live) for s in r.spans]) for r in secret_scan.scan_secrets(make(rows)).collect()]
    assert len(got) == len(rows)
    start = 4 + len(shared) + 4
    for i in range(4):  # four owners hold the shared token: an example
        assert (i, [("assign", start, start + 21, True)]) in got
    assert (9, [("token", 0, 27, True), ("access", 28, 49, True)]) in got and (9, [("assign", 0, 13, True)]) in got
    assert (10, []) in got and (11, []) in got
    copied = make([(i, f"text {i} with {own}", "s1") for i in range(3)])
    assert [[len(r.spans) for r in secret_scan.scan_secrets(copied, max_repositories=n).collect()] for n in (2, 3)] == [[0] * 3, [1] * 3]


def test_url_rules_and_trees(spark):
    urls = ["http://A.Example.NET/en/1", "https://x.net/de/1?q=1", "x.net/a", None, "ftp://example.com", "http://example.com/de/#a", "http://badexample.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("x.net", "/de/1", "net/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None) and got[4][:3] == ("example.com", "", None)
    assert got[5][2:] == ("example.com/de/", "block") and got[6][2] is None
    assert {v[3] for v in got.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    rng = random.Random(1)
    url = lambda bad: f"http://{rng.choice('abcdef')}.{'spam' if bad else 'good'}.org/" + ("?".join(str(rng.random()) for _ in range(4)) if bad else f"news/{rng.choice(string.ascii_letters) * rng.randint(1, 9)}")
    pages = spark.createDataFrame([(i, url(i % 2)) for i in range(400)], "page_id long, url string")
    rules = {"a.spam.org/": "block", "b.spam.org/": "block", "a.good.org/": "allow", "b.good.org/": "allow"}
    judged = url_filter.judge_urls(pages, rules).where("rule IS NULL").collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in judged) >= 0.95 * len(judged)


def test_quality_scores_on_held_out_texts(spark, make):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.randint(20, 200)))
    bad = lambda: " ".join([word() + "!!"] * rng.randint(20, 200))
    rows = [(i, good() if i % 3 else bad(), "a") for i in range(300)] + [(400, None, "a"), (401, "", "a")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, 1), (None, 1), (8, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in compression_quality.score_documents(make(rows), labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 95
    assert {r.score for r in compression_quality.score_documents(make(rows), labels.where("quality = 1")).collect()} == {0.5}


def test_arc_versions_convert_to_warc(spark, tmp_path):
    page = b"<p>" + b"long page " * 200
    http = b"HTTP/1.0 200 OK\r\nX-Rank: %d\r\n\r\n"
    documents = [("http://a b/1", http % 1 + page), ("http://c/", http % 2 + page), ("http://d/", http % 3 + b"\xff\xfe"), ("dns:e", b"192.0.2.7")]
    forms = {
        1: (b"URL IP-address Archive-date Content-type Archive-length\n", b""),
        2: (b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n", b" 200 - - 0 x.arc"),
    }
    (tmp_path / "arc").mkdir()
    for version, (names, between) in forms.items():
        block = b"%d 0 Test\n" % version + names
        content = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain" + between + b" %d\n" % len(block) + block + b"\n"
        for url, document in documents[::-1] if version == 1 else documents[:1]:
            content += url.encode() + b" 192.0.2.1 20010203040506 text/html" + between + b" %d\n" % len(document) + document + b"\n"
        (tmp_path / "arc" / f"{version}.arc").write_bytes(content)
    rank = web_archive.http_field("X-Rank").cast("int")
    web_archive.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), rank)
    records = web_archive.read_warc(spark, str(tmp_path / "warc")).collect()
    by_uri = {}
    for r in records:
        by_uri.setdefault(r.uri, []).append(r)
    assert len(records) == 7 and len(by_uri[None]) == 2 and {r.type for r in by_uri[None]} == {"warcinfo"}
    [kept] = by_uri["http://c/"]
    assert kept.type == "response" and bytes(kept.payload) == page and kept.date == "2001-02-03T04:05:06Z"
    assert [(r.type, r.refers_to, r.payload_sha1) for r in by_uri["http://a b/1"]] == [("revisit", kept.record_id, kept.payload_sha1)] * 2
    assert bytes(by_uri["http://d/"][0].payload) == b"\xff\xfe" and by_uri["dns:e"][0].type == "resource"


def test_suffixes_of_all_labelled_urls_count(spark):
    """Only the suffix tells these URLs apart, and the one URL that trains the trees for it is not its own evidence."""
    pages = spark.createDataFrame([(i, f"http://a{i % 2}.{'xy'[i % 2]}{i // 2 % 10}.org/{i:03}") for i in range(800)], "page_id long, url string")
    rules = {f"a{k}.{'xy'[k]}{j}.org/0": ("block", "allow")[k] for j in range(10) for k in (0, 1)}
    judged = url_filter.judge_urls(pages, rules, training_urls=40).where("rule IS NULL").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 0) for r in judged) >= 0.95 * len(judged)


def test_long_texts_train_the_quality_model(spark, make):
    """All texts of a label may be longer than the whole budget: the first one still counts."""
    rows = [(i, ("plain words in a row " if i % 2 else "buy!! now!! ") * 40 + str(i), "a") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in compression_quality.score_documents(make(rows), labels, training_bytes=100).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40, 60))
    assert compression_quality.score_documents(make(rows).limit(0), labels).count() == 0


def test_damaged_archives_lose_only_what_is_damaged(spark, tmp_path):
    """Deliberately corrupted archives, made up for the test."""
    head, body = "http://%s 192.0.2.1 20260801120000 text/html %s\n", "<p>one two\nthree 4</p>"
    one = lambda name, size=len(body): head % (name, size) + body + "\n"
    arcs = {
        "line": one("a") + one("b", "x") + one("c"),
        "block": "filedesc://x 0.0.0.0 20260801000000 text/plain 5\n1 0 \n" + one("d"),
        "short": one("e") + one("f", 999),
    }
    (tmp_path / "arc").mkdir()
    for name, text in arcs.items():
        (tmp_path / "arc" / name).write_text(text)
    packed = gzip.compress("".join(one(f"g{i}-{random.Random(i).random()}") for i in range(20_000)).encode())
    (tmp_path / "arc" / "cut.gz").write_bytes(packed[: len(packed) // 2])
    rows = web_archive.read_arc(spark, str(tmp_path / "arc")).collect()
    read = [r.uri[7:] for r in rows if r.type == "resource"]
    assert sorted(u for u in read if u[0] != "g") == ["a", "c", "d", "e"] and sum(u[0] == "g" for u in read) > 5000
    assert sum(r.type == "damaged" for r in rows) == 3 and all(r.payload == body.encode() for r in rows if r.type == "resource")

    sha1 = hashlib.sha1(b"abc")
    record = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: %s\r\nContent-Length: %s\r\n\r\nabc\r\n\r\n"
    labels = [f"sha1:{sha1.hexdigest().upper()}", f"SHA1:{base64.b32encode(sha1.digest()).decode()}", "md5:12", ""]
    texts = [record % (label, 3) for label in labels]
    (tmp_path / "one.warc").write_bytes("".join([*texts[:2], record % ("", "?"), *texts[2:]]).encode())
    found = Counter((r.type, r.payload_sha1) for r in web_archive.read_warc(spark, str(tmp_path / "one.warc")).collect())
    assert found == {("resource", sha1.hexdigest()): 2, ("resource", None): 2, ("damaged", None): 1}
