"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file starts with a version block that names the fields of its header
lines; version 1 has five of them and version 2 ten. Each document follows its
header line with the declared length. The converter gives every document what
WARC asks for and ARC lacks: an identifier (derived from the file and the
offset, so a repeated run gives the same), an ISO timestamp, a record type and
digests. Documents whose payload another record already holds become
``revisit`` records that point to it.

Archives are written by Spark's text writer, one record a row with WARC's blank
lines between records, so a lost task leaves no partial file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import written

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The names of the header fields in version 1 and version 2, by their number.
ARC_FIELDS = {
    5: ["url", "ip-address", "archive-date", "content-type", "archive-length"],
    10: ["url", "ip-address", "archive-date", "content-type", "result-code", "checksum", "location", "offset", "filename", "archive-length"],
}
DAMAGED = {"type": "damaged", "payload": b""}
ARC_ROWS = (
    "record_id string, uri string, ip string, date string, content_type string, type string,"
    " http_header binary, payload binary, payload_digest string, block_digest string"
)
WARC_ROWS = (
    "record_id string, type string, uri string, date string, refers_to string, payload_sha1 string, http_header binary, payload binary"
)


def digest(*parts: bytes) -> str:
    """SHA-1 as archives label it, in base 32."""
    sha1 = hashlib.sha1()
    for part in parts:
        sha1.update(part)
    return "sha1:" + base64.b32encode(sha1.digest()).decode()


def hexadecimal(label: str) -> str | None:
    """A recorded SHA-1 in hexadecimal, whether it is written so or in base 32."""
    value = label.lower().removeprefix("sha1:")
    if re.fullmatch("[0-9a-f]{40}", value):
        return value
    return base64.b32decode(value, casefold=True).hex() if re.fullmatch("[a-z2-7]{32}", value) else None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and payload; a block without HTTP is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, blank, payload = block.partition(b"\r\n\r\n")
    return header + blank, payload


def arc_documents(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes] | None]:
    """Offset, header fields by name and bytes of each document of an ARC file; None for what cannot be read.

    Fields are split from the right, so a URL may hold spaces. A version block may come again, as in
    files put together from several. After a damaged header line the next valid one counts.
    """
    fields, after, lost = ARC_FIELDS[5], 0, False
    while line := archive.readline():
        at, after = after, after + len(line)
        header = line.decode("utf-8", "replace").strip("\r\n")
        if not header:
            continue
        # A version block's own line already has the fields that the block goes on to name.
        version_block = header.startswith("filedesc:")
        if version_block:
            fields = ARC_FIELDS[10 if header.count(" ") >= 9 else 5]
        values = dict(zip(fields, header.rsplit(" ", len(fields) - 1)))
        size, day = values.get("archive-length", ""), values.get("archive-date", "")
        if not (size.isdecimal() and day.isdecimal() and len(day) >= 8):
            if not lost:
                yield None
            lost = True
            continue
        document = archive.read(int(size))
        if len(document) < int(size):
            yield None
            return
        if version_block:
            named = document.decode("utf-8", "replace").lower().splitlines()[1:2]
            if named and len(named[0].split(" ")) == len(fields) and {*ARC_FIELDS[5]} <= {*named[0].split(" ")}:
                fields = named[0].split(" ")
        after, lost = after + int(size), False
        yield at, values, document


def files(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """The records that ``parse(name, archive)`` finds in each file below ``path``, gzipped or not.

    Files are unpacked while they are read, a record at a time. What cannot be read, a None of ``parse`` or
    the end of a damaged gzip file, becomes a row of type ``damaged`` without other values.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def records(name: str, content: bytes) -> Iterator[dict]:
        packed = io.BytesIO(content)
        try:
            for record in parse(name, gzip.GzipFile(fileobj=packed) if content[:2] == b"\x1f\x8b" else packed):
                yield record or DAMAGED
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield DAMAGED

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                part, size = [], 0
                for row in records(name.as_py(), content.as_py()):
                    part.append(row)
                    size += len(row["payload"])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(part, schema=types)
                        part, size = [], 0
                if part:
                    yield pa.RecordBatch.from_pylist(part, schema=types)

    types = pa.schema([(name, pa.binary() if name in ("http_header", "payload") else pa.string()) for name in names])
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ARC files of either version, described as WARC does; damaged stretches have type ``damaged``."""

    def parse(name: str, archive: BinaryIO) -> Iterator[dict | None]:
        for found in arc_documents(archive):
            if found is None:
                yield None
                continue
            offset, fields, document = found
            header, payload = split_http(document)
            day = fields["archive-date"].ljust(14, "0")
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}",
                "uri": fields["url"],
                "ip": fields["ip-address"],
                "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                "content_type": fields["content-type"],
                "type": "warcinfo" if fields["url"].startswith("filedesc:") else "response" if header else "resource",
                "http_header": header,
                "payload": payload,
                "payload_digest": digest(payload),
                "block_digest": digest(header, payload),
            }

    return files(spark, path, parse, ARC_ROWS)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank: Column) -> None:
    """Write the ARC files below ``arc_path`` as WARC files to the new folder ``warc_path``.

    Of responses with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the highest
    ``rank`` (a column over the rows of :func:`read_arc`; NULL is lowest, ties fall to the higher
    identifier) keeps the payload and the others refer to it. Damaged stretches are left out;
    :func:`read_arc` counts them.
    """
    documents = read_arc(spark, arc_path).where("type != 'damaged'")
    repeatable = documents.where((F.col("type") == "response") & (F.octet_length("payload") >= MIN_REVISIT_BYTES))
    # Only payloads that occur again are looked up: a small table unless the crawl is full of copies.
    holders = written(
        repeatable.groupBy(F.col("payload_digest").alias("held_digest"))
        .agg(F.max(F.struct(rank.alias("rank"), "record_id")).alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("held_digest", F.col("holder.record_id").alias("holder"), F.lit("response").alias("held_type"))
    )
    same = (F.col("payload_digest") == F.col("held_digest")) & (F.col("type") == F.col("held_type"))
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("record_id")) & (F.octet_length("payload") >= MIN_REVISIT_BYTES)
    size = F.octet_length("http_header") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    only = lambda when, *fields: F.when(when, F.concat(*fields)).otherwise("")
    http = F.octet_length("http_header") > 0
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")),
        only(F.col("type") != "warcinfo", field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.col("ip"))),
        field("WARC-Payload-Digest", F.col("payload_digest")),
        only(revisit, field("WARC-Refers-To", F.concat(F.lit("<"), "holder", F.lit(">"))), field("WARC-Profile", F.lit(PROFILE))),
        only(~revisit, field("WARC-Block-Digest", F.col("block_digest"))),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", size.cast("string")),
        F.lit("\r\n"),
        F.col("http_header").cast("string"),
        F.when(revisit, "").otherwise(F.col("payload").cast("string")),
    )
    write_archive(documents.join(holders, same, "left").select(record.alias("value")), warc_path, "\r\n\r\n")


def write_archive(records: DataFrame, path: str, separator: str) -> None:
    """Write one record a row to gzipped files of up to ``RECORDS_PER_FILE`` records."""
    options = {"lineSep": separator, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE, "zlib.compress.level": "BEST_SPEED"}
    records.write.options(**options).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``; ``refers_to`` is the identifier that a revisit names.

    ``payload_sha1`` is the recorded digest in hexadecimal: that of the full payload for revisits too. It is
    NULL where none of this kind is recorded. Damaged stretches have type ``damaged``.
    """

    def parse(_: str, archive: BinaryIO) -> Iterator[dict | None]:
        lost = False
        while line := archive.readline():
            if not line.strip():
                continue
            fields = {}
            if line.startswith(b"WARC/"):
                while (line := archive.readline()).strip():
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    fields[name.lower()] = value.strip()
            if not fields.get("content-length", "").isdecimal():
                if not lost:
                    yield None
                lost = True
                continue
            size = int(fields["content-length"])
            block = archive.read(size)
            if len(block) < size:
                yield None
                return
            lost = False
            header, payload = split_http(block)
            yield {
                "record_id": fields.get("warc-record-id", "").strip("<>") or None,
                "type": fields.get("warc-type"),
                "uri": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                "payload_sha1": hexadecimal(fields.get("warc-payload-digest", "")),
                "http_header": header,
                "payload": payload,
            }

    return files(spark, path, parse, WARC_ROWS)


def http_field(name: str) -> Column:
    """A field of the captured HTTP header, NULL where it is missing."""
    return F.nullif(F.regexp_extract(F.col("http_header").cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
