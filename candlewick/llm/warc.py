"""Web archives in Zstandard-compressed WARC files: writing page captures and reading them.

An archive starts with a skippable frame that holds a compression dictionary; every record
follows as one Zstandard frame of its own.  A payload that was stored before is not stored
again: its record is a revisit that names the record with the same payload.

Tasks write archives of bounded size straight into a shared folder, each under a new name.
A list of the finished archives is kept as a table, so files that a failed task left behind
are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored
from candlewick.session import fresh_work_dir

DICTIONARY_FRAME = 0x184D2A5D  # marks a skippable frame that holds the dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 300
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 256 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` that keeps the HTTP header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Check a record's headers, lengths and digest, and return what it says.

    Raises ``ValueError`` for anything that does not fit.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not found or version != "WARC/1.1" or headers.get("WARC-Type") not in ("response", "revisit"):
        raise ValueError(f"not a page capture: {head[:200]!r}")
    size = int(headers["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: block of {len(rest) - 4} bytes, {size} announced")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    expected = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    stored_here = headers["WARC-Type"] == "response"
    if stored_here and (len(payload) != length or digest(payload) != expected):
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its length or digest")
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    return {"page_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
            "payload_bytes": length, "payload_digest": expected, "payload": payload if stored_here else None}


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one per frame, decoded with the archive's dictionary."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    data = source.read(READ_BYTES)
    while data:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from about ``SAMPLE_PAGES`` pages, picked by a hash of their id."""
    total = max(1, pages.count())
    share = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) / 1_000_000
    sample = pages.where(share * total < SAMPLE_PAGES).select(F.left("html", F.lit(16_000)).alias("html"))
    samples = [r.html.encode() for r in sample.collect() if r.html]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too similar samples to train on
        return b"".join(samples)[:DICTIONARY_BYTES] or b"<!DOCTYPE html><html><head>"


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, sha1, refers_to`` of pages whose payload a page with a smaller id has too."""
    keys = pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size")).where(
        F.col("size") >= min_bytes)
    first = keys.groupBy("sha1", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, ["sha1", "size"]).where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)``; returns ``path, records``.

    Null html is an empty payload.  Of pages with equal payloads of at least ``min_bytes``
    bytes the one with the smallest ``page_id`` is a response and the others revisit it;
    rows that repeat its id, and rows with a null id, are responses too.  An archive is
    closed once it has ``archive_bytes`` bytes.  An empty table writes no archive.
    """
    spark = pages.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_work_dir(spark, "warc"))
    root = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    dictionary, date = train_dictionary(pages), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    revisits = find_revisits(rows, min_bytes).withColumnRenamed("page_id", "revisit_id")
    rows = rows.join(revisits, (rows.page_id == revisits.revisit_id) & (F.sha1("payload") == revisits.sha1), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        encoder = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary))
        archive, name, count, done = None, "", 0, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                if archive is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    archive = files.open_output_stream(f"{base}/{name}")
                    archive.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                archive.write(encoder.compress(build_record(*row, date)))
                count += 1
                if archive.tell() >= archive_bytes:
                    archive.close()
                    archive = None
                    done.append((f"{root}/{name}", count))
        if archive is not None:
            archive.close()
            done.append((f"{root}/{name}", count))
        yield pa.RecordBatch.from_pydict({"path": pa.array([d[0] for d in done], pa.string()),
                                          "records": pa.array([d[1] for d in done], pa.int64())})

    return stored(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long"),
                  "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives listed in ``archives(path, records)``, checked one by one.

    Raises an error if a record is damaged or an archive has another number of records
    than listed.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, records in zip(batch["path"].to_pylist(), batch["records"].to_pylist()):
                files, name = fs.FileSystem.from_uri(path)
                count, rows, held = 0, [], 0
                with files.open_input_stream(name) as source:
                    for record in read_frames(source):
                        rows.append(parse_record(record))
                        count, held = count + 1, held + len(record)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if count != records:
                    raise ValueError(f"{path} has {count} records, {records} were written")
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    tasks = max(1, int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return archives.repartition(tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record says."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
