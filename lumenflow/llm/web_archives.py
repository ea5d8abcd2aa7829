"""Web archives packaged as ZIP files: written from a table, read back by range.

A package holds the WARC records, each gzipped on its own, as one stored
member, and beside it an index with each record's place. Pages whose payload
was seen before become revisit records that name the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.shared_files import new_file, one_task_each, open_file
from lumenflow.llm.stored import numbered, stored
from lumenflow.llm.stored_zip import StoredZip
from lumenflow.sources.paths import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payload bytes per package.
PACKAGE_BYTES = 64 << 20
GZIP_LEVEL = 3
_NO_KEY = "none"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>", "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Package:
    """One package being written, record after record."""

    def __init__(self, folder: str):
        self.uri, self.stream = new_file(folder, ".wacz")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member, self.index, self.at, self.payload = self.zip.open(RECORDS, "w", force_zip64=True), [], 0, 0

    def add(self, key: str, url: str | None, record: bytes, payload_size: int) -> None:
        packed = gzip.compress(record, GZIP_LEVEL, mtime=0)
        self.member.write(packed)
        self.index.append(json.dumps({"key": key, "url": url, "offset": self.at, "length": len(packed)}))
        self.at += len(packed)
        self.payload += payload_size

    def close(self) -> pa.RecordBatch:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return pa.RecordBatch.from_pylist([{"path": self.uri, "n_records": len(self.index)}])


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per row of ``pages``; returns the packages' ``path`` and ``n_records``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest key is written as a response and the others as revisits of it.
    Null payloads are empty. Of rows that share the smallest key, the first
    read is the response. Rows without a key come after all others.
    """
    folder = fresh_dir(pages.sparkSession, "web_archives")
    row = "row"
    rows = numbered(pages.select(F.col(key).cast("string").alias("key"), F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key")).alias("place"),
                                 F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload")), "web_archives", row)
    marks = stored(rows.select("row", "place", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size")), "web_archives").filter(F.col("size") >= least_bytes)
    first = stored(marks.groupBy("sha1").agg(F.min(F.struct("place", "row")).alias("first"), F.count("*").alias("n")).filter("n > 1")
                   .select("sha1", F.col("first.row").alias("first"), F.coalesce(F.col("first.place.key").cast("string"), F.lit(_NO_KEY)).alias("refers_to")), "web_archives")
    revisits = stored(marks.join(first, "sha1").filter(F.col("row") != F.col("first")).select("row", "refers_to"), "web_archives")

    def write(batches):
        package = None
        for batch in batches:
            for row in range(batch.num_rows):
                page, = batch.slice(row, 1).to_pylist()
                package = package or _Package(folder)
                key, body = page["key"] if page["key"] is not None else _NO_KEY, page["payload"].encode()
                package.add(key, page["url"], _record(key, page["url"], body, payload_digest(body), page["refers_to"], date), len(body))
                if package.payload >= PACKAGE_BYTES:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    joined = rows.join(revisits, "row", "left").select("key", "url", "payload", "refers_to")
    return stored(joined.mapInArrow(write, "path string, n_records long"), "web_archives")


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def read_record(packed: bytes) -> dict:
    """One gzipped WARC record: its key, payload (null for a revisit), full payload size and digest, type and target."""
    head, block = gzip.decompress(packed).split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = block[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    name = lambda header: None if header is None or header[10:-1] == _NO_KEY else header[10:-1]
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {warc['WARC-Record-ID']} does not match its digest")
    return {"key": name(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
            "payload": None if revisit else payload.decode(), "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "refers_to": name(warc.get("WARC-Refers-To"))}


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``, located by their indexes and read by range.

    Columns: ``key``, ``url``, ``record_type``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest``, ``refers_to``.
    """
    kinds = {"key": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string()}

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file:
                    package = StoredZip(file)
                    places = [json.loads(line) for line in package.read(INDEX).decode().split("\n")]
                    for at in range(0, len(places), 500):
                        records = [read_record(package.read(RECORDS, x["offset"], x["length"])) for x in places[at:at + 500]]
                        yield pa.RecordBatch.from_pylist(records, schema=pa.schema(kinds))

    return one_task_each(packages.select("path")).mapInArrow(
        read, "key string, url string, record_type string, payload string, payload_bytes long, payload_digest string, refers_to string")
