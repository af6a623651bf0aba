"""Writes web pages as compressed WARC archives, and reads archives in parallel.

Every record is a gzip member of its own. A reading task owns a range of bytes:
it looks for the mark that starts a member, decodes it far enough to see a
record header, and then reads record by record until one starts past its range.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.frames import slices, stored
from courtside.llm.shared_files import open_input, open_output
from courtside.session import scratch_path

GZIP_MARK = b"\x1f\x8b\x08"
#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED_BYTES = 1000
RANGE_BYTES = 64_000_000
READ_BYTES = 1_000_000
RECORD_URI = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
FILES = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` it leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = response + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_URI}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_URI}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(record: bytes) -> dict:
    """The fields of a decoded record; digest and size are those of the full payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields.get("content-length", len(block)))]
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    payload: bytes | None = block
    size = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            payload, size = None, int(_fields(http).get("content-length", 0))
    return {
        "page_id": _page(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": hashlib.sha1(payload).hexdigest() if payload is not None else base64.b32decode(digest).hex(),
        "payload": payload,
    }


class _Window:
    """Bytes of a file from one position on, read as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.start, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, size: int) -> None:
        self.data, self.start = self.data[size:], self.start + size


def _member(window: _Window) -> bytes | None:
    """Decodes the member at the window's start and moves past it; None if no record starts there."""
    decode, out, used = zlib.decompressobj(31), [], 0
    known = False
    while True:
        try:
            out.append(decode.decompress(window.data[used:]))
        except zlib.error:
            return None
        used = len(window.data)
        if not known and sum(map(len, out)) >= 5:
            if not b"".join(out).startswith(b"WARC/"):
                return None
            known = True
        if decode.eof:
            window.drop(used - len(decode.unused_data))
            return b"".join(out) if known else None
        if not window.more():
            return None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records whose first byte lies between ``start`` and ``end``."""
    window = _Window(file, start)
    while window.start < end:
        at = window.data.find(GZIP_MARK)
        if at < 0:
            window.drop(max(0, len(window.data) - len(GZIP_MARK) + 1))
            if not window.more():
                return
            continue
        window.drop(at)
        if window.start >= end:
            return
        record = _member(window)
        if record is None:
            window.drop(1)
        else:
            yield parse_record(record)


def shared_payloads(pages: DataFrame, html: str = "html", page_id: str = "page_id", least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """The pages whose payload another page stores: id, digest, and the page with the largest id."""
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    known = pages.where(F.octet_length(body) >= least).select(F.col(page_id).cast("long").alias("page"), F.sha1(body).alias("digest"))
    known = stored(known, "payload-digests")
    owners = known.groupBy("digest").agg(F.max("page").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return known.join(owners, "digest").where("page != owner").distinct()


def write_archives(pages: DataFrame, folder: str, html: str = "html", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Writes a record per page and returns a row per archive file: path, bytes and records.

    A null html is an empty payload. Of equal payloads of 1000 bytes or more,
    the page with the largest id stores it and the others refer to that page;
    rows that repeat this page, and rows without an id, store it too.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    plain = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("body"))
    shared = shared_payloads(pages, html, page_id)
    same = (plain["page_id"] == shared["page"]) & (F.sha1(plain["body"]) == shared["digest"])
    rows = plain.join(shared, same, "left").select("body", "page_id", "url", "owner")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, n = "", None, 0, 0
        for batch in batches:
            for low, high in slices(batch.column(0)):
                for row in batch.slice(low, high - low).to_pylist():
                    if out is None:
                        path, out = open_output(folder, ".warc.gz")
                    record = encode_record(row["page_id"], row["url"], row["body"], row["owner"], date)
                    out.write(record)
                    size, n = size + len(record), n + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "records": n}], FILES)

    return stored(rows.mapInArrow(write, "path string, bytes long, records long"), "archives")


def read_archives(files: DataFrame, payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives named by ``files`` (path and bytes), large files in several ranges."""
    spread = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    schema = RECORDS if payload else RECORDS.removesuffix(", payload binary")
    names = [f.split()[0] for f in schema.split(", ")]
    types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    kind = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, size = [], 0
                with open_input(row["path"]) as file:
                    for record in read_range(file, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        found.append({n: record[n] for n in names})
                        size += record["payload_bytes"] if payload else 200
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(found, kind)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, kind)

    return ranges.repartition(spread, "path", "start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its archive record as read back: type, digest, size, and the page it refers to."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "archives"))
    return read_archives(files, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
