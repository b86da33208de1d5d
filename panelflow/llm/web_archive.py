"""Web archives packaged as ZIP files, read in place.

A package is a ZIP file that stores, uncompressed, one WARC file of gzipped records
(``archive/data.warc.gz``) and its index (``indexes/index.cdxj``). The reader finds the members through
the ZIP directory at the end of the file, ZIP64 fields included, and then reads each record by
its own byte range; nothing is unpacked. Packages lie in any store that pyarrow's file
systems reach, and every executor must reach it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import cut_lineage, scratch_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once it holds this many compressed bytes.
PACKAGE_BYTES = 32 << 20
MAX_READ_TASKS = 20_000
FETCHED = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class Member:
    name: str
    header: int  # where its local header begins
    size: int
    stored: bool


class Ranges:
    """Byte ranges of one file."""

    def __init__(self, uri: str):
        store, path = pafs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        self.size = self.file.size()

    def __call__(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)


def members(read, size: int) -> dict[str, Member]:
    """The central directory of a ZIP file. ``read(start, length)`` returns a byte range."""
    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator: locator + 4] == b"PK\x06\x07":
        at = struct.unpack_from("<Q", tail, locator + 8)[0]
        record = read(at, 56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("the ZIP64 locator points to no ZIP64 record")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        if directory[at: at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size: at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that are full in the entry, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        found[name] = Member(name, header, packed, method == 0)
        at += 46 + name_size + extra_size + comment_size
    return found


def data_start(read, member: Member) -> int:
    """Where a stored member's bytes begin, from its local header."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed as a whole and has no byte ranges")
    header = read(member.header, 30)
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """A response, or a revisit that keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = (url or "urn:none").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {FETCHED}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Package:
    """Writes one package as a stream."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = pafs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, page_id, record: bytes) -> None:
        packed = gzip.compress(record, 3, mtime=0)
        self.index.append(json.dumps({"id": page_id, "offset": self.size, "length": len(packed)}))
        self.archive.write(packed)
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.archive.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(self.index))
        self.zip.close()
        self.out.close()
        return self.uri, len(self.index)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into packages under ``folder``; returns ``package`` and ``records``.

    ``pages`` has the integer ``page_id``, ``url`` and ``html``; null html is an empty payload. Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id
    holds the payload and the others refer to it. Rows that repeat an id have a record each. A task that runs again writes new files; only
    those listed in the result count."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    source = pages.select("page_id", F.col("url").cast("string"), html.alias("html"), F.sha1(F.encode(html, "utf-8")).alias("sha"))
    payload = source.select("page_id", "sha", F.octet_length("html").alias("size"))
    shared = (payload.where(F.col("size") >= min_revisit_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = payload.join(shared, "sha").where("page_id < refers_to").select("page_id", "sha", "refers_to").distinct()

    def write(batches):
        package = None
        for batch in batches:
            for row in batch.to_pylist():
                content = row["html"].encode()
                package = package or _Package(folder)
                package.add(row["page_id"], _record(row["page_id"], row["url"], content, payload_digest(content), row["refers_to"]))
                if package.size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(("package", "records"), package.close()))])
                    package = None
        if package:
            yield pa.RecordBatch.from_pylist([dict(zip(("package", "records"), package.close()))])

    marked = source.join(revisits, ["page_id", "sha"], "left")
    return cut_lineage(marked.mapInArrow(write, "package string, records bigint"), "archive-packages")


def read_records(uri: str) -> Iterator[dict]:
    """The records of one package, each read by its byte range, with digest and length of what
    was read, or of what a revisit says it stands for."""
    read = Ranges(uri)
    found = members(read, read.size)
    index = found[INDEX]
    base = data_start(read, found[ARCHIVE])
    for line in read(data_start(read, index), index.size).decode().splitlines():
        entry = json.loads(line)
        record = gzip.decompress(read(base + entry["offset"], entry["length"]))
        head, _, body = record.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        http, _, content = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http.decode().rpartition("Content-Length: ")[2].split("\r\n")[0])
        if kind == "response" and (len(content) != size or payload_digest(content) != digest):
            raise ValueError(f"record {entry['id']} of {uri} does not match its digest")
        refers = fields.get("WARC-Refers-To")
        yield {"page_id": entry["id"], "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
               "record_type": kind, "refers_to": int(refers.strip("<>").rpartition(":")[2]) if refers else None,
               "payload": content if kind == "response" else None}


_RECORDS = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
            "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row per record of the listed packages; ``payload`` is null for revisits."""
    wanted = {k: t for k, t in _RECORDS.items() if with_payload or k != "payload"}

    def run(batches):
        for batch in batches:
            for uri in batch.column("package").to_pylist():
                rows: list[dict] = []
                for record in read_records(uri):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(wanted.items())))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(wanted.items())))

    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    # A package per task: a count of partitions keeps Spark from merging these few, short rows.
    tasks = min(max(1, packages.count()), MAX_READ_TASKS)
    return (packages.select("package").repartition(tasks, "package")
            .mapInArrow(run, ", ".join(f"{k} {names[t]}" for k, t in wanted.items())))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for packages in the session's shared folder, as a URI."""
    path = scratch_path(pages.sparkSession, "archives")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
