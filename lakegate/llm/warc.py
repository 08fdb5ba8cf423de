"""Web archives in ZIP packages: writing, and reading records by range.

Packages follow the WACZ format: gzipped WARC/1.1 records under ``archive/`` in a ZIP
package, stored without further compression, with a CDXJ index of the records' places
under ``indexes/``. The reader takes any such package, with several archives and plain or
gzipped indexes. It parses the central directory (ZIP64 too), finds the stored
members and reads only the byte ranges it needs; nothing is unpacked.

A record holds the HTTP response, headers included. Its payload is what follows them,
as it was sent: a transfer encoding is not undone.

Of pages with equal payloads the one with the smallest id is a response, the
others are revisits that refer to it. A null payload is empty. Rows that repeat
that smallest id are responses too; a page without an id revisits the one with.

Packages are opened with ``pyarrow.fs``, so the shared folder may be a mounted
path or an object store that pyarrow can open on the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.texts import run_folder, saved

ARCHIVE, INDEX, PAGES = "archive/data.warc.gz", "indexes/index.cdx", "pages/pages.jsonl"
INDEXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
#: What a revisit says about the record it refers to: its payload is the same.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
#: Bytes of records after which a package is closed, and bytes read at once.
PACKAGE, RANGE = 32 << 20, 4 << 20


@dataclass(frozen=True)
class Member:
    """A stored file of a package: where its local header is, and its size."""

    name: str
    header: int
    size: int


def read_members(file, total: int) -> dict[str, Member]:
    """The stored members of a ZIP package, from its central directory."""
    tail_at = max(total - 65_557 - 20, 0)
    file.seek(tail_at)
    tail = file.read(total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(size), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        length, = struct.unpack_from("<I", directory, at + 24)
        packed, = struct.unpack_from("<I", directory, at + 20)
        name_size, extra_size, note_size = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, wide = struct.unpack_from("<HH", extra)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{wide // 8}Q", extra, 4))
                length = next(values) if length == 0xFFFFFFFF else length
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + wide :]
        if method == 0:
            members[name] = Member(name, header, length)
        at += 46 + name_size + extra_size + note_size
    return members


def data_start(file, member: Member) -> int:
    """Where a stored member's bytes begin."""
    file.seek(member.header)
    name_size, extra_size = struct.unpack_from("<HH", file.read(30), 26)
    return member.header + 30 + name_size + extra_size


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzipped WARC record of a page archived at ``date``; a revisit leaves its payload out.

    A page without a URL is archived under its own record id.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    record = f"{PAGE}{'' if page is None else page}"
    revisit = {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or record,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({} if refers_to is None else revisit),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_headers(head: bytes) -> dict[str, str]:
    """The named fields of a header block, names in lower case."""
    fields = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a gzipped record; a payload that misses its SHA-1 is an error."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    headers, http = parse_headers(head), {}
    payload = rest[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        sent, _, payload = payload.partition(b"\r\n\r\n")
        http = parse_headers(sent)
    digest = headers.get("warc-payload-digest", "")
    whole = headers["warc-type"] == "response" and "transfer-encoding" not in http
    if whole and digest.startswith("sha1:") and digest != f"sha1:{payload_digest(payload)}":
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return headers, http, payload


def index_key(url: str) -> str:
    """A URL as an index sorts it: host parts from the last to the first, then the path."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}" if host else url.lower()


def package(records: list[bytes], urls: list[str], date: str) -> bytes:
    """A ZIP package of gzipped records, with their index, the list of pages and a description of the files."""
    stamp, places, at = "".join(c for c in date if c.isdigit()), [], 0
    for record, url in zip(records, urls, strict=True):
        place = {"url": url, "mime": "text/html", "offset": str(at), "length": str(len(record)), "filename": ARCHIVE.rpartition("/")[2]}
        places.append(f"{index_key(url)} {stamp} {json.dumps(place)}\n")
        at += len(record)
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}, *({"url": url, "ts": date} for url in urls)]
    files = {
        ARCHIVE: b"".join(records),
        INDEX: "".join(sorted(places)).encode(),
        PAGES: "".join(f"{json.dumps(p)}\n" for p in pages).encode(),
    }
    listed = [{"name": n.rpartition("/")[2], "path": n, "hash": f"sha256:{hashlib.sha256(d).hexdigest()}", "bytes": len(d)} for n, d in files.items()]
    files["datapackage.json"] = json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "created": date, "resources": listed}).encode()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
        for name, data in files.items():
            packed.writestr(name, data)
    return out.getvalue()


def read_places(file, members: dict[str, Member]) -> dict[str, set[tuple[int, int]]]:
    """Offset and length of every indexed record, by the member that holds it."""
    found: dict[str, set[tuple[int, int]]] = defaultdict(set)
    for name, member in members.items():
        if name.startswith("indexes/") and name.endswith(INDEXES):
            file.seek(data_start(file, member))
            data = file.read(member.size)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
                _, brace, rest = line.partition(b"{")
                place = json.loads(brace + rest) if brace else {}
                if "filename" in place:
                    archive = place["filename"] if place["filename"] in members else f"archive/{place['filename']}"
                    found[archive].add((int(place["offset"]), int(place["length"])))
    return found


def _open(path: str):
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page, url, html, refers_to) as packages under ``folder``; returns their paths."""

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def put(records: list[bytes], urls: list[str]) -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        with store.open_output_stream(name) as out:
            out.write(package(records, urls, date))
        return pa.RecordBatch.from_pydict({"path": [path]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, urls, size = [], [], 0
        for batch in batches:
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append(warc_record(page, url, (html or "").encode(), refers_to, date))
                urls.append("".join((url or "").split()) or f"{PAGE}{page}")
                size += len(records[-1])
                if size >= PACKAGE:
                    yield put(records, urls)
                    records, urls, size = [], [], 0
        if records:
            yield put(records, urls)

    return saved(pages.select("page", "url", "html", "refers_to").mapInArrow(run, "path string"), f"{folder}/paths")


def record_ranges(paths: DataFrame) -> DataFrame:
    """Byte ranges of each package to read at once, with the place of every record in them."""
    place = pa.list_(pa.struct([("at", pa.int64()), ("size", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                ranges: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
                with _open(path) as file:
                    members = read_members(file, file.size())
                    for archive, places in read_places(file, members).items():
                        start = data_start(file, members[archive])
                        for at, size in sorted(places):
                            ranges[start, at // RANGE].append((start + at, size))
                made = [[{"at": at - r[0][0], "size": size} for at, size in r] for r in ranges.values()]
                columns = {"path": [path] * len(made), "start": [r[0][0] for r in ranges.values()], "places": pa.array(made, place)}
                yield pa.RecordBatch.from_pydict(columns)

    return paths.repartition("path").mapInArrow(run, "path string, start long, places array<struct<at:long,size:long>>")


def read_records(paths: DataFrame) -> DataFrame:
    """Every indexed record of the packages: page (or record id), url, type, digest, payload size, referred page and payload."""
    fields = "page string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"

    def named(record: str | None) -> str | None:
        return record.strip("<>").removeprefix(PAGE) or None if record else None

    def row(packed: bytes) -> dict:
        headers, http, payload = parse_record(packed)
        sent = http.get("content-length", "")
        return {
            "page": named(headers["warc-record-id"]),
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(sent) if headers["warc-type"] == "revisit" and sent.isdigit() else len(payload),
            "refers_to": named(headers.get("warc-refers-to")),
            "payload": payload,
        }

    text = {k: pa.string() for k in ("page", "url", "record_type", "payload_digest")}
    shape = pa.schema({**text, "payload_bytes": pa.int64(), "refers_to": pa.string(), "payload": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                places = part["places"]
                with _open(part["path"]) as file:
                    file.seek(part["start"])
                    data = file.read(places[-1]["at"] + places[-1]["size"])
                yield pa.RecordBatch.from_pylist([row(data[p["at"] : p["at"] + p["size"]]) for p in places], schema=shape)

    return record_ranges(paths).repartition("path", "start").mapInArrow(run, fields)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to packages, with copies as revisits; returns the packages' paths."""
    whole = pages.select(
        pages["page_id"].cast("string").alias("page"), pages["page_id"], pages["url"], pages["html"]
    ).withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    first = whole.groupBy("digest").agg(F.min("page_id").alias("first"))
    copies = whole.join(first, "digest").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    )
    return write_packages(copies, run_folder(pages.sparkSession, "packages"))
