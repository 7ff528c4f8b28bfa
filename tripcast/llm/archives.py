"""Web archives packaged in ZIP files, read by byte range.

A package holds stored members: WARC files in ``archive/`` with one gzip member
per record, and indexes in ``indexes/`` with a line per record that names its
file, offset and length.  Because the members are stored uncompressed, a
record is a byte range of the package: the reader parses the ZIP directory,
adds the member's position and reads the range, without extracting anything.

The writer makes one WARC file and one index per package.  The readers also
take packages of other writers, with several of either.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import one_task_each, open_file, published, saved

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

_END = struct.Struct("<4s4H2LH")  # end of central directory
_END64_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")  # central directory entry
_LOCAL = struct.Struct("<4s5H3L2H")  # header before a member's data

RECORDS = ("page_id string, url string, record_type string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, page: str, url: str | None, date: str, payload: bytes,
            refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    body = http + payload if kind == "response" else http
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(body)))]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))).replace("%", ""))))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record per row into ZIP packages; returns their paths.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a response and the others revisit it; smaller
    payloads are always responses.  A null payload counts as empty, a null url
    leaves its header out, and rows that repeat the largest id, or that have
    no id in their group, are responses too.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # One row per payload; a payload that many pages share is folded before the shuffle.
    latest = rows.groupBy("digest").agg(F.max("page").alias("latest"))
    repeated = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page").eqNullSafe(
        F.col("latest"))
    records = rows.join(latest, "digest").select(
        F.col("page").cast("string").alias("page"), "url", "payload",
        F.when(repeated, F.col("latest").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        while batch is not None and batch.empty:
            batch = next(batches, None)
        if batch is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
        index, at = [], 0
        with published(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                while batch is not None:
                    for r in batch.itertuples(index=False):
                        refers = None if pd.isna(r.refers_to) else r.refers_to
                        page = "" if pd.isna(r.page) else r.page
                        uri = None if pd.isna(r.url) else r.url
                        data = gzip.compress(_record("response" if refers is None else "revisit",
                                                     page, uri, date, r.payload, refers), 6)
                        member.write(data)
                        index.append(json.dumps({"id": page, "offset": at, "length": len(data)}))
                        at += len(data)
                    batch = next(batches, None)
            with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
                member.write("\n".join(index).encode())
        yield pd.DataFrame({"path": [path], "records": [len(index)]})

    return saved(records.mapInPandas(write, "path string, records bigint"), "archives")


def zip_members(f) -> dict[str, tuple[int, int]]:
    """(offset, bytes) of the data of each stored member of a ZIP file.

    Reads the end record, the ZIP64 end record if sizes or counts need it, the
    central directory and each member's local header.  Compressed and
    encrypted members have no readable ranges and are left out.
    """
    size = f.size()
    tail_at = max(0, size - _END.size - 0xFFFF)
    f.seek(tail_at)
    tail = f.read(size - tail_at)
    at = tail.rfind(b"PK\5\6")
    while at >= 0:
        if len(tail) - at >= _END.size:
            end = _END.unpack_from(tail, at)
            if at + _END.size + end[7] == len(tail):
                break
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("no ZIP directory")
    entries, length, start = end[4:7]
    if 0xFFFF in end[1:5] or 0xFFFFFFFF in (length, start):
        f.seek(tail_at + at - _END64_LOCATOR.size)
        sign, _, end64_at, _ = _END64_LOCATOR.unpack(f.read(_END64_LOCATOR.size))
        if sign == b"PK\6\7":
            f.seek(end64_at)
            end64 = _END64.unpack(f.read(_END64.size))
            if end64[0] != b"PK\6\6":
                raise ValueError("broken ZIP64 directory")
            entries, length, start = end64[7:10]
    f.seek(start)
    directory = f.read(length)
    members, at = {}, 0
    for _ in range(entries):
        e = _ENTRY.unpack_from(directory, at)
        if e[0] != b"PK\1\2":
            raise ValueError("broken ZIP directory")
        flags, method, packed, full, header = e[3], e[4], e[8], e[9], e[16]
        name_end = at + _ENTRY.size + e[10]
        name = directory[at + _ENTRY.size:name_end].decode("utf-8", "replace")
        extra = directory[name_end:name_end + e[11]]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, only for the fields that overflow
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        at = name_end + e[11] + e[12]
        if method == 0 and not flags & 1:
            f.seek(header)
            local = _LOCAL.unpack(f.read(_LOCAL.size))
            members[name] = (header + _LOCAL.size + local[9] + local[10], packed)
    return members


def _fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record_name(value: str | None) -> str | None:
    """A record id without its brackets, and without the prefix of this module's page ids."""
    return None if value is None else value.strip("<>").removeprefix("urn:page:") or None


def parse_record(record: bytes) -> dict | None:
    """Fields of one WARC record; null if it is neither a response nor a revisit.

    A response's SHA-1 is compared with the one it names, unless the record
    says that it was truncated.  A revisit without the length or digest of its
    payload has null there.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    payload, headers = rest[:int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        headers = _fields(http)
    method, _, named = fields.get("warc-payload-digest", "").rpartition(":")
    digest, length = named or None, headers.get("content-length")
    if kind == "response":
        digest, length = payload_digest(payload), len(payload)
        if method == "sha1" and named.upper() != digest and "warc-truncated" not in fields:
            raise ValueError(f"payload of {fields.get('warc-record-id')} does not have its digest")
    uri = fields.get("warc-target-uri")
    return {"page_id": _record_name(fields.get("warc-record-id")),
            "url": None if uri is None else unquote(uri.strip("<>")),
            "record_type": kind, "refers_to": _record_name(fields.get("warc-refers-to")),
            "payload_digest": digest, "payload_bytes": None if length is None else int(length),
            "payload": payload if kind == "response" else None}


def _index_entries(f, members: dict[str, tuple[int, int]]) -> Iterator[dict]:
    """Entries of all indexes: the JSON object of each line, whatever key and time come before it."""
    for name, (at, length) in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx", ".cdx.gz")):
            f.seek(at)
            data = f.read(length)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
                if b"{" in line and not line.startswith(b"!"):  # such lines describe the index
                    yield json.loads(line[line.index(b"{"):])


def read_record(path: str, page: str | None = None, url: str | None = None) -> dict | None:
    """The first record of a page id or of a url, with range reads of the directory, indexes and record.

    Page ids stand only in the indexes of this module's packages.
    """
    with open_file(path) as f:
        members = zip_members(f)
        for entry in _index_entries(f, members):
            if entry.get("id") == page if page is not None else entry.get("url") == url:
                name = entry.get("filename", WARC_MEMBER)
                f.seek(members[name if name in members else f"archive/{name}"][0] + int(entry["offset"]))
                return parse_record(gzip.decompress(f.read(int(entry["length"]))))
    return None


def _gzip_members(f, at: int, length: int, block_bytes: int) -> Iterator[bytes]:
    """Each gzip member of a byte range, one at a time."""
    f.seek(at)
    end, data, parts, member = at + length, b"", [], zlib.decompressobj(31)
    while True:
        if not data:
            data = f.read(min(block_bytes, end - f.tell()))
            if not data:
                break
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            yield b"".join(parts)
            parts, member = [], zlib.decompressobj(31)
    if any(parts):
        raise ValueError("the last record is cut off")


def read_archives(packages: DataFrame, block_bytes: int = 64 << 10) -> DataFrame:
    """Every response and revisit in the packages named in ``path``.

    Each package is read by one task, in ranges of ``block_bytes``, through all
    of its stored WARC files; records of other types are passed over.  Ids are
    text; a revisit has its payload's digest and size but no payload.  A task
    holds one batch of records, of 8 MiB or one longer record.  No packages
    give no rows, and a package named twice is read twice.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
        for path in (p for batch in batches for p in batch["path"]):
            with open_file(path) as f:
                rows, held = [], 0
                for name, (at, length) in zip_members(f).items():
                    if not name.endswith(".warc.gz"):
                        continue
                    for data in _gzip_members(f, at, length, block_bytes):
                        record = parse_record(data)
                        if record is not None:
                            rows.append(record)
                            held += len(data)
                        if held >= 8 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                if rows:
                    yield frame(rows)

    return one_task_each(packages.select("path")).mapInPandas(read, RECORDS)
