"""Conversion of legacy ARC archives to WARC, and reading of WARC archives.

An ARC file starts with a version block that fixes the fields of the header
line before each record; the last field is the record's length. The converter
writes an equivalent WARC record for each, with a new identifier, an ISO
timestamp, a type and digests. Of records with equal payloads one is stored in
full and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import cut_lineage, work_path

#: Fields of a record's header line by version of the ARC file.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
FILE_BYTES = 1 << 28  # a task starts a new archive beyond this size
BATCH_BYTES = 1 << 23


class ArcRecord(NamedTuple):
    """One record of an ARC file; ``whole`` is false if the file ends before its declared length."""

    fields: dict[str, str]
    block: bytes
    whole: bool


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file, which may be gzipped, without its version block.

    Lengths decide where records end, so payloads may hold anything. Blank
    lines between records are skipped. A header line that does not fit the
    version raises ``ValueError``; an empty file has no records.
    """
    file = io.BytesIO(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)
    names = ARC_FIELDS[1]
    first = True
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").strip().rsplit(" ", (len(ARC_FIELDS[1]) if first else len(names)) - 1)
        if len(values) < (len(ARC_FIELDS[1]) if first else len(names)) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        length = int(values[-1])
        block = file.read(length)
        if first:
            first = False
            if line.startswith(b"filedesc:"):
                version = int(block.split(b" ", 1)[0])
                names = ARC_FIELDS[version]
                continue
        yield ArcRecord(dict(zip(names, values)), block, len(block) == length)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the blank line that ends it, and payload; the head is empty if the block is no HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = min((i + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (i := block.find(mark)) >= 0), default=len(block))
    return block[:end], block[end:]


def iso_date(arc_date: str) -> str:
    """WARC timestamp of an ARC date of up to 14 digits; missing parts are the earliest possible."""
    d = (arc_date + "00000101000000"[len(arc_date) :])[:14] if arc_date.isdigit() and len(arc_date) >= 4 else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A gzipped WARC record."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _converted(record: ArcRecord) -> dict:
    """Header values of the WARC record for an ARC record."""
    head, payload = split_http(record.block)
    url, date = record.fields["url"], iso_date(record.fields["date"])
    digest = base32_sha1(payload)
    return {
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {digest} {url}").urn,
        "target_uri": url,
        "date": date,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "ip": record.fields["ip"],
        "head": head,
        "whole": record.whole,
    }


def _common_headers(r: dict, kind: str) -> list[tuple[str, str]]:
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<{r['record_id']}>"), ("WARC-Date", r["date"]), ("WARC-Target-URI", r["target_uri"])]
    headers += [("WARC-IP-Address", r["ip"])] * (r["ip"] not in ("", "-", "0.0.0.0"))
    headers += [("WARC-Payload-Digest", f"sha1:{r['payload_digest']}"), ("X-Payload-Length", str(r["payload_bytes"]))]
    return headers + [("WARC-Truncated", "disconnect")] * (not r["whole"])


_KEYS = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("date", pa.string()), ("payload_digest", pa.string())])
_FULL = pa.schema([*_KEYS, ("payload_bytes", pa.int64()), ("ip", pa.string()), ("head", pa.binary()), ("whole", pa.bool_()), ("record", pa.binary())])
_DDL = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary", pa.bool_(): "boolean"}


def _in_batches(rows: Iterator[dict], schema: pa.Schema, large: str | None) -> Iterator[pa.RecordBatch]:
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += 200 + len(row.get(large) or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(group, schema)
            group, size = [], 0
    if group:
        yield pa.RecordBatch.from_pylist(group, schema)


def _convert(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(0):
                for record in read_arc(content.as_py() or b""):
                    row = _converted(record)
                    if schema is _FULL:
                        kind = "response" if row["head"] else "resource"
                        content_type = "application/http;msgtype=response" if row["head"] else record.fields["content_type"]
                        block_digest = ("WARC-Block-Digest", f"sha1:{base32_sha1(record.block)}")
                        headers = [*_common_headers(row, kind), block_digest, ("Content-Type", content_type)]
                        row["record"] = warc_record(headers, record.block)
                    yield row

    return lambda batches: _in_batches(rows(batches), schema, "record")


def _write(folder: str):
    """Write the records of a task to archives of its own; returns the archives' places, which only finished tasks report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        file, written, place = None, 0, ""
        for batch in batches:
            for r in batch.to_pylist():
                record = r["record"]
                if r["first"]["record_id"] != r["record_id"]:
                    first = r["first"]
                    record = warc_record(
                        [
                            *_common_headers(r, "revisit"),
                            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                            ("WARC-Refers-To", f"<{first['record_id']}>"),
                            ("WARC-Refers-To-Target-URI", first["target_uri"]),
                            ("WARC-Refers-To-Date", first["date"]),
                            ("Content-Type", "application/http;msgtype=response"),
                        ],
                        r["head"],
                    )
                if file is None:
                    place = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(root, recursive=True)
                    file = store.open_output_stream(place, compression=None)
                file.write(record)
                written += len(record)
                if written >= FILE_BYTES:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"archive": [place.removeprefix(root + "/")]})
                    file, written = None, 0
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [place.removeprefix(root + "/")]})

    return run


def convert_archives(archives: DataFrame, folder: str | None = None, first_by: Column | None = None) -> tuple[str, DataFrame]:
    """Convert ARC archives to gzipped WARC archives in ``folder``.

    ``archives`` has a binary ``content`` for each ARC file, as Spark's
    ``binaryFile`` source gives. Of records with equal payloads the one first
    by ``first_by`` (a column over ``date`` and ``target_uri``; by default both)
    is a response and the others are revisits. Returns the folder (a new one
    under ``spark.checkpoint.dir`` if none is given, which every executor must
    reach) and a table with the names of the archives written.

    Payloads shared by very many records are compared by digest with partial
    sums, and such a digest's records are spread by adaptive skew joins. Only
    archives of finished tasks are listed, so a lost task leaves no part behind
    that is read.
    """
    folder = folder or work_path(archives.sparkSession, "warc")
    contents = archives.select("content")
    ddl = {s: ", ".join(f"{f.name} {_DDL[f.type]}" for f in s) for s in (_KEYS, _FULL)}
    order = first_by if first_by is not None else F.struct("date", "target_uri")
    first = F.min(F.struct(order.alias("order"), "record_id", "target_uri", "date")).alias("first")
    firsts = contents.mapInArrow(_convert(_KEYS), ddl[_KEYS]).groupBy("payload_digest").agg(first)
    records = contents.mapInArrow(_convert(_FULL), ddl[_FULL]).join(firsts, "payload_digest")
    return folder, cut_lineage(records.mapInArrow(_write(folder), "archive string"))


def read_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an unpacked WARC stream."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


_READ = pa.schema(
    [*((n, pa.string()) for n in ("record_type", "record_id", "target_uri", "date", "payload_digest", "refers_to_uri"))]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """Records of the named WARC archives in ``folder``: type, identifiers, digest and payload.

    ``payload_digest`` and ``payload_bytes`` of a response are taken from the
    payload read; a revisit, whose ``payload`` is NULL, states those of the
    record it refers to. Archives are streamed, one record at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with gzip.open(store.open_input_stream(f"{root}/{name}", compression=None)) as file:
                    for h, block in read_warc(file):
                        own = h["warc-type"] != "revisit"
                        payload = split_http(block)[1] if own else None
                        yield {
                            "record_type": h["warc-type"],
                            "record_id": h["warc-record-id"].strip("<>"),
                            "target_uri": h.get("warc-target-uri"),
                            "date": h["warc-date"],
                            "payload_digest": base32_sha1(payload) if own else h["warc-payload-digest"].removeprefix("sha1:"),
                            "refers_to_uri": h.get("warc-refers-to-target-uri"),
                            "payload_bytes": len(payload) if own else int(h["x-payload-length"]),
                            "payload": payload,
                        }

    ddl = ", ".join(f"{f.name} {_DDL[f.type]}" for f in _READ)
    return archives.select("archive").mapInArrow(lambda batches: _in_batches(rows(batches), _READ, "payload"), ddl)
