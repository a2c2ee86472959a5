"""WARC archives on shared storage: an index of every record first, then merged byte-range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.runtime import job_output_root, ship_package, stored

WARC_DATE = "2026-01-01T00:00:00Z"
# A task starts a new archive file once the current one has this many bytes.
MAX_FILE_BYTES = 1 << 30
# Selected records closer than this are fetched by one read, up to the largest read.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

INDEX_SCHEMA = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1))


def _text(value) -> str:
    """A header value on one line."""
    return "" if value is None else " ".join(str(value).split())


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{_text(page_id)}>",
        f"WARC-Date: {WARC_DATE}",
        f"WARC-Target-URI: {_text(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> dict:
    """The fields of one record; checks the payload of a response against its digest."""
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(v) if (v := warc.get(name, "<urn:page:>")[10:-1]) else None
    digest, revisit = warc["WARC-Payload-Digest"][5:], warc["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": warc.get("WARC-Target-URI") or None,
        "payload": None if revisit else payload, "payload_bytes": int(_headers(http)["Content-Length"]),
        "payload_digest": digest, "record_type": warc["WARC-Type"], "refers_to": number("WARC-Refers-To"),
    }


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        fs.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, representative in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= MAX_FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                revisit = page_id != representative
                data = gzip.compress(record_bytes(page_id, url, payload, digest, representative, revisit), 3, mtime=0)
                out.write(data)
                index.append((name, offset, len(data), page_id, url, digest, "revisit" if revisit else "response"))
                offset += len(data)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), [pa.string(), pa.int64(), pa.int64(), pa.int64(),
                                                                  pa.string(), pa.string(), pa.string()])],
                    names=["file", "offset", "length", "page_id", "url", "digest", "record_type"])
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str | None = None) -> tuple[DataFrame, str]:
    """Write one record, compressed by itself, per row of ``pages`` (page_id, url, html); returns the index and the archives' folder.

    Among equal payloads the page with the largest id is the response and the
    others are revisits that refer to it; rows repeating that id with the same
    payload are responses too. A null text has an empty payload; a null page id
    refers to the largest id like any other, and is a response if all ids of
    its payload are null. Other columns are ignored. An empty table gives an
    empty index.

    The index (file, offset, length, page id, URL, digest, type) is committed
    as a table. A task that is run again writes new files, and the index names
    only those of the attempt that counted. ``folder`` is a URI that all
    executors can write to, by default one beside the checkpoints.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or job_output_root(spark, "warc")
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.select("page_id", "url", "html", payload.alias("_digest"))
    # One row per payload, combined before the shuffle, so many copies cost little.
    largest = keyed.groupBy("_digest").agg(F.max("page_id").alias("_largest"))
    typed = keyed.join(largest, "_digest").select("page_id", "url", "html", "_largest")
    return stored(typed.mapInArrow(_writer(folder), INDEX_SCHEMA), "warc-index"), folder


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        source, opened = None, None
        for batch in batches:
            wanted = list(zip(*(batch.column(n).to_pylist() for n in ("file", "offset", "length"))))
            at = 0
            while at < len(wanted):
                name, start, length = wanted[at]
                end, upto = start + length, at + 1
                while (upto < len(wanted) and wanted[upto][0] == name and wanted[upto][1] - end <= MAX_GAP_BYTES
                       and wanted[upto][1] + wanted[upto][2] - start <= MAX_READ_BYTES):
                    end, upto = max(end, wanted[upto][1] + wanted[upto][2]), upto + 1
                if opened != name:
                    source, opened = fs.open_input_file(f"{root}/{name}"), name
                data = source.read_at(end - start, start)
                rows = [parse_record(gzip.decompress(data[o - start: o - start + n])) for _, o, n in wanted[at:upto]]
                yield pa.RecordBatch.from_pylist(rows, schema)
                at = upto

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects (any subset of its rows), read by merged byte ranges.

    Rows are range-partitioned and sorted by file and offset, so neighbouring
    records come with one read. Revisits have a null payload but the length and
    digest of the full one.
    """
    ship_package(index.sparkSession)
    where = index.select("file", "offset", "length")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = where.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_reader(folder), RECORD_SCHEMA)
