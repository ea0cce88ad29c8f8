"""Web archives: convert legacy ARC files to WARC, and write and read both as files.

ARC files open with a version block whose last line names the header fields of
the records that follow; version 1 has five fields, version 2 has ten. Each
record is one header line, a body of the declared length and a line break. The
converter synthesises what WARC needs and ARC lacks: record identifiers, ISO
timestamps, record types and payload digests. Among records with equal payloads
one keeps it (a response) and the others become revisits that refer to it.

Archives are written and read through Spark's own file sources, so any file
system that Spark reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import in_chunks

ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_PRINTABLE = "".join(map(chr, range(33, 127)))
ARCHIVE_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20


# ---------------------------------------------------------------- files


def _write_files(contents: DataFrame, path: str) -> None:
    """Write each row's ``content`` as one gzip file below ``path``; a line break ends it."""
    text = contents.select(F.col("content").cast("string").alias("value"))
    text.write.option("compression", "gzip").option("maxRecordsPerFile", 1).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive file: ``path`` and ``content`` (compressed as stored)."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _batches(rows: Iterator[dict], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= _BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


# ---------------------------------------------------------------- ARC


def write_arc(records: DataFrame, path: str, version: int = 1) -> None:
    """Write ``url``, ``ip``, ``date`` (14 digits), ``content_type`` and ``body`` (binary) as ARC files.

    Null fields become ``-``, as in the format; a null body is an empty one.
    """
    fields = ARC_FIELDS[version]

    def line(url, ip, date, kind, length) -> bytes:
        first = [quote(v or "-", safe=_PRINTABLE) for v in (url, ip, date, kind)]
        rest = ["200", "-", "-", "0", "-"] if version == 2 else []
        return (" ".join([*first, *rest, str(length)]) + "\n").encode()

    def run(batches):
        for b in in_chunks(batches, "body", ARCHIVE_BYTES):
            about = f"{version} 0 epiframe\n{fields}\n".encode()
            out = [line("filedesc://archive.arc", "0.0.0.0", "19960101000000", "text/plain", len(about)), about, b"\n"]
            for r in b.to_pylist():
                body = r["body"] or b""
                out += [line(r["url"], r["ip"], r["date"], r["content_type"], len(body)), body, b"\n"]
            yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(out)], pa.binary())})

    chosen = records.select("url", "ip", "date", "content_type", F.col("body").cast("binary").alias("body"))
    _write_files(chosen.mapInArrow(run, "content binary"), path)


def _arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record after the version block."""
    stream, names, at = _open(content), ARC_FIELDS[1].split(" "), 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        text = line.rstrip(b"\r\n").decode("utf-8", "replace")
        block = text.startswith("filedesc://")
        count = len(text.split(" ")) if block else len(names)
        values = text.rsplit(" ", count - 1)
        body = stream.read(int(values[-1]))
        at += len(body)
        if block:
            lines = body.decode("utf-8", "replace").splitlines()
            names = lines[1].split(" ") if len(lines) > 1 else ARC_FIELDS[int(lines[0].split(" ")[0])].split(" ")
        else:
            yield start, dict(zip(names, values)), body


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, gap, payload = body.partition(b"\r\n\r\n")
    return head + gap, payload


_CONVERTED = pa.schema(
    [
        ("record_id", pa.string()), ("warc_type", pa.string()), ("warc_date", pa.string()), ("url", pa.string()),
        ("ip", pa.string()), ("http_head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("archive", pa.string()), ("offset", pa.int64()),
    ]
)
_CONVERTED_DDL = (
    "record_id string, warc_type string, warc_date string, url string, ip string, http_head binary, payload binary, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint"
)


def convert_arc(spark: SparkSession, path: str) -> DataFrame:
    """WARC fields of every record in the ARC files below ``path``.

    Identifiers are name-based UUIDs of the archive and offset, so a rerun makes the
    same ones. ``payload_digest`` is the lower-case hex SHA-1 of the payload, which is
    the body after any HTTP headers; a body without them is a ``resource``.
    """

    def rows(batches):
        for b in batches:
            for name, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                name = name.rsplit("/", 1)[-1]
                for offset, header, body in _arc_records(content):
                    head, payload = _split_http(body)
                    d = header["Archive-date"].ljust(14, "0")
                    yield {
                        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>",
                        "warc_type": "response" if head else "resource",
                        "warc_date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        "url": header["URL"], "ip": header["IP-address"], "http_head": head, "payload": payload,
                        "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                        "archive": name, "offset": offset,
                    }

    def run(batches):
        yield from _batches(rows(batches), _CONVERTED, lambda r: r["payload_bytes"] + 500)

    return _files(spark, path).mapInArrow(run, _CONVERTED_DDL)


def http_header(head, name: str):
    """Value of an HTTP header in the binary column ``head``; null where it is absent."""
    value = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def mark_revisits(records: DataFrame, rank, least_bytes: int = 1000) -> DataFrame:
    """Turn records that repeat a payload of at least ``least_bytes`` into revisits.

    Of equal payloads the one with the greatest ``rank`` stays as it is (on a tie the
    later archive position, so exactly one stays); the others refer to its
    ``record_id`` in ``refers_to``. Smaller payloads are never revisits.
    """
    ranked = records.withColumn("_rank", rank)
    first = (
        ranked.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("_rank", "archive", "offset", "record_id")).alias("_first"))
        .where("_n > 1")
        .select("payload_digest", "payload_bytes", F.col("_first.record_id").alias("_kept"))
    )
    again = F.col("_kept").isNotNull() & (F.col("_kept") != F.col("record_id"))
    return (
        ranked.join(first, ["payload_digest", "payload_bytes"], "left")
        .withColumn("warc_type", F.when(again, "revisit").otherwise(F.col("warc_type")))
        .withColumn("refers_to", F.when(again, F.col("_kept")))
        .withColumn("payload", F.when(~again, F.col("payload")))
        .drop("_rank", "_kept")
    )


# ---------------------------------------------------------------- WARC


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records (with ``refers_to``) as WARC 1.0 files; revisits hold only their HTTP headers."""

    def record(r: dict) -> bytes:
        block = (r["http_head"] or b"") + (r["payload"] or b"")
        digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
        lines = [
            "WARC/1.0", f"WARC-Type: {r['warc_type']}", f"WARC-Record-ID: {r['record_id']}",
            f"WARC-Date: {r['warc_date']}", f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}",
            f"WARC-Payload-Digest: sha1:{digest}",
        ]
        if r["refers_to"]:
            lines += [
                "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                f"WARC-Refers-To: {r['refers_to']}",
            ]
        kind = "application/http; msgtype=response" if r["http_head"] else "application/octet-stream"
        lines += [f"Content-Type: {kind}", f"Content-Length: {len(block)}", "", ""]
        return "\r\n".join(lines).encode() + block + b"\r\n\r\n"

    def run(batches):
        for b in in_chunks(batches, "payload", ARCHIVE_BYTES):
            yield pa.RecordBatch.from_pydict(
                {"content": pa.array([b"".join(record(r) for r in b.to_pylist())], pa.binary())}
            )

    _write_files(records.mapInArrow(run, "content binary"), path)


_READ = pa.schema(
    [
        ("record_id", pa.string()), ("warc_type", pa.string()), ("warc_date", pa.string()), ("url", pa.string()),
        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("http_head", pa.binary()), ("payload", pa.binary()),
    ]
)


def measure_payloads(records: DataFrame) -> DataFrame:
    """Set ``payload_bytes`` and ``payload_digest`` from the payloads that ``records`` hold.

    Revisits hold none, so theirs are what the headers say.
    """
    told = http_header(F.col("http_head"), "Content-Length").cast("bigint")
    return records.withColumns(
        {
            "payload_bytes": F.coalesce(F.length("payload").cast("bigint"), told),
            "payload_digest": F.coalesce(F.sha1("payload"), "payload_digest"),
        }
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below ``path``; ``payload_digest`` is lower-case hex, payloads of revisits are null."""

    def rows(batches):
        for b in batches:
            for content in b.column("content").to_pylist():
                stream = _open(content)
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    header = {}
                    while (line := stream.readline().rstrip(b"\r\n")):
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        header[name.lower()] = value.strip()
                    head, payload = _split_http(stream.read(int(header["content-length"])))
                    revisit = header["warc-type"] == "revisit"
                    digest = header.get("warc-payload-digest", "").removeprefix("sha1:")
                    yield {
                        "record_id": header["warc-record-id"], "warc_type": header["warc-type"],
                        "warc_date": header.get("warc-date"), "url": header.get("warc-target-uri"),
                        "refers_to": header.get("warc-refers-to"),
                        "payload_digest": base64.b32decode(digest).hex() if digest else None,
                        "http_head": head, "payload": None if revisit else payload,
                    }

    def run(batches):
        yield from _batches(rows(batches), _READ, lambda r: len(r["payload"] or b"") + 500)

    return _files(spark, path).mapInArrow(
        run,
        "record_id string, warc_type string, warc_date string, url string, refers_to string, payload_digest string, "
        "http_head binary, payload binary",
    )
