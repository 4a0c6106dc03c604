"""Write web pages to WARC archives and read such archives in parallel.

Archives are sequences of gzip members, one for each record. They have no index, so a reader
that starts in the middle must find a record by itself. Each task takes a byte range of a file, looks
for the first bytes of a gzip member, and accepts it if it decodes to a WARC header. From there on,
each member's end gives the next one's start. A task owns the records that start in its range,
and reads past the end of it to finish the last one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_work_dir
from strata.sources.landing import table_path

MAGIC = b"\x1f\x8b\x08"
_HEAD = b"WARC/"
_CHUNK, _SLICE = 1 << 20, 1 << 15  # bytes read, and decompressed, at a time
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def _line(value: str) -> str:
    """A header value without characters that would end its line."""
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in value)


def encode_record(record: dict, date: str) -> bytes:
    """One record as a gzip member. A record that refers to another keeps only the HTTP header."""
    payload = record["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    refers_to = record["refers_to"]
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"),
              ("WARC-Record-ID", f"<{_line(record['record_id'])}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{record['payload_digest']}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if record["uri"]:
        fields.append(("WARC-Target-URI", _line(record["uri"])))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{_line(refers_to)}>"), ("WARC-Profile", _REVISIT)]
    header = "".join(f"{name}: {value}\r\n" for name, value in fields)
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict:
    """The columns of ``RECORD`` from a decompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:]
                  if ": " in line)
    fields = {name.lower(): value.strip() for name, value in fields.items()}
    block = rest[:int(fields.get("content-length", len(rest)))]
    size = payload = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, body = block.partition(b"\r\n\r\n")
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        payload = None if fields.get("warc-type") == "revisit" else body
        size = int(sizes[0]) if payload is None and sizes else len(body)
    else:
        payload, size = block, len(block)
    digest = fields.get("warc-payload-digest", "")
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest.partition(":")[2] or None, "payload_bytes": size, "payload": payload}


def write_archives(records: DataFrame, folder: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write records to archives in ``folder`` and return the files as (path, length).

    ``records`` has ``record_id`` (a URI), ``uri``, ``payload``, ``payload_digest`` (SHA-256 in hex) and
    ``refers_to``: the id of a record with the same payload, or null. Every task writes files of about
    ``file_bytes`` under names of its own. The list of files is stored with the data, and names only
    those of tasks that ended well, so a repeated task leaves nothing twice. ``folder`` must
    be in storage that all executors share.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, size = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "length": size}])

        for batch in batches:
            for row in range(len(batch)):
                record = encode_record(batch.slice(row, 1).to_pylist()[0], date)
                if out is not None and size + len(record) > file_bytes:
                    yield closed()
                    out = None
                if out is None:
                    path, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                out.write(record)
                size += len(record)
        if out is not None:
            yield closed()

    records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "payload_digest",
                   "refers_to").mapInArrow(run, "path string, length long") \
        .write.parquet(f"{folder}/files")
    return records.sparkSession.read.parquet(f"{folder}/files")


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Existing archives as (path, length)."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


class _Bytes:
    """A file's bytes from any place on, read in large pieces."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.data = file, 0, b""

    def at(self, place: int, size: int = _SLICE) -> bytes:
        """Up to ``size`` bytes from ``place`` on; none at the end of the file."""
        if not self.start <= place < self.start + len(self.data):
            self.file.seek(place)
            self.start, self.data = place, self.file.read(_CHUNK)
        return self.data[place - self.start:place - self.start + size]


def _member(file: _Bytes, place: int) -> tuple[bytes, int] | None:
    """(content, end) of the gzip member at ``place``, if there is one that holds a record."""
    unpack, parts, size = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        data = file.at(place)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        if not data or size < len(_HEAD) <= size + len(parts[-1]) and not b"".join(parts).startswith(_HEAD):
            return None
        size += len(parts[-1])
        place += len(data)
    return b"".join(parts), place - len(unpack.unused_data)


def _records(file: _Bytes, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that start in a byte range."""
    at = start
    while at < end:
        found = _member(file, at)
        if found:
            yield found[0]
            at = found[1]
            continue
        at += 1  # no record starts here: look for the next candidate
        while at < end:
            data = file.at(at, _CHUNK)
            if len(data) < len(MAGIC):
                data = file.file.read_at(len(MAGIC), at)
            place = data.find(MAGIC)
            if place >= 0:
                at += place
                break
            at += max(len(data) - len(MAGIC) + 1, 1)


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the records of archives given as (path, length), in ranges of ``split_bytes``.

    Returns the columns of ``RECORD``. Revisits have no payload; their size and digest are
    those of the payload they refer to. Damaged records are skipped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (column.split() for column in RECORD.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for data in _records(_Bytes(file), split["start"], split["end"]):
                        rows.append(decode_record(data))
                        size += len(data)
                        if size >= _CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = (files.filter("length > 0").select("path", "length", start.alias("start"))
              .withColumn("end", F.least("length", F.col("start") + split_bytes)))
    # A stated number keeps these tiny rows from being merged into one task.
    count = files.agg(F.sum(F.ceil(F.col("length") / split_bytes))).first()[0] or 1
    return splits.repartition(int(count), "path", "start").mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, shared_bytes: int = 100) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as records to archive, each payload stored once.

    Of pages with equal payloads of ``shared_bytes`` or more, those with the smallest ``page_id`` keep it and
    the others refer to it. A null payload is an empty one. Pages without an id can't be found again and are left out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.filter("page_id is not null").select("page_id", F.col("url").alias("uri"), payload.alias("payload"),
                          F.sha2(payload, 256).alias("payload_digest"))
    first = (hashed.filter(F.octet_length("payload") >= shared_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
             .filter("first < last").select("payload_digest", "first").checkpoint())
    name = F.lit("urn:page:")
    return hashed.join(first, "payload_digest", "left").select(
        F.concat(name, F.col("page_id").cast("string")).alias("record_id"), "uri", "payload", "payload_digest",
        F.when(F.col("page_id") > F.col("first"), F.concat(name, F.col("first").cast("string"))).alias("refers_to"))


def archive_and_read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each record's payload."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    files = write_archives(archive_pages(pages), fresh_work_dir(spark, "archives"))
    page = [F.substring_index(column, ":", -1).cast("long") for column in ("record_id", "refers_to")]
    return read_archives(files).select(
        page[0].alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        page[1].alias("refers_to"))
