"""Web archives (WARC 1.1): writing pages with payloads stored once, and reading files in parallel ranges.

Each record is a gzip member of its own. A reading task gets a range of bytes,
looks for the first gzip header in it that opens a WARC record, and owns all
records that start inside its range, the last of which may end beyond it.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.files import create, deal_out, open_input, qualified
from rankfold.llm.texts import map_batches, read_corpus
from rankfold.session import new_work_dir, write_table

#: An archive file is closed once it is larger than this.
FILE_BYTES = 1 << 30
#: Bytes of one reading range.
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 18
MAGIC = b"\x1f\x8b\x08"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with the payload, or a revisit that names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields of a record as in ``RECORDS``; a revisit has no payload, but its size and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = re.compile(r"<urn:page:(-?\d*)>")
    refers = fields.get("WARC-Refers-To")
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(own) if (own := number.match(fields["WARC-Record-ID"])[1]) else None,
        "url": url and re.sub("%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), url),
        "record_type": fields["WARC-Type"],
        "refers_to": int(number.match(refers)[1]) if refers else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return the files: ``name, size``.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` is stored and the others refer to it. Null html is an
    empty payload. Repeated rows of the page that is stored are stored again, and so
    is every payload without a ``page_id``. Rows that share a ``page_id`` but not the
    payload are judged apart.
    """
    spark = pages.sparkSession
    target = qualified(spark, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    content = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha1("payload"))
    digests = content.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                if file is None:
                    (name, file), size = create(target, ".warc.gz"), 0
                record = make_record(*row, date)
                file.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})
                    file = None
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})

    joined = content.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return write_table(joined.mapInArrow(run, "name string, size long"), f"{folder}/files")


def _unpack(file: NativeFile, start: int, limit: int | None = None) -> tuple[bytes, int]:
    """Content of the gzip member at ``start``, or its first ``limit`` bytes, and the position after what was read."""
    unpacker, found, at = zlib.decompressobj(31), [], start
    file.seek(start)
    while not unpacker.eof:
        chunk = file.read(512 if limit else READ_BYTES)
        if not chunk:
            raise zlib.error("the member is cut off")
        at += len(chunk)
        found.append(unpacker.decompress(chunk, limit or 0))
        if limit and found[-1]:
            break
    return b"".join(found), at - len(unpacker.unused_data)


def next_record(file: NativeFile, start: int, stop: int) -> int | None:
    """Position of the first record that starts at ``start`` or later, but before ``stop``."""
    while start < stop:
        file.seek(start)
        chunk = file.read(min(READ_BYTES, stop - start) + len(MAGIC) - 1)
        at = chunk.find(MAGIC)
        while at >= 0:
            try:
                if _unpack(file, start + at, 5)[0] == b"WARC/":
                    return start + at
            except zlib.error:
                pass
            at = chunk.find(MAGIC, at + 1)
        start += READ_BYTES
    return None


def read_range(file: NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Records that start in a range of bytes."""
    while (at := next_record(file, start, stop)) is not None:
        record, start = _unpack(file, at)
        yield record


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of archive ``files`` (``name, size``), with the columns of ``RECORDS``. A damaged record is an error."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = deal_out(files.where("size > 0").select("name", starts), "name", "start")
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def convert(batch: pa.RecordBatch):
        for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
            with open_input(name) as file:
                rows, size = [], 0
                for record in read_range(file, start, start + range_bytes):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > READ_BYTES * 16:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(ranges, convert, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and return what each page's record says."""
    files = write_archives(read_corpus(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
