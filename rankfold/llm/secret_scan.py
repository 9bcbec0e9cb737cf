"""Finds secrets in texts: known key formats, and strings that nothing around them explains.

Three patterns catch assignments to password-like names, access key ids and long
hexadecimal strings. Beyond them, every long string close behind a sensitive word is
measured by compression: zstandard is primed with common identifiers and the
text around the string, and the string is reported when it still costs nearly as
many bytes as random characters would. Identifiers, paths and repeated words
compress well and stay.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import map_batches, read_corpus, with_text

#: An assignment to a password-like name; group 2 is the value.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_VALUE = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words that make a following string suspect; the names of ``ASSIGN`` are among them.
SENSITIVE_WORDS = (
    b"password", b"passwd", b"passphrase", b"secret", b"token", b"apikey", b"api_key", b"api key", b"private_key",
    b"private key", b"access_key", b"access key", b"credential", b"bearer", b"authorization",
)
SENSITIVE = re.compile(b"|".join(SENSITIVE_WORDS))
#: How far behind a sensitive word a suspect string may begin, in bytes.
REACH = 64
MIN_SUSPECT = 20
SUSPECT = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % MIN_SUSPECT)
#: Bytes of text on each side of a suspect string that prime the compressor.
AROUND = 2048
#: Marginal compressed bytes per byte of the string from which it is reported. Random base-64 text costs
#: 0.75, random hexadecimal digits 0.5, words and identifiers well under 0.5.
MIN_NOVELTY = 0.6
#: Identifiers that code and settings often hold.
IDENTIFIERS = """
authorization authentication credentials access_token refresh_token client_secret client_id private_key public_key
api_key secret_key password username configuration environment application development production container
certificate connection database parameter attribute document response request exception implementation interface
abstract factory controller repository transaction timestamp description identifier abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 http://www. https://api. .com/ .org/ .html .json -----BEGIN -----END
Bearer Basic Content-Type application/json text/html charset=utf-8 function return import from class public static
"""

def novelty(value: bytes, around: bytes) -> float:
    """Bytes that ``value`` adds to the compressed text around it, per byte of its own."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode() + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
    tail = around[-32:]
    return (len(compressor.compress(tail + value)) - len(compressor.compress(tail))) / len(value)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of ``text`` that look secret: ``(kind, start, end)`` in code points, by start, then by kind."""
    raw = text.encode()
    lower = raw.lower()
    sensitive = any(word in lower for word in SENSITIVE_WORDS)
    ascii_only = len(raw) == len(text)

    def position(at: int) -> int:
        return at if ascii_only else len(raw[:at].decode())

    spans = [("hex", position(m.start()), position(m.end())) for m in HEX.finditer(raw)]
    if b"AKIA" in raw:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if not sensitive:
        return _ordered(spans)
    spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    known = [(start, end) for _, start, end in spans]
    done = 0
    for word in SENSITIVE.finditer(lower):
        while near := SUSPECT.search(raw, max(word.end(), done), word.end() + REACH + MIN_SUSPECT):
            whole = SUSPECT.match(raw, near.start())
            done = whole.end()
            start, end = position(whole.start()), position(done)
            around = raw[done : done + AROUND] + raw[max(0, whole.start() - AROUND) : whole.start()]
            if not any(a < end and start < b for a, b in known) and novelty(whole[0], around) >= MIN_NOVELTY:
                spans.append(("novel", start, end))
    return _ordered(spans)


def _ordered(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with ``mark`` in place of each span; overlapping spans get one mark."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


def scan_texts(docs: DataFrame) -> DataFrame:
    """Secrets of each text: ``doc_id, spans``, an array of ``kind, start, stop`` in code points, stop exclusive.

    Kinds are ``assign``, ``access``, ``hex`` and ``novel``. Null and empty
    texts have no spans; repeated rows give repeated results.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def convert(batch: pa.RecordBatch):
        found = [
            [{"kind": k, "start": a, "stop": b} for k, a, b in find_secrets(text or "")] for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], names=["doc_id", "spans"])

    return map_batches(with_text(docs), convert, "doc_id long, spans array<struct<kind: string, start: int, stop: int>>")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay."""

    def convert(batch: pa.RecordBatch):
        clean = [text and redact(text, find_secrets(text)) for text in batch.column("text").to_pylist()]
        column = batch.schema.get_field_index("text")
        yield batch.set_column(column, batch.schema.field(column), pa.array(clean, batch.schema.field(column).type))

    return map_batches(docs, convert, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three formats, a digest of their places, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formats = F.filter("spans", lambda s: s["kind"] != "novel")
    return scan_texts(read_corpus(spark, data_dir)).select(
        "doc_id", *[count(kind) for kind in KINDS if kind != "novel"], F.sha2(listed(formats), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("novel"),
    )
