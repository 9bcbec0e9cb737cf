"""Archives and token files: exact round trips, and agreement with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import io
import os
import zlib
from base64 import b32encode

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from rankfold.llm import byte_bpe, token_archive, warc

ODD_TEXTS = [None, "", " \t\n", "It's  we'll 's ''s\n\n x's y", "É́ 中文 1234 …. x.y A,.b!? -.,  <|endoftext|> a\x1cb", "ab!" * 4000, "z" * 30000, "the"]


def test_pages_come_back_with_equal_payloads_stored_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)
    rng = np.random.default_rng(6)
    texts = [None, "", "<p>é</p>", "<p>é</p>", "\r\n\r\nWARC/1.1", "x" * 70000] + ["".join(map(chr, rng.integers(32, 900, 400))) for _ in range(40)]
    rows = [(i * 7 % 60, f"http://a b/{i}\r\n%41" if i % 5 else None, t, "x") for i, t in enumerate(texts + texts[:9])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    files = warc.write_archives(pages, scratch_dir)
    got = warc.read_archives(files, range_bytes=777).collect()
    bodies = {i: (t or "").encode() for i, _, t, _ in rows}
    first = {}
    for i in sorted(bodies):
        first.setdefault(bodies[i], i)
    assert len(got) == len(rows) and files.count() > 1
    for r in got:
        body, stored = bodies[r["page_id"]], first[bodies[r["page_id"]]]
        revisit = stored != r["page_id"]
        assert (r["record_type"], r["refers_to"]) == (("revisit", stored) if revisit else ("response", None))
        assert r["payload_bytes"] == len(body) and r["payload_digest"] == b32encode(hashlib.sha1(body).digest()).decode()
        assert r["payload"] == (None if revisit else body)
    assert sorted((r["page_id"], r["url"] or "") for r in got) == sorted((i, u or "") for i, u, _, _ in rows)
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch_dir}/none")).count() == 0


def test_false_gzip_headers_are_passed_over():
    record = warc.make_record(1, None, b"body", None, "2020-01-01T00:00:00Z")
    file = pa.PythonFile(io.BytesIO(warc.MAGIC * 3 + b"noise" + record), mode="r")
    assert [warc.parse_record(r)["payload"] for r in warc.read_range(file, 0, 14 + 1)] == [b"body"]
    assert list(warc.read_range(file, 15, 15 + len(record))) == []


@pytest.mark.parametrize("n", [1, 15, 17, 3000, 50001])
def test_token_blocks_come_back(n):
    ids = np.random.default_rng(n).zipf(1.4, n) % 5000
    data = token_archive.pack_block(np.array([5, 9]), np.array([n - 1, 1]), ids, 5000)
    doc_ids, lengths, back = token_archive.unpack_block(data)
    assert doc_ids.tolist() == [5, 9] and lengths.tolist() == [n - 1, 1] and np.array_equal(back, ids)
    with pytest.raises(ValueError):
        token_archive.unpack_block(data[:-1] + bytes([data[-1] ^ 1]))


def test_contexts_make_repeated_text_small():
    text = np.tile(np.random.default_rng(0).integers(0, 5000, 200), 2500)
    assert len(token_archive.pack_block(np.array([1]), np.array([len(text)]), text, 5000)) * 8 < 2 * len(text)


def test_tables_of_the_token_model_fit_the_processors_cache():
    """Every token reads them at random places, so coding slows down where they are larger."""
    model = token_archive.Model(50_000)
    assert sum(t.nbytes for t in (model.after_one, model.after_two, model.symbols)) < 2.5e6


def test_token_files_hold_what_the_library_encodes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK", 5000)
    rows = [(i * 37 % 101, ODD_TEXTS[i % len(ODD_TEXTS)], i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    blocks = token_archive.write_tokens(docs, token_archive.share_tokenizer(spark), 2, scratch_dir)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert sorted((r["doc_id"], r["start"], bytes(r["ids"])) for r in token_archive.read_tokens(blocks).collect()) == want
    none = token_archive.write_tokens(docs.limit(0), token_archive.share_tokenizer(spark), 2, f"{scratch_dir}/none")
    assert token_archive.read_tokens(none).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(spark):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    vocabulary = byte_bpe.share_vocabulary(spark)
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.parse_ranks(vocabulary.value), special_tokens={})
    rng = np.random.default_rng(7)
    texts = ODD_TEXTS + ["".join(rng.choice(list("  \n\t''stmdrevl1aé　\x1c中"), rng.integers(0, 40))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert len(got) == len(texts) and byte_bpe.token_digests(docs.limit(0), vocabulary).count() == 0


def test_a_slice_of_tokens_decodes_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        codec = byte_bpe.codec(file.read())
    text = "Some words, and 中文 too."
    ids = np.frombuffer(codec.encode([text])[0], "<u4")
    offsets = codec.offsets(ids)
    assert codec.decode(ids[2:5], offsets[2:5]) == text.encode()[offsets[2] : offsets[5]]
    assert zlib.crc32(codec.decode(ids, offsets)) == zlib.crc32(text.encode())


def test_pages_with_one_id_or_none_keep_their_payloads(spark, scratch_dir):
    """Made-up pages: page 5 was fetched twice with different content, and two rows have no id."""
    rows = [(3, "u", "A"), (5, "u", "A"), (5, "u", "B"), (None, "u", "A"), (None, None, None)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir)
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in warc.read_archives(files).collect()]
    wanted = [(3, "response", None, b"A"), (5, "revisit", 3, None), (5, "response", None, b"B"), (None, "response", None, b"A"), (None, "response", None, b"")]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_letters_and_digits_are_those_of_the_library():
    """With every pair of a letter or digit and another character as one token, the library shows which stay together."""
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    kinds = byte_bpe._classes()
    pattern = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+"
    for first, kind in (("a", byte_bpe.LETTER), ("0", byte_bpe.DIGIT)):
        ranks = {bytes([b]): b for b in range(256)}
        for i, c in enumerate(chars):
            ranks.setdefault((first + c).encode(), 256 + i)
        library = tiktoken.Encoding("pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        assert [c for c in chars if (len(library.encode_ordinary(first + c)) == 1) != (kinds[ord(c)] == kind)] == []
