"""The raw-line parser: validity rules, reasons, and the failure mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankfold.sources.lines import classify_lines, parse_ratings, reject_report

# Made-up rating lines covering each rule, including padded fields and a byte-order mark.
LINES = [
    ("1::10::5::978300760", (1, 10, 5.0, 978300760)),
    ("2::20::3.5", (2, 20, 3.5, None)),
    ("3::30::4::1::x", (3, 30, 4.0, 1)),
    ("4 :: 40 :: 2 ::1", (4, 40, 2.0, 1)),
    ("5::50::1::oops", (5, 50, 1.0, None)),
    ("6::60::4.0::1.7e9", (6, 60, 4.0, None)),
    ("7::70::6::12\r", (7, 70, 6.0, 12)),
    ("8::80::0::", (8, 80, 0.0, None)),
    ("x::60::1::1", "bad_user_id"),
    ("7::70", "too_few_fields"),
    ("8.0::80::1::1", "bad_user_id"),
    ("", "empty"),
    ("   ", "empty"),
    ("﻿9::90::1::1", "bad_user_id"),
    ("9::y::1::1", "bad_item_id"),
    ("9::90::abc::1", "bad_rating"),
    ("9::90::::1", "bad_rating"),
    ("UserID::MovieID::Rating::Timestamp", "bad_user_id"),
    ("9,90,1,1", "too_few_fields"),
    ("9:90:1:1", "too_few_fields"),
    ("9\t90\t1\t1", "too_few_fields"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v, _ in LINES], "value string")


def test_valid_lines_parse_to_typed_rows(lines):
    ratings, _ = parse_ratings(lines, "quarantine")
    got = sorted(tuple(r) for r in ratings.collect())
    want = sorted(v for _, v in LINES if isinstance(v, tuple))
    assert got == want


def test_every_malformed_line_gets_its_first_reason(lines):
    got = {r["value"]: r["reason"] for r in classify_lines(lines).collect()}
    for value, expected in LINES:
        assert got[value] == (expected if isinstance(expected, str) else None), value


def test_reject_report_counts_repeats(spark):
    df = spark.createDataFrame([("x::1::1",), ("x::1::1",), ("1::1",), ("1::1::1",)], "value string")
    got = {r["reason"]: r["lines"] for r in reject_report(df).collect()}
    assert got == {"bad_user_id": 2, "too_few_fields": 1}


def test_fail_mode_quotes_the_line(lines):
    ratings, _ = parse_ratings(lines, "fail")
    with pytest.raises(Exception, match="malformed rating line"):
        ratings.collect()


def test_fail_mode_passes_clean_input(spark):
    df = spark.createDataFrame([("1::2::3::4",), ("1::2::3::4",)], "value string")
    ratings, _ = parse_ratings(df, "fail")
    assert ratings.count() == 2


def test_quarantine_keeps_lines_unchanged(lines):
    _, rejected = parse_ratings(lines, "quarantine")
    bad = {r["value"] for r in rejected.collect()}
    assert "﻿9::90::1::1" in bad and "" in bad
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_ingest_writes_both_tables_and_counts(spark, lines, scratch_dir):
    from rankfold.sources.lines import ingest_ratings, quarantine_table_path, read_ingested_ratings

    src = f"{scratch_dir}/lines"
    lines.write.parquet(f"{src}.parquet")
    counts = ingest_ratings(spark, f"{src}.parquet", f"{scratch_dir}/out", "quarantine")
    n_good = sum(isinstance(v, tuple) for _, v in LINES)
    assert counts == {"lines_read": len(LINES), "lines_kept": n_good, "lines_quarantined": len(LINES) - n_good}
    got = sorted(tuple(r) for r in read_ingested_ratings(spark, f"{scratch_dir}/out").collect())
    assert got == sorted(v for _, v in LINES if isinstance(v, tuple))
    bad = {r["value"] for r in spark.read.parquet(quarantine_table_path(f"{scratch_dir}/out")).collect()}
    assert bad == {v for v, want in LINES if isinstance(want, str)}


def test_ingest_fail_mode_commits_nothing(spark, lines, scratch_dir):
    from rankfold.sources.lines import ingest_ratings, read_ingested_ratings

    lines.write.parquet(f"{scratch_dir}/lines.parquet")
    with pytest.raises(Exception, match="malformed rating line"):
        ingest_ratings(spark, f"{scratch_dir}/lines.parquet", f"{scratch_dir}/out", "fail")
    assert read_ingested_ratings(spark, f"{scratch_dir}/out").count() == 0
