"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before kept and returns documents with
the same columns, but for the last, which returns their tokens. Between stages the
documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm import byte_bpe, decontaminate, near_copies, quality, secret_scan
from rankfold.llm.texts import bound_batches, read_corpus
from rankfold.session import new_work_dir, write_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike the others of their language and source."""
    bound_batches(spark)
    return quality.drop_rejected(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group of near-copies."""
    bound_batches(spark)
    return near_copies.drop_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of texts, and drop texts that mostly consist of them."""
    return _with_length(decontaminate.remove_leaks(docs, read_corpus(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    bound_batches(spark)
    return _with_length(secret_scan.redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and their offsets in each text."""
    bound_batches(spark)
    return byte_bpe.encode_texts(docs, byte_bpe.share_vocabulary(spark))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_copy),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
