"""Scores texts for toxicity by how much better a toxic dictionary compresses them than an ordinary one.

Both zstandard dictionaries hold the words that most labelled texts have in
common; the toxic one also holds the words that set toxic texts apart. A short
window of text that compresses to fewer bytes with the toxic dictionary speaks
that language. Three figures over a text's windows go into a logistic regression,
whose threshold is set where it fits the labelled texts best.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import map_batches, read_corpus, with_text
from rankfold.session import new_work_dir, write_table

#: Labelled texts of each class that are learnt from at most: those with the smallest hashes of their ids.
SAMPLE = 10_000
#: Bytes of a window, and bytes it shares with the next, so that words at its end are seen whole.
WINDOW, OVERLAP = 64, 12
#: Words that both dictionaries hold, and toxic words at most.
COMMON_WORDS, TOXIC_WORDS = 1500, 300
#: Texts that must hold a toxic word, and the least weight of one, as a share of the heaviest word's.
MIN_TEXTS, MIN_WEIGHT = 5, 0.05
LEVEL, MIN_MATCH = 3, 4
#: Bytes that a window must save to count as toxic.
MIN_SAVED = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and intercept and weights of the regression on ``window_figures``."""

    ordinary: bytes
    toxic: bytes
    intercept: float = 0.0
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


@functools.lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, dict_size=len(content), source_size=WINDOW, min_match=MIN_MATCH, write_content_size=False, write_dict_id=False
    )
    primed.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=primed, compression_params=settings)


def window_figures(text: str | None, model: ToxicityModel) -> list[float]:
    """Largest and mean number of bytes that the toxic dictionary saves in a window, and share of toxic windows."""
    raw = (text or "").lower().encode()
    ordinary, toxic = compressor(model.ordinary).compress, compressor(model.toxic).compress
    parts = [raw[i : i + WINDOW + OVERLAP] for i in range(0, max(1, len(raw)), WINDOW)]
    saved = [len(ordinary(part)) - len(toxic(part)) for part in parts]
    return [float(max(saved)), sum(saved) / len(saved), sum(s >= MIN_SAVED for s in saved) / len(saved)]


def measure_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs``' ``doc_id`` with ``figures``, those of ``window_figures``."""

    def convert(batch: pa.RecordBatch):
        figures = [window_figures(text, model) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(figures, pa.list_(pa.float64()))], names=["doc_id", "figures"])

    return map_batches(with_text(docs), convert, "doc_id long, figures array<double>")


def _count_words(sample: DataFrame) -> DataFrame:
    """Texts of each class that hold a word: ``word, n_toxic, n_ordinary``."""

    def convert(batch: pa.RecordBatch):
        counts = Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts.update((word, toxic) for word in set(text.lower().split()))
        yield pa.RecordBatch.from_pydict({
            "word": [w for w, _ in counts], "toxic": pa.array([t for _, t in counts], pa.int32()), "n": pa.array(counts.values(), pa.int64()),
        })

    found = map_batches(sample.select("text", "toxic"), convert, "word string, toxic int, n long")
    return found.groupBy("word").agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("n"))), F.lit(0)).alias(c) for t, c in ((1, "n_toxic"), (0, "n_ordinary"))])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Model from ``docs`` with ``labels`` (``doc_id, toxic``); None unless both classes have texts."""
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    texts = with_text(docs).where("text IS NOT NULL").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["text"])
    texts = write_table(texts, new_work_dir(spark, "toxicity"))
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    words = write_table(_count_words(texts), new_work_dir(spark, "words"))
    ratio = F.log((F.col("n_toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("n_ordinary") + 0.5) / (sizes[0] + 1))
    telling = words.where((F.col("n_toxic") >= MIN_TEXTS) & (F.length("word") > 2)).select("word", (ratio * F.col("n_toxic")).alias("weight"))
    ranked = telling.where("weight > 0").orderBy(F.desc("weight"), "word").limit(TOXIC_WORDS).collect()
    toxic = [r["word"] for r in ranked if r["weight"] >= MIN_WEIGHT * ranked[0]["weight"]]
    common = words.where((F.col("n_ordinary") > 0) & ~F.col("word").isin(toxic)).orderBy(F.desc("n_ordinary"), "word").limit(COMMON_WORDS)
    ordinary = " ".join(r["word"] for r in common.collect()).encode() + b" "
    model = ToxicityModel(ordinary, ordinary + " ".join(reversed(toxic)).encode() + b" ")

    figures = measure_texts(texts, model).join(texts.select("doc_id", "toxic"), "doc_id")
    rows = write_table(figures, new_work_dir(spark, "figures")).select(array_to_vector("figures").alias("features"), F.col("toxic").alias("label"))
    fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    weights, intercept = fitted.coefficients.toArray(), float(fitted.intercept)
    return ToxicityModel(model.ordinary, model.toxic, intercept - _best_threshold(rows, weights, intercept), tuple(map(float, weights)))


def _best_threshold(rows: DataFrame, weights: np.ndarray, intercept: float) -> float:
    """Value of the regression from which calling a text toxic gives the best F1 over the sample."""
    data = rows.collect()
    values = np.array([r["features"].toArray() for r in data]) @ weights + intercept
    order = np.argsort(-values, kind="stable")
    values, hits = values[order], np.cumsum(np.array([r["label"] for r in data])[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    f1[:-1][values[:-1] == values[1:]] = 0
    best = int(f1.argmax())
    return float(values[best] + values[min(best + 1, len(values) - 1)]) / 2


def toxicity_score(model: ToxicityModel) -> Column:
    """Probability-like score from ``figures``; 0.5 and more mean toxic."""
    value = sum((F.col("figures")[i] * w for i, w in enumerate(model.weights)), F.lit(model.intercept))
    return 1 / (1 + F.exp(-value))


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, predicted`` per text. Null texts count as empty. Without a model every score is 0."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    scored = measure_texts(docs, model).select("doc_id", toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_toxicity(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
