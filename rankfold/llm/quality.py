"""Quality rules for texts: plain limits, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics (length, word length,
shares of symbols, capitals, digits, repeated lines and repeated phrases). For
every pair of language and source, the minimum covariance determinant (MCD)
estimate finds centre and scatter from the half of the texts that lie closest
together, so junk can't pull them towards itself. Texts whose squared
Mahalanobis distance exceeds a limit are rejected.

The estimate is a chain of concentration steps: keep the half of a group with
the smallest distances, and take mean and covariance of that half. Each step
aggregates the statistics of all texts into one row per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import LINE_BYTES, WORD_BYTES, flat_text, hash_pieces, hash_windows, map_batches, mix, pieces, read_corpus, rows_of
from rankfold.session import new_work_dir, write_table

SYMBOLS = b"#*$%&|<>"
#: Components of a statistic vector.
FEATURES = ("word_length", "symbols", "capitals", "digits", "dup_lines", "repeats")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Squared distance beyond which a text is an outlier. Clean texts have heavier tails than a normal
#: distribution (its 0.999 quantile for 6 components is 22.5), so the limit lies well above that.
MAX_DISTANCE = 60.0
#: Sources with fewer texts in a language share one estimate; see ``assign_groups``.
MIN_GROUP = 200
STEPS = 6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATS_SCHEMA = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS) + ", features array<double>"


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text of a column; see ``text_statistics`` for their meaning."""
    data, bounds = flat_text(column)
    n = len(column)
    starts, ends = pieces(data, bounds, WORD_BYTES)
    rows = rows_of(starts, bounds)

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    def table(chars) -> np.ndarray:
        return np.isin(np.arange(256), list(chars))

    leads = (np.arange(256) & 0xC0) != 0x80
    out = {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": per_text((WORD_BYTES & leads)[data]),
        "n_symbols": per_text(table(SYMBOLS)[data]),
        "capitals": per_text(table(range(65, 91))[data]),
        "digits": per_text(table(range(48, 58))[data]),
    }
    line_starts, line_ends = pieces(data, bounds, LINE_BYTES)
    holds_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[holds_word], line_ends[holds_word]
    line_rows = rows_of(line_starts, bounds)
    _, again = _repeated(hash_pieces(data, line_starts, line_ends), line_rows)
    out["n_lines"] = np.bincount(line_rows, minlength=n)
    out["n_dup_lines"] = np.bincount(line_rows[again], minlength=n)

    hashes, first = hash_windows(hash_pieces(data, starts, ends), rows, 3)
    repeated, _ = _repeated(hashes, rows[first])
    covered = np.zeros(len(starts), dtype=bool)
    for i in range(3):
        covered[first[repeated] + i] = True
    out["n_repeat_words"] = np.bincount(rows[covered], minlength=n)
    return out


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pieces that occur twice or more in their row, and of those among them that aren't the first."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.concatenate(([False], same))
    return order[later | np.concatenate((same, [False]))] if len(keys) else order, order[later[: len(keys)]]


def vectors(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistic vectors, one row per text.

    A share k/n becomes asin(sqrt((k + 0.5) / (n + 1))), which evens out its
    variance; the mean word length becomes its logarithm.
    """
    words, chars = counts["n_words"], counts["word_chars"]

    def share(k: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.minimum(1.0, (k + 0.5) / (n + 1.0))))

    return np.stack(
        [
            np.log((chars + 1.0) / (words + 1.0)),
            share(counts["n_symbols"], chars),
            share(counts["capitals"], chars),
            share(counts["digits"], chars),
            share(counts["n_dup_lines"], np.maximum(words, 1)),
            share(counts["n_repeat_words"], words),
        ],
        axis=1,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and statistic vector per text of ``docs`` (``doc_id, text, lang, source``).

    Words are runs of anything but ASCII white space. ``word_chars`` are code
    points in words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier line, and ``n_repeat_words`` words
    in three-word windows found twice or more in the text. Null and empty
    texts have zeros.
    """

    def convert(batch: pa.RecordBatch):
        counts = count_texts(batch.column("text"))
        features = vectors(counts)
        columns = [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(counts[c], pa.int64()) for c in COUNTS]
        bounds = pa.array(np.arange(0, features.size + 1, features.shape[1]), pa.int32())
        columns.append(pa.ListArray.from_arrays(bounds, pa.array(features.ravel())))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "source", *COUNTS, "features"])

    narrow = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    return map_batches(narrow, convert, STATS_SCHEMA)


#: Deviation that each component may always show, added to the scatter found. It is narrow for symbols,
#: which prose hardly has, and wide for digits and repeats, which vary with the subject.
FLOOR = np.array([0.05, 0.02, 0.05, 0.08, 0.05, 0.15])
#: Texts from which an estimate is so uncertain that this deviation counts twice; with more texts the addition fades.
FEW = 10
MODEL_SCHEMA = "grp string, centre array<double>, precision array<double>"


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of ``features`` from ``centre``."""
    dims = len(FEATURES)
    off = [F.col("features")[i] - F.col("centre")[i] for i in range(dims)]
    return sum((F.col("precision")[i * dims + j] * off[i] * off[j] for i in range(dims) for j in range(dims)), F.lit(0.0))


def assign_groups(stats: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Add ``levels``, the groups a text counts for, and ``grp``, the one it is judged by.

    A text counts for its source within its language, for its language, and for
    all texts. It is judged by the first of these with at least ``min_group``
    texts that pass the plain limits, and by all texts where none has as many.
    """
    levels = F.array(F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]"))
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    per_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    named = sizes.join(per_lang, "lang").select(
        "lang",
        "source",
        levels.alias("levels"),
        F.when(F.col("n") >= min_group, levels[0]).when(F.col("n_lang") >= min_group, levels[1])
        .otherwise(levels[2]).alias("grp"),
    )
    return stats.join(write_table(named, new_work_dir(stats.sparkSession, "groups")), ["lang", "source"])


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """Centre and precision matrix from one row of moments per group."""
    dims = len(FEATURES)
    rows = []
    for grp, n, s, p in sums[["grp", "n", "sums", "products"]].itertuples(index=False):
        mean = np.array(s) / n
        cov = np.array(p).reshape(dims, dims) / n - np.outer(mean, mean)
        rows.append((grp, mean, np.linalg.inv(cov + np.diag(FLOOR**2 * (1 + FEW / n))).ravel()))
    return pd.DataFrame(rows, columns=["grp", "centre", "precision"])


def robust_estimates(stats: DataFrame, steps: int = STEPS) -> DataFrame:
    """MCD centre and precision matrix per group of ``stats`` (``grp, features``).

    The first half of each group is chosen by distance from the component-wise
    medians, scaled by the spread between quartiles. The scatter of the closest
    half is too narrow for a whole group, so the last matrix is scaled until the
    median distance is that of a normal distribution. ``stats`` is read in each
    step, so it should be a written table.
    """
    dims = range(len(FEATURES))
    x = [F.col("features")[i] for i in dims]
    folder = new_work_dir(stats.sparkSession, "outliers")
    quartiles = stats.groupBy("grp").agg(*[F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in dims])
    scales = [1 / (((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 + float(FLOOR[i]) ** 2) for i in dims]
    diagonal = F.array(*[scales[i] if i == j else F.lit(0.0) for i in dims for j in dims])
    model = quartiles.select("grp", F.array(*[F.col(f"q{i}")[1] for i in dims]).alias("centre"), diagonal.alias("precision"))
    for step in range(steps + 1):
        model = write_table(model, f"{folder}/{step}")
        scored = stats.join(model, "grp").withColumn("distance", _squared_distance())
        medians = scored.groupBy("grp").agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
        if step < steps:
            sums = scored.join(medians, "grp").where("distance <= median").groupBy("grp").agg(
                F.count(F.lit(1)).alias("n"), F.array(*[F.sum(a) for a in x]).alias("sums"),
                F.array(*[F.sum(a * b) for a in x for b in x]).alias("products"),
            )
            model = sums.mapInPandas(lambda parts: map(_fit, parts), MODEL_SCHEMA)
    usual = len(FEATURES) * (1 - 2 / (9 * len(FEATURES))) ** 3
    factor = F.least(F.lit(1.0), usual / F.greatest("median", F.lit(1e-9)))
    return model.join(medians, "grp").select("grp", "centre", F.transform("precision", lambda p: p * factor).alias("precision"))


def judge_texts(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_group: int = MIN_GROUP) -> DataFrame:
    """Verdict per text of ``docs`` (``doc_id, text, lang, source``): counts, ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` is true for texts under 50 words or with more than half of
    their words in repeated phrases; so null and empty texts fail. The others
    are kept unless their statistic vector lies further than ``max_distance``
    from the robust centre of their group. Repeated rows get a verdict each.
    """
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    counted = text_statistics(docs).withColumn("base_failed", few | repetitive)
    stats = write_table(counted, new_work_dir(docs.sparkSession, "statistics"))
    grouped = assign_groups(stats, min_group)
    judges = grouped.select("grp").distinct()
    members = grouped.where("NOT base_failed").select(F.explode("levels").alias("grp"), "features").join(judges, "grp", "left_semi")
    model = robust_estimates(write_table(members, new_work_dir(docs.sparkSession, "members")))
    judged = grouped.join(model, "grp", "left").withColumn("distance", _squared_distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_texts(read_corpus(spark, data_dir))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that ``judge_texts`` rejects; all columns stay."""
    return docs.join(judge_texts(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
