"""Groups near-copies: texts whose sets of shingles, five words each by default, have a Jaccard similarity of 0.8 or more.

A text's sketch is the ``SKETCH`` smallest hashes of its shingles, under one hash
function. Candidates come from inverted lists of sketch values, and each pair is
estimated from the sketch of its union before its whole sets are compared. The
groups are the connected components of the confirmed links.

Large groups never turn into all their pairs:

1. Texts with equal sets are one text from the start.
2. A text enters the lists of its rarest values only. Passages that many texts
   share thus bring texts together only where little else is in them.
3. All lists with the same first text, their hub, make one circle. Every text of
   a circle is first compared with the hub alone, which joins most near-copies.
4. Only circles whose texts are still in different components are compared in
   full, block by block inside tasks, and each task returns just the links that
   join components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.elias_fano import write_level
from rankfold.llm.texts import LOWER, WORD_BYTES, flat_text, hash_pieces, hash_windows, map_batches, mix, pieces, read_corpus, rows_of, with_text
from rankfold.session import new_work_dir, write_table

#: Words of a shingle, where the caller names no other number.
SHINGLE = 5
MIN_PERCENT = 80
SKETCH = 64
#: Smallest sketch values considered for lists, and how many of these, rarest first, a text is listed under.
#: Of the 32 smallest values of a union, two texts with similarity 0.8 share fewer than 13 with a
#: probability of 2e-7; if they share 13, they meet in one of the lists of their 20 rarest.
LISTED_FROM, LISTS = 32, 20
#: Estimated similarity below which a pair is dropped unseen: five standard errors below 0.8.
MIN_ESTIMATE = 0.55
#: Texts of a circle that are compared at once with as many others, and their shingles, about.
BLOCK, BLOCK_SHINGLES = 256, 500_000
#: Shingles that are counted at once in a comparison.
COLUMNS = 4096
#: Texts whose shingles are sorted together; their number takes the lowest 8 bits off the hashes.
CHUNK = 256


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and the bounds of the texts in them.

    A text of fewer than ``shingle`` words is one shingle, one without words has none.
    """
    data, bounds = flat_text(column)
    data = LOWER[data]
    starts, ends = pieces(data, bounds, WORD_BYTES)
    rows = rows_of(starts, bounds)
    words = hash_pieces(data, starts, ends)
    hashes, first = hash_windows(words, rows, shingle)
    hashes, owners = [hashes], [rows[first]]
    counts = np.bincount(rows, minlength=len(column))
    for size in range(1, shingle):
        whole, first = hash_windows(words, rows, size)
        short = counts[rows[first]] == size
        hashes.append(whole[short] + np.uint64(size))
        owners.append(rows[first][short])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    found, sizes = [], np.zeros(len(column), dtype=np.int64)
    by_row = np.argsort(owners, kind="stable")
    hashes, owners = hashes[by_row], owners[by_row]
    for start in range(0, len(column), CHUNK):
        a, b = np.searchsorted(owners, (start, start + CHUNK))
        keys = np.unique((hashes[a:b] >> np.uint64(8)) | (owners[a:b] - start).astype(np.uint64) << np.uint64(56))
        found.append(keys & np.uint64((1 << 56) - 1))
        part = np.bincount((keys >> np.uint64(56)).astype(np.int64), minlength=CHUNK)
        sizes[start : start + CHUNK] = part[: len(column) - start]
    return np.concatenate(found), np.concatenate(([0], np.cumsum(sizes)))


def sketch_texts(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, mark_a, mark_b, sketch`` per text; equal sets have equal marks."""

    def convert(batch: pa.RecordBatch):
        hashes, bounds = shingle_sets(batch.column("text"), shingle)
        sizes = np.diff(bounds)
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
        marks = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
        kept = np.minimum(sizes, SKETCH)
        ends = np.cumsum(kept)
        within = np.arange(ends[-1]) - np.repeat(ends - kept, kept)
        values = hashes[within + np.repeat(bounds[:-1], kept)].view(np.int64)
        sketch = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values))
        columns = [batch.column("doc_id"), pa.array(sizes), *map(pa.array, marks), sketch]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "mark_a", "mark_b", "sketch"])

    return map_batches(with_text(docs), convert, "doc_id long, n_shingles long, mark_a long, mark_b long, sketch array<long>")


def rare_lists(texts: DataFrame) -> DataFrame:
    """Inverted lists: ``value, doc_id`` for the rarest sketch values of each text, without lists of one text."""
    listed = texts.select("doc_id", F.explode(F.slice("sketch", 1, LISTED_FROM)).alias("value"))
    sizes = listed.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = listed.join(sizes, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("size", "value"))).alias("shared"))
    own = F.least(F.size("sketch"), F.lit(LISTED_FROM)) - F.size("shared")
    rarest = shared.join(texts.select("doc_id", "sketch"), "doc_id").where(own < LISTS)
    return rarest.select(F.explode(F.slice("shared", F.lit(1), F.lit(LISTS) - own)).alias("x"), "doc_id").select("x.value", "doc_id")


def _promising(a: Column, b: Column) -> Column:
    """Whether the sketch of the union of two sets leaves a similarity of 0.8 possible."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) >= MIN_ESTIMATE * F.size(union)


def shingle_table(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, shingles``: the whole set of each text, as sorted 64-bit integers in one binary value."""

    def convert(batch: pa.RecordBatch):
        hashes, bounds = shingle_sets(batch.column("text"), shingle)
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])

    return map_batches(with_text(docs), convert, "doc_id long, shingles binary")


def confirm_links(pairs: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are similar: by their sketches first, then by their whole sets."""
    sketches = texts.select("doc_id", "sketch")
    hopeful = (
        pairs.join(sketches.toDF("b", "sketch_b"), "b").join(sketches.toDF("a", "sketch_a"), "a")
        .where(_promising(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")
    )

    def compare(batch: pa.RecordBatch):
        linked = []
        for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    read = hopeful.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    return map_batches(read.select("a", "b", "set_a", "set_b"), compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id that links ``a, b`` connect each id with. Ids without links are absent.

    Large-star and small-star steps in turn: every id passes its neighbours on
    to the smallest of them, until all ids of a component hang on its smallest.
    """
    folder = new_work_dir(links.sparkSession, "components")
    edges = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    step, before = 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        step += 1
        edges = write_table(small.distinct(), f"{folder}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("doc_id", "component")
        before = now


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of values that each set of ``left`` has in common with each of ``right``."""
    values, place, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    often = times > 1
    column = np.where(often, np.cumsum(often) - 1, -1)[place]
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        marks = np.zeros((len(left) + len(right), COLUMNS), dtype=np.float32)
        marks[owner[a:b], column[a:b] - first] = 1
        total += marks[: len(left)] @ marks[len(left) :].T
    return total.astype(np.int64)


def _join_components(left: list[dict], right: list[dict]) -> list[tuple[int, int]]:
    """Links between texts of two blocks, as few as connect the same components."""
    sets = [[np.frombuffer(x["shingles"], dtype=np.uint64) for x in side] for side in (left, right)]
    sizes = [np.array([len(x) for x in side]) for side in sets]
    parts = [np.array([x["component"] for x in side]) for side in (left, right)]
    union = np.minimum(SKETCH, np.maximum.outer(*sizes))
    hopeful = shared_counts(*([x[:SKETCH] for x in side] for side in sets)) >= MIN_ESTIMATE * union
    hopeful &= parts[0][:, None] != parts[1]
    rows, columns = np.flatnonzero(hopeful.any(axis=1)), np.flatnonzero(hopeful.any(axis=0))
    if not len(rows):
        return []
    shared = shared_counts([sets[0][i] for i in rows], [sets[1][j] for j in columns])
    similar = 100 * shared >= MIN_PERCENT * (np.add.outer(sizes[0][rows], sizes[1][columns]) - shared)
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    links = []
    for i, j in np.argwhere(similar & hopeful[np.ix_(rows, columns)]).tolist():
        a, b = left[rows[i]], right[columns[j]]
        x, y = find(a["component"]), find(b["component"])
        if x != y:
            root[x] = y
            links.append((a["doc_id"], b["doc_id"]))
    return links


def compare_circles(circles: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join different components within a circle; ``circles`` has ``hub, doc_id, component, n_shingles``."""
    extent = circles.groupBy("hub").agg(
        F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    block = F.pmod(F.xxhash64("doc_id"), F.ceil("blocks")).alias("block")
    unsettled = write_table(extent.where("low != high"), new_work_dir(sets.sparkSession, "unsettled"))
    members = circles.join(unsettled, "hub").select("hub", block, "doc_id", "component").join(sets, "doc_id")
    blocks = members.groupBy("hub", "block").agg(F.collect_list(F.struct("doc_id", "component", "shingles")).alias("members"))
    blocks = write_table(blocks, new_work_dir(sets.sparkSession, "blocks"))
    meetings = blocks.join(blocks.toDF("hub", "other", "others"), "hub").where("block <= other").select("members", "others")

    def compare(batch: pa.RecordBatch):
        links = [x for i in range(batch.num_rows) for x in _join_components(*(batch.column(c)[i].as_py() for c in ("members", "others")))]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return map_batches(meetings, compare, "a long, b long")


def listed_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each of the distinct ``ids`` (``doc_id``), looked up while scanning, so that no other text is shuffled."""
    key = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 63) - 1))
    wanted = write_level(ids.select(key.alias("key"), F.lit(0).alias("value")).distinct(), new_work_dir(docs.sparkSession, "listed"), "int8")

    def pick(batch: pa.RecordBatch):
        found = wanted.find(batch.column("key").to_numpy())[0] >= 0
        yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    keyed = with_text(docs).where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("key", key)
    return map_batches(keyed, pick, "doc_id long, text string").dropDuplicates(["doc_id"])


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per text of ``docs`` (``doc_id, text``), by shingles of ``shingle`` words.

    ``component_id`` is the smallest id that similar texts connect a text with,
    and ``kept`` marks the text that has it. Null texts and texts without words
    have no shingles and stand alone. Repeated rows of an id are one text each
    in the result and share its component.
    """
    spark = docs.sparkSession
    sketched = write_table(sketch_texts(docs, shingle), new_work_dir(spark, "sketches"))
    marks = ["n_shingles", "mark_a", "mark_b"]
    copies = write_table(sketched.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("first")), new_work_dir(spark, "copies"))
    texts = write_table(
        sketched.join(copies.select(F.col("first").alias("doc_id"), *marks), ["doc_id", *marks]).dropDuplicates(["doc_id"]),
        new_work_dir(spark, "distinct"),
    )
    lists = write_table(rare_lists(texts), new_work_dir(spark, "lists"))
    hubs = lists.groupBy("value").agg(F.min("doc_id").alias("hub"))
    circles = write_table(lists.join(hubs, "value").select("hub", "doc_id").distinct(), new_work_dir(spark, "circles"))
    sets = write_table(shingle_table(listed_texts(docs, circles.select("doc_id")), shingle), new_work_dir(spark, "sets"))
    stars = circles.where("hub != doc_id").toDF("a", "b")
    links = write_table(confirm_links(stars, texts, sets), new_work_dir(spark, "links"))
    placed = circles.join(connected_components(links), "doc_id", "left").join(texts.select("doc_id", "n_shingles"), "doc_id")
    more = compare_circles(placed.withColumn("component", F.coalesce("component", "doc_id")), sets)
    groups = connected_components(links.union(more)).toDF("first", "component")
    named = copies.join(groups, "first", "left").select(*marks, F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(named, marks, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one text of each group of near-copies, the one with the smallest id; all columns stay."""
    kept = group_near_copies(docs, shingle).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document, by shingles of four words."""
    return group_near_copies(read_corpus(spark, data_dir), shingle=4)
