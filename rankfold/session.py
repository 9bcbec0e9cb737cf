"""Session helpers: shared work folders, lineage cuts and size-checked broadcasts.

Jobs never create their own SparkSession; they use the caller's. What they need
from it is a folder that every executor can reach (for checkpoints, written
tables and streaming progress) and a few adaptive-execution settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Failing that, the context's checkpoint folder (``setCheckpointDir``) is
    used. When neither is set (a bare local session), the warehouse folder is
    used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rankfold_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/rankfold/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def tune(spark: SparkSession) -> None:
    """Session-level settings the jobs rely on: adaptive execution with skew
    splitting and partition coalescing, and UTC for any timestamp rendering."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


#: Rows that one task groups by a key that few rows share, about.
ROWS_PER_GROUPING_TASK = 1_000_000


def deal(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together in tasks of about a million of the ``n_rows`` rows.

    Where nearly every row is a group, the groups of a task take many times the
    memory of its rows, so the number of tasks must grow with the rows. Adaptive
    execution would merge them by their size before grouping.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-n_rows // ROWS_PER_GROUPING_TASK)), *keys)


#: Largest table, in estimated bytes, that jobs mark for a broadcast join.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


def maybe_broadcast(df: DataFrame, row_bytes: int, budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its size is proven small.

    The bound is ``rows * row_bytes <= budget``, checked by counting at most
    ``budget // row_bytes + 1`` rows. Otherwise the join stays a shuffle join,
    where adaptive execution may still pick a broadcast at run time from
    measured sizes, and splits skewed keys.
    """
    if row_count_at_most(df, max(1, budget // max(1, row_bytes))):
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than the default parallelism.

    Inputs stored as one file or row group scan in one task; CPU-heavy
    per-row work (hashing, parsing) after such a scan would run on one core.
    Large inputs already have more partitions than cores and pass unchanged,
    so no shuffle is added where the scan is already parallel.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df
