"""Files of other formats than Spark's own, written and read by tasks in shared storage.

A task writes to a file name that no other attempt uses and returns the name as a
row. The rows are written as a table, so only files of tasks that succeeded are
listed there; what lost attempts leave behind is never read.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark finds it in."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def create(folder: str, ending: str) -> tuple[str, NativeFile]:
    """Name and output stream of a new file in ``folder``."""
    name = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(posixpath.dirname(path))
    return name, system.open_output_stream(path, compression=None)


def open_input(name: str) -> NativeFile:
    """File for reading at any position."""
    system, path = fs.FileSystem.from_uri(name)
    return system.open_input_file(path)


def deal_out(places: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that only name parts of files over ``spark.sql.shuffle.partitions`` tasks.

    Such rows are tiny, so without a fixed number adaptive execution would put
    them all, and the reading of all files, into one task.
    """
    return places.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
