"""Files that tasks write and read themselves in shared storage.

A task writes under a name that no other attempt uses and returns the name, so
what a lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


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


def write_rows(table: pa.Table, folder: str) -> str:
    """Write ``table`` as a new Parquet file in ``folder``; returns its name."""
    name, out = create(folder, ".parquet")
    with out:
        pq.write_table(table, out, compression="lz4", use_dictionary=False, write_statistics=False)
    return name


def commit_rows(table: pa.Table, path: str) -> None:
    """Write ``table`` as the Parquet file ``path``, which appears whole or not at all."""
    name = write_rows(table, posixpath.dirname(path) + "/_unfinished")
    system, source = fs.FileSystem.from_uri(name)
    system.move(source, fs.FileSystem.from_uri(path)[1])


def exists(name: str) -> bool:
    system, path = fs.FileSystem.from_uri(name)
    return system.get_file_info(path).type != fs.FileType.NotFound


def read_rows(name: str, columns: list[str] | None = None) -> pa.Table:
    """Rows of a Parquet file, or of a folder of them."""
    system, path = fs.FileSystem.from_uri(name)
    return pq.read_table(path, columns=columns, filesystem=system, partitioning=None)


def remove_files(names: Iterable[str]) -> None:
    """Delete files that the caller's own tasks wrote."""
    for name in names:
        system, path = fs.FileSystem.from_uri(name)
        system.delete_file(path)
