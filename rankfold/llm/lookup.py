"""Sorted 63-bit keys with values, as plain arrays in memory-mapped files.

Keys of a whole batch of texts are looked up at once: they are sorted, so that each
file is searched once from front to back, however many files there are. The files
take about half as much again as the coded levels of ``elias_fano``, and a key is
found in a fraction of the time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from rankfold.llm.files import create, qualified
from rankfold.session import write_table

#: Keys of one file at most, about.
KEYS_PER_FILE = 4_000_000


@functools.lru_cache(maxsize=4096)
def _open(name: str, rows: int) -> np.ndarray:
    """Keys and values of a file, one row each; mapped into memory where the file is local or mounted, and read elsewhere."""
    system, path = fs.FileSystem.from_uri(name)
    local = isinstance(system, fs.LocalFileSystem)
    data = pa.memory_map(path).read_buffer() if local else system.open_input_file(path).read_buffer()
    return np.frombuffer(data, "<i8").reshape(rows, -1)


class Lookup:
    """Names and first keys of files, in order of keys, with ``width`` values for each key."""

    def __init__(self, files: list[tuple[str, int]], width: int) -> None:
        self.names, self.width = [name for name, _ in files], width
        self.firsts = np.array([first for _, first in files], dtype=np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` of those that are known, and their values, one row for each kind of value."""
        order = np.argsort(keys)
        keys = keys[order]
        cuts = np.append(np.searchsorted(keys, self.firsts), len(keys))
        places, values = [np.zeros(0, dtype=np.int64)], [np.zeros((self.width, 0), dtype=np.int64)]
        for i in np.flatnonzero(np.diff(cuts)):
            table, wanted = _open(self.names[i], self.width + 1), keys[cuts[i] : cuts[i + 1]]
            at = np.minimum(np.searchsorted(table[0], wanted), table.shape[1] - 1)
            hit = np.flatnonzero(table[0][at] == wanted)
            places.append(order[cuts[i] + hit])
            values.append(table[1:, at[hit]])
        return np.concatenate(places), np.concatenate(values, axis=1)


def write_lookup(table: DataFrame, folder: str) -> Lookup:
    """Write ``table``, distinct keys of 0 to 2**63-1 and then whole numbers, in files. Only the list of these is held by the driver."""
    target, columns = qualified(table.sparkSession, folder), table.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            name, file = create(target, ".lookup")
            with file:
                for i in range(len(columns)):
                    file.write(np.concatenate([p.column(i).to_numpy() for p in parts]).astype("<i8").tobytes())
            return pa.RecordBatch.from_pydict({"name": [name], "first": [parts[0].column(0)[0].as_py()]})

        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                held += batch.num_rows
            if held >= KEYS_PER_FILE:
                yield flush()
                parts, held = [], 0
        if parts:
            yield flush()

    ordered = table.repartitionByRange(columns[0]).sortWithinPartitions(columns[0])
    files = write_table(ordered.mapInArrow(run, "name string, first long"), f"{folder}/files")
    return Lookup([(r["name"], r["first"]) for r in files.orderBy("first").collect()], len(columns) - 1)
