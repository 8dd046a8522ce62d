"""Lookup tables that tasks build and that every executor maps from its own disk.

Spark hands the files of a stored table to every executor, also to one that joins late. The
first Python worker there writes them out as plain Arrow arrays, and all workers map those. A
table thus passes through no single process, and its size takes page cache, not heap.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starmart.llm.tables import staged


class MappedRows:
    """The rows of ``table``, for use in tasks.

    The stored files must stay until the session ends, since later executors fetch them too.
    """

    def __init__(self, table: DataFrame, name: str):
        files = staged(table, name).inputFiles()
        for file in files:
            table.sparkSession.sparkContext.addFile(file)
        self.names = tuple(sorted(file.rsplit("/", 1)[1] for file in files))

    def rows(self) -> Iterator[dict[str, pa.Scalar]]:
        """Every row by column name; binary values are mapped, not read."""
        for name in self.names:
            for batch in _mapped(SparkFiles.get(name)).to_batches(max_chunksize=1):
                yield {c: batch[c][0] for c in batch.schema.names}


def numbers(value: pa.Scalar, dtype: str) -> np.ndarray:
    """A binary value as an array, without a copy."""
    return np.frombuffer(value.as_buffer(), dtype)


def _mapped(path: str) -> pa.Table:
    arrays = f"{path}.arrow"
    with open(f"{path}.lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(arrays):
            source = pq.ParquetFile(path)
            with pa.OSFile(f"{arrays}.part", "wb") as sink, \
                    pa.ipc.new_file(sink, source.schema_arrow) as out:
                for batch in source.iter_batches(batch_size=1):
                    out.write_batch(batch)
            os.rename(f"{arrays}.part", arrays)
    return pa.ipc.open_file(pa.memory_map(arrays)).read_all()
