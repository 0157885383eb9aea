"""Intermediate tables in shared storage, and rows in and out of Arrow batches."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once as Parquet below the session's checkpoint folder and read from there.

    It cuts lineage: later jobs read the files, so a lost executor costs a re-read and not a recomputation.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part's text column holds about max_bytes, or one row where a text is longer."""
    for batch in batches:
        start, held = 0, 0
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_pylist()
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system. A Python worker outlives its task and would keep it through all later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
