"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, group: str, order: list[str], text: str, separator: str = "\n") -> DataFrame:
    """(group, sha256): the SHA-256, in hex, of each group's texts joined in order.

    A digest needs its texts one after the other, so a group is read by one task, which holds one batch of it at a time.
    Null texts are skipped; rows with a null group are one group.
    """
    ordered = rows.where(rows[text].isNotNull()).repartition(group).sortWithinPartitions(group, *order).select(group, text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            groups, digests = [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or key != current:
                    if digest is not None:
                        groups.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(value.encode())
            yield pa.RecordBatch.from_arrays([pa.array(groups, batch.column(0).type), pa.array(digests, pa.string())], [group, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_pydict({group: pa.array([current], batch.column(0).type), "sha256": [digest.hexdigest()]})

    return ordered.mapInArrow(read, f"`{group}` {rows.schema[group].dataType.simpleString()}, sha256 string")
