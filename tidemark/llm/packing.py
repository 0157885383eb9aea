"""Packing tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.differencing import packed_windows
from tidemark.llm.encoders import ByteLevelEncoder, made_once, shared_file, vocabulary_path
from tidemark.llm.tables import slices

#: Tokens and documents dealt into windows at once; a task holds no more than these and the document that crosses the line.
BATCH_TOKENS, BATCH_DOCS = 500_000, 20_000
#: For so many windows one may be opened besides the fewest possible, and one at least, before documents are cut finer.
SPARE_WINDOW = 100

_FIELDS = [("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


def dealt_pieces(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, window, offset) of every piece of documents with these token counts."""
    lengths = np.array(lengths)
    whole, rest = np.divmod(lengths, capacity)
    window = 0
    for doc in np.flatnonzero(whole):
        for i in range(whole[doc]):
            yield int(doc), i * capacity, capacity, window, 0
            window += 1
    fewest, limit, packed = -(-int(rest.sum()) // capacity), capacity // 2, None
    if not fewest:
        return
    while packed is None:
        # Pieces that are long against a window leave gaps that nothing fits, so they are halved until the windows are full.
        limit = max(1, limit // 2)
        pieces = -(-rest // limit)
        docs = np.repeat(np.arange(len(rest)), pieces)
        starts = (np.arange(len(docs)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * limit
        sizes = np.minimum(limit, rest[docs] - starts)
        packed = packed_windows(sizes, capacity, fewest + max(1, fewest // SPARE_WINDOW))
    filled = [0] * packed[1]
    for doc, start, length, at in zip(docs.tolist(), (starts + whole[docs] * capacity).tolist(), sizes.tolist(), packed[0].tolist()):
        yield doc, start, length, window + at, filled[at]
        filled[at] += length


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: id, start, length, ids, doc_tokens, sequence_id and offset.

    A document is its token ids and end_id. It is cut where it is longer than a sequence, and what remains is dealt
    into nearly equal windows by multiway differencing, in pieces of a quarter of a sequence, or finer where that leaves gaps. `ids` are
    little-endian unsigned 32-bit integers. sequence_id is unique but not gapless. Each task packs the rows it reads,
    so no text or token is shuffled. A null or empty text is end_id alone; rows with null or repeated ids are packed
    like others; an empty table gives no rows. Other columns of docs are ignored.
    """
    shared = shared_file(docs.sparkSession, tokenizer or vocabulary_path("byte_bpe_50k.json"))
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = made_once(shared, ByteLevelEncoder)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, bytes]] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in _FIELDS]
            last = -1
            for doc, start, length, window, offset in dealt_pieces([len(ids) // 4 for _, ids in held], capacity):
                name, ids = held[doc]
                last = max(last, window)
                for column, value in zip(columns, (name, start, length, ids[4 * start:4 * (start + length)],
                                                   len(ids) // 4, sequence + window, offset)):
                    column.append(value)
            sequence += last + 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)],
                                              [name for name, _ in _FIELDS])

        tokens = 0
        for batch in slices(batches, "text"):
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                held.append((doc, ids))
                tokens += len(ids) // 4
                if tokens >= BATCH_TOKENS or len(held) >= BATCH_DOCS:
                    yield flush()
                    tokens = 0
        if held:
            yield flush()

    given = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                                 "offset long").withColumnRenamed("doc", id_col)
