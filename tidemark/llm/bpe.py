"""Byte-pair encoding with word ends: texts to token ids, and ids back to text."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoders import byte_letters, made_once, shared_file, vocabulary_path
from tidemark.llm.tables import slices


class WordBpe:
    """Encoder and decoder for a vocabulary file of the tokenizers library whose words end in a suffix.

    The file names the pattern that finds words, the suffix, the vocabulary and the ranked merges. Texts are brought to
    Unicode form C and lower case. White space only separates words. Special tokens found in a text are one id each.
    """

    #: Words and pieces of text between white space that are remembered.
    LIMIT = 300_000

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {pair: (rank, pair[0] + pair[1]) for rank, pair in enumerate(pairs)}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = regex.compile(splits[0])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.strings = {i: s for s, i in self.vocabulary.items()} | {i: s for s, i in self.special.items()}
        self.letters = byte_letters()
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, bytes] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """The symbols of one word after all merges, the lowest rank first and leftmost among equals.

        Symbols form a doubly linked list. A queue holds the ranks of adjacent pairs; an entry whose symbols have
        changed since it was queued is skipped.
        """
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue = []

        def offer(left: int) -> None:
            right = after[left]
            found = self.merges.get((symbols[left], symbols[right])) if right >= 0 else None
            if found:
                queue.append((found[0], left, right, found[1]))

        for i in range(len(symbols) - 1):
            offer(i)
        heapq.heapify(queue)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if after[left] != right or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            after[right] = -2
            for at in (before[left], left):
                right = after[at] if at >= 0 else -1
                found = self.merges.get((symbols[at], symbols[right])) if right >= 0 else None
                if found:
                    heapq.heappush(queue, (found[0], at, right, found[1]))
        return [s for s in symbols if s]

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        if ids is None:
            symbols = [self.letters[b] for b in word.encode("utf-8", "replace")]
            symbols[-1] += self.suffix
            ids = tuple(self.vocabulary[s] for s in self.merged(symbols) if s in self.vocabulary)
            if len(self.words) >= self.LIMIT:
                self.words.clear()
            self.words[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            # Letter by letter, since lower-casing whole words would pick final forms of letters.
            plain = "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
            ids = np.array([i for w in self.pattern.findall(plain) for i in self.word_ids(w)], "<u4").tobytes()
            if len(self.pieces) >= self.LIMIT:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special_pattern.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self._piece, part.split(" ")))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, one after another."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None) -> DataFrame:
    """One row per row of docs: the id, its text's token ids and the text that these ids decode to.

    `ids` are little-endian unsigned 32-bit integers. Null and empty texts have no ids and decode to an empty text.
    Rows with null or repeated ids are encoded like others. Other columns of docs are ignored.
    """
    shared = shared_file(docs.sparkSession, tokenizer or vocabulary_path("word_bpe_49k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = made_once(shared, WordBpe)
        for batch in slices(batches, "text"):
            ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(ids, pa.binary()),
                                              pa.array(map(bpe.decode, ids), pa.string())], ["doc", "ids", "decoded"])

    given = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, "doc long, ids binary, decoded string").withColumnRenamed("doc", id_col)
