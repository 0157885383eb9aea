"""Texts under two tokenizers at once: which tokens of one cover the same bytes as which tokens of the other.

Both token sequences of a text spell the same bytes, so they can be cut wherever tokens of both end. Such cuts are found by
divide and conquer: a common end near the middle splits the text, then both halves are split the same way. What has no cut
inside is a group. Tokens of one group are linked with each other, and the corpus tells how usual each link is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.encoders import WORD_PATTERN, byte_letters, made_once, shared_file, vocabulary_path
from tidemark.llm.tables import slices

#: A single space between words: tokens of both tokenizers end before it, so the words are aligned apart.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>, chunk long"


def groups_between(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups inside intervals of two increasing lists of token ends, as (first, end) places in ends_a, in order.

    An interval holds the places low to high - 1, and the last of these is an end of both lists. All intervals are split at the
    same time: each looks for a common end from its middle outwards, one place a round, and is followed by its two halves.
    """
    away, found = np.zeros(len(low), np.int64), []
    while len(low):
        place = (low + high - 1) // 2 + np.where(away % 2, -1, 1) * ((away + 1) // 2)
        inside = (low <= place) & (place < high - 1)
        place = np.where(inside, place, low)
        cut = inside & (ends_b[np.searchsorted(ends_b, ends_a[place])] == ends_a[place])
        # Behind the last place on either side there is nothing left to look at.
        whole = ~cut & (away >= high - low)
        found.append((low[whole], high[whole]))
        open_ = ~cut & ~whole
        low, high, away = (np.concatenate(x) for x in (
            (low[open_], low[cut], place[cut] + 1), (high[open_], place[cut] + 1, high[cut]), (away[open_] + 1, np.zeros(2 * cut.sum(), np.int64))))
    low, high = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(low)
    return low[order], high[order]


class Aligner(dict):
    """What is known of each word: its groups as text, its numbers of tokens, and its links with how often each occurs.

    The words of a language repeat, so a worker aligns each word once. It forgets them all when there are too many.
    A word whose tokens do not spell it is None.
    """

    LIMIT, LONGEST = 250_000, 64

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        super().__init__()
        spec = json.loads(byte_level)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.first = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("\u2581", " ").encode()
                             for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.sizes = [np.zeros(max(ranks.values()) + 1, np.int64), np.array([*map(len, self.second_bytes)])]
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)
        # The decimal digits of every id, filled up with zero bytes, and one byte of room behind them.
        names = np.arange(max(map(len, self.sizes))).astype("S8")
        self.digits = names.view(np.uint8).reshape(-1, 8)

    def learn(self, words: set[str]) -> None:
        if len(self) > self.LIMIT:
            self.clear()
        new = [word for word in words if word not in self]
        tokens_b = self.second.encode(new, num_threads=1)
        good, a, b = [], [], []
        for word, own_b in zip(new, tokens_b):
            spelled = " " + word
            if b"".join(map(self.second_bytes.__getitem__, own_b)) != spelled.encode():
                self[word] = None
                continue
            good.append(word)
            a.append(self.first.encode_ordinary(spelled))
            b.append(own_b)
        if good:
            self._align(good, a, b)

    def _align(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        """Align the tokens of many words, one behind the other, and note what belongs to each word."""
        last_a, last_b = np.cumsum([*map(len, a)]), np.cumsum([*map(len, b)])
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64, n[-1]) for x, n in ((a, last_a), (b, last_b)))
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        low_a, high_a = groups_between(ends_a, ends_b, np.concatenate([[0], last_a[:-1]]), last_a)
        high_b = np.searchsorted(ends_b, ends_a[high_a - 1]) + 1
        low_b = np.concatenate([[0], high_b[:-1]])

        # Text: a group's tokens of a, then those of b, each id with the sign behind it. Zero bytes fill the ids up and are taken out.
        group_a, group_b = (np.repeat(np.arange(len(low)), high - low) for low, high in ((low_a, high_a), (low_b, high_b)))
        place_a, place_b = np.arange(len(ids_a)) + low_b[group_a], np.arange(len(ids_b)) + high_a[group_b]
        written = np.empty((len(ids_a) + len(ids_b), 8), np.uint8)
        written[place_a], written[place_b] = self.digits[ids_a], self.digits[ids_b]
        written[:, 7] = ord(",")
        written[place_a[high_a - 1], 7], written[place_b[high_b - 1], 7] = ord("|"), ord(";")
        ends = np.cumsum((written != 0).sum(1))[last_a + last_b - 1].tolist()
        text = written.tobytes().translate(None, b"\0").decode()

        last_group = np.searchsorted(high_a, last_a) + 1
        counts = np.diff(np.stack([last_a, last_b, last_group]), prepend=0).T.astype(np.int64).tobytes()
        links, sizes = self._links(ids_a, ids_b, low_a, high_a, low_b, high_b)
        link_ends = np.cumsum(sizes)[last_group - 1].tolist()
        start = at = 0
        for i, (word, end, link_end) in enumerate(zip(words, ends, link_ends)):
            self[word] = text[start:end - 1], counts[24 * i:24 * i + 24], links[16 * at:16 * link_end]
            start, at = end, link_end

    @staticmethod
    def _links(ids_a: np.ndarray, ids_b: np.ndarray, low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups' links as rows (pair, times), and how many rows each group has."""
        wide, size = high_b - low_b, (high_a - low_a) * (high_b - low_b)
        # Tokens repeat in a long group, so each of its pairs is written once with the product of their counts.
        long = {}
        for g in np.flatnonzero(size > 4096):
            a, times_a = np.unique(ids_a[low_a[g]:high_a[g]], return_counts=True)
            b, times_b = np.unique(ids_b[low_b[g]:high_b[g]], return_counts=True)
            long[g] = np.stack([(a[:, None] << 32 | b).ravel(), np.outer(times_a, times_b).ravel()], 1)
            size[g] = len(long[g])
        group = np.repeat(np.arange(len(size)), size)
        first = np.cumsum(size) - size
        nth = np.arange(len(group)) - first[group]
        if long:
            nth[np.isin(group, [*long])] = 0
        rows = np.stack([ids_a[low_a[group] + nth // wide[group]] << 32 | ids_b[low_b[group] + nth % wide[group]], np.ones(len(group), np.int64)], 1)
        for g, own in long.items():
            rows[first[g]:first[g] + size[g]] = own
        return rows.tobytes(), size

    def forget_long(self, words: set[str]) -> None:
        for word in words:
            if len(word) > self.LONGEST:
                del self[word]


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's tokens under a byte-level vocabulary (a) and a SentencePiece model (b), in groups over the same bytes.

    Both read a space before the text; strings of special tokens are plain text. One row per row of `docs`: doc_id, n_a, n_b,
    n_groups, n_links, groups (`a1,a2|b1;a3|b2,b3`, ids in order), its distinct linked `pairs` (a << 32 | b) with the `times` each
    occurs, and `chunk`, which a few megabytes of texts share. Null and empty texts, and those that b does not spell byte for
    byte, have no tokens: zeros, an empty string and no pairs. Ids may be null or repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    first, second = (shared_file(spark, path) for path in (byte_level or vocabulary_path("byte_bpe_50k.json"), pieces or vocabulary_path("piece_bpe_32k.model")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = made_once(second, lambda file: Aligner(first.value["file"], file))
        for number, batch in enumerate(slices(batches, "text", 3_000_000)):
            texts = [BETWEEN_WORDS.split(text) if text else [] for text in batch.column("text").to_pylist()]
            words = {word for text in texts for word in text}
            aligner.learn(words)
            counts, groups, pairs, times = [], [], [], []
            for text in texts:
                known = [aligner[word] for word in text]
                if not known or None in known:
                    known = [("", np.zeros(3, np.int64).tobytes(), b"")]
                own_groups, own_counts, own_links = zip(*known)
                links = np.frombuffer(b"".join(own_links), np.int64).reshape(-1, 2)
                distinct, place = np.unique(links[:, 0], return_inverse=True)
                groups.append(";".join(own_groups))
                counts.append(np.frombuffer(b"".join(own_counts), np.int64).reshape(-1, 3).sum(0))
                pairs.append(distinct)
                times.append(np.bincount(place, links[:, 1], len(distinct)).astype(np.int64))
            aligner.forget_long(words)
            n_a, n_b, n_groups = np.array(counts).T
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array([int(t.sum()) for t in times], pa.int64()),
                pa.array(groups, pa.string()), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64())),
                pa.array([TaskContext.get().partitionId() << 32 | number] * batch.num_rows, pa.int64())], schema.names)

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair with `n`, the number of documents that hold it, and whether no pair of its token a has more (`best`)."""
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return held.withColumn("best", F.col("n") == F.max("n").over(of_a))


def judge_links(aligned: DataFrame) -> DataFrame:
    """`aligned`, a stored table of `align_tokens`, with n_best and count_sum in place of pairs and times.

    n_best is how many of a document's links are best ones of their token a, and count_sum adds up how many documents hold each
    link. The counts are joined to the distinct pairs of each chunk, not of each document, and each chunk is judged in one go.
    """
    wanted = aligned.select(F.col("chunk").alias("part"), F.explode("pairs").alias("pair")).distinct()
    known = wanted.join(link_counts(aligned), "pair").select("part", "pair", "n", "best")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "chunk")]

    def run(docs: pa.Table, links: pa.Table) -> pa.Table:
        order = np.argsort(links["pair"].to_numpy())
        pair, n, best = (links[c].to_numpy()[order] for c in ("pair", "n", "best"))
        docs = docs.combine_chunks()
        pairs, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
        place = np.searchsorted(pair, pairs.flatten().to_numpy())
        own = times.flatten().to_numpy()
        ends = np.cumsum(pa.compute.list_value_length(pairs).to_numpy())
        for name, worth in ("n_best", best), ("count_sum", n):
            total = np.concatenate([[0], np.cumsum(own * worth[place])])[np.concatenate([[0], ends])]
            docs = docs.append_column(name, pa.array(np.diff(total).astype(np.int64)))
        return docs.select([*kept, "n_best", "count_sum"])

    schema = StructType([*(aligned.schema[c] for c in kept), *StructType.fromDDL("n_best long, count_sum long")])
    return aligned.groupBy("chunk").cogroup(known.groupBy("part")).applyInArrow(run, schema)
