"""Token alignment, conversation repair and passage search against plain versions, on rows made up for the test."""

import itertools
import os
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from plain_repair import plain_repair

from tidemark.llm import turn_repair
from tidemark.llm.alignment import align_tokens, groups_between, judge_links
from tidemark.llm.digests import joined_sha256
from tidemark.llm.encoders import byte_letters, vocabulary_path
from tidemark.llm.passages import find_passages
from tidemark.llm.tables import stored

TEXTS = ["The cat sat on the mat, didn't it?", "  two  spaces\n\n\tand a tab ", "é😀 naïve 漢字 <|endoftext|> <0x41>", "a▁b", "", None, " ", "x" * 3000,
         "long word " * 3000, "The cat sat on the mat, didn't it?", " hard space wide", "end\n"]


@given(st.lists(st.integers(1, 60), min_size=1), st.lists(st.integers(1, 60), min_size=1))
def test_groups_are_cut_at_every_shared_end(a, b):
    a, b = sorted({*a, 61}), sorted({*b, 61})
    low, high = groups_between(np.array(a), np.array(b), np.array([0]), np.array([len(a)]))
    assert [a[end - 1] for end in high] == sorted({*a} & {*b}) and low.tolist() == [0, *high[:-1]]


def _plain_alignment(text, first, second):
    """Groups and link counts of one text as the two libraries cut it."""
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
    bytes_a = [bytes(map(letters.__getitem__, first.id_to_token(i))) for i in a]
    bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return [], Counter()
    ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (bytes_a, bytes_b))
    groups, links, low = [], Counter(), 0
    for end in sorted({*ends_a} & {*ends_b}):
        own_a = [i for i, e in zip(a, ends_a) if low < e <= end]
        own_b = [i for i, e in zip(b, ends_b) if low < e <= end]
        groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
        links.update(itertools.product(own_a, own_b))
        low = end
    return groups, links


def test_alignment_equals_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk int").repartition(3)
    aligned = stored(align_tokens(docs), "aligned")
    want = {i: _plain_alignment(t, first, second) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.groups for r in aligned.collect()} == {i: ";".join(groups) for i, (groups, _) in want.items()}
    held = Counter(pair for _, links in want.values() for pair in links)
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    for r in judge_links(aligned).collect():
        links = want[r.doc_id][1]
        assert r.n_links == links.total() and r.count_sum == sum(n * held[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if held[pair] == top[pair[0]])
    assert judge_links(stored(align_tokens(docs.where("doc_id < 0")), "aligned")).count() == 0


TURN = st.tuples(st.none() | st.integers(0, 6), st.sampled_from(["system", "user", "assistant", "", "tool"]), st.sampled_from(["", " \n", "a.", "b?", "cut", "c! "]))


@pytest.mark.parametrize("block", [2, 256])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    """Conversations made up for the test; small blocks put checkpoints inside them."""
    monkeypatch.setattr(turn_repair, "LEAST_BLOCK", block)
    made = {}

    @settings(max_examples=150, database=None, derandomize=True)
    @given(st.lists(TURN, min_size=1, max_size=14))
    def make(rows):
        made[len(made)] = rows

    make()
    frame = spark.createDataFrame([(i, *row, "x") for i, rows in made.items() for row in rows], "conv_id long, turn long, role string, text string, fault string")
    repaired = stored(turn_repair.repair_turns(frame), "repaired")
    turns = repaired.selectExpr("conv_id", "place", "posexplode(repaired) as (part, turn)").selectExpr("conv_id", "place", "part", "concat(turn.role, ':', turn.text) as line")
    digests = {r.conv_id: r.sha256 for r in joined_sha256(turns, "conv_id", ["place", "part"], "line").collect()}
    empty = plain_repair([(0, "", "")])[-1]
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in turn_repair.repair_report(repaired).collect()}
    assert got == {i: plain_repair(rows) for i, rows in made.items()}


def test_repair_of_rows_without_ids_and_of_none(spark):
    frame = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    report = turn_repair.repair_report(turn_repair.repair_turns(frame)).collect()
    assert [(r.conv_id, r.blank, r.cost, r.audit) for r in report] == [(None, 1, 3, "DKK")]
    assert turn_repair.repair_report(turn_repair.repair_turns(frame.limit(0))).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


def _plain_passages(text, items, size):
    """(words, hit words, items) by looking at every place of the text."""
    own, hit, found = _words(text), set(), set()
    for item, passage in items:
        all_words = _words(passage)
        for k in range(max(1, len(all_words) - size + 1) if all_words else 0):
            run = all_words[k:k + size]
            for place in range(len(own) - len(run) + 1):
                if own[place:place + len(run)] == run:
                    hit.update(range(place, place + len(run)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_passages_equal_a_plain_search(spark):
    items = [(1, "one two three four five six"), (2, "Two THREE four, five"), (10, "rare"), (11, "..."), (12, None), (13, "the the the the the"), (14, "É é 漢字 x1")]
    texts = ["zero One two-three four five six seven", "rare", "the the the the the the the", None, "", "é É 漢字 x1 É é 漢字 X1", "two three four", "two three x four five",
             "the " * 5000 + "rare", "rare"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "one rare", 0), (0, "rare thing", 0)], "doc_id long, text string, start int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, benchmark, 4).collect()), key=str)
    assert got == sorted(((r.doc_id, *_plain_passages(r.text, items, 4)) for r in docs.collect()), key=str)
    assert find_passages(docs.limit(0), benchmark).count() == 0 and find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_passages(spark):
    docs = spark.createDataFrame([(0, "alpha beta gamma"), (1, "alpha x beta gamma"), (2, "alpha x x x x beta"), (3, "gamma beta"), (4, "alpha beta gamma alpha alpha")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in find_passages(docs, items, slack=2).collect()}
    assert found == {0: (["7"], ["7"]), 1: ([], ["7"]), 2: ([], []), 3: ([], ["7"]), 4: (["7"], ["7"])}


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_passages_of_the_benchmark(spark, table):
    from tidemark.llm.queries import benchmark_passages

    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    runs = defaultdict(set)
    for item, text in items:
        own = _words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            runs[tuple(own[k:k + 10])].add(item)
    assert {len(run) for run in runs} == {10}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in benchmark_passages(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        own = _words(r.text)
        at = [k for k in range(len(own) - 9) if tuple(own[k:k + 10]) in runs]
        assert got[r.doc_id] == (len(own), len({p for k in at for p in range(k, k + 10)}), len({i for k in at for i in runs[tuple(own[k:k + 10])]}))
