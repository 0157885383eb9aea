"""Whole-table corpus jobs compared with plain Python over the same documents and vectors."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["odd", "sf001"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def _smallest_reachable(ids, links) -> dict:
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_near_duplicate_documents(spark, root, texts):
    sets, holders = {}, defaultdict(list)
    for doc, text in sorted(texts.items()):
        words = WORD.findall(_lower(text))
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    shared = Counter()
    for doc, shingles in sets.items():
        for other, n in Counter(o for s in shingles for o in holders[s] if o < doc).items():
            shared[other, doc] = n
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    want = _smallest_reachable(texts, links)
    got = queries.document_near_duplicates(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(sets[d]), want[d], want[d] == d) for d in texts}


def test_line_dedup(spark, root, texts):
    def key(line):
        bare = _lower(line.strip(" \t\n\v\f\r"))
        return bare if len(bare) >= 10 else None

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    want = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if key(x) is None or min(holders[key(x)]) == doc]
        want[doc] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.document_line_dedup(spark, root).collect()} == want


def test_quality_rule_counts(spark, root, texts):
    for r in queries.document_quality_rules(spark, root).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = Counter(zip(*(words[i:] for i in range(5))))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_shards(spark, root, texts):
    placed = queries.document_shards(spark, root).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.size == len(texts[r.doc_id].encode()) + 8
    assert len(placed) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots[i]) for i in range(24)) <= 1


def test_near_duplicate_vectors(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    usable = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding
              and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    links = []
    for kind in {(r.label, len(r.embedding)) for r in usable}:
        held = [r for r in usable if (r.label, len(r.embedding)) == kind]
        unit = np.array([r.embedding for r in held], np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links += [(held[a].vec_id, held[b].vec_id) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1)))]
    degree, smallest = Counter(i for pair in links for i in pair), _smallest_reachable([r.vec_id for r in rows], links)
    got = queries.embedding_near_duplicates(spark, root).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], smallest[i]) for i in smallest}
