"""Each corpus operator on small tables made up for the test: nulls, empty and long texts, copies and odd columns."""

import itertools
import math
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import line_dedup
from tidemark.llm.bpe import encode_and_decode
from tidemark.llm.components import components
from tidemark.llm.cuckoo import BUCKETS, SLOTS, CuckooStack
from tidemark.llm.differencing import balanced_windows, packed_windows
from tidemark.llm.encoders import vocabulary_path
from tidemark.llm.line_dedup import LineIndex
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.packing import BATCH_DOCS, BATCH_TOKENS, dealt_pieces, pack
from tidemark.llm.pivots import ReferencePoints, near_vectors
from tidemark.llm.risk_rules import apply_rules, binomial_tail, strictest_step
from tidemark.llm.rule_ensemble import score_quality
from tidemark.llm.sharding import balanced_shards
from tidemark.llm.statistics import text_counts
from tidemark.llm.token_cache import count_tokens, read_cache
from tidemark.llm.warc import audit, read_records, write_archive
from tidemark.session import new_run_dir

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
NEAR = " ".join(WORDS[:-1] + ["other"])
SCHEMA = "doc_id long, text string, lang string, doc string, n_lines int"
#: Made-up documents; `doc` and `n_lines` clash with names that operators use themselves.
ROWS = [
    (3, LONG, "en", "x", 1), (5, NEAR, "en", None, None), (9, LONG.upper(), None, "x", 2), (12, "  \n\t", "en", "x", 0),
    (13, None, "de", "x", 0), (14, "", "en", "x", 0), (15, "one", "en", "x", 0), (16, "One", "en", "x", 0),
    (None, LONG, "en", "x", 0), (20, "kept line here\nShared line, long enough\nend", "en", "x", 0),
    (21, " shared LINE, long enough\t\nshort\nshort", "en", "x", 0), (21, " shared LINE, long enough\t\nshort\nshort", "en", "x", 0),
    (30, "é😀 <|endoftext|> a  b\n c", "fr", "x", 0), (31, "long " * 30_000, "en", "x", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got[3] == (56, 3, True) and got[5][1:] == (3, False) and got[9][1:] == (3, False)
    assert got[12] == (0, 12, True) and got[13] == (0, 13, True) and got[14] == (0, 14, True)
    assert got[15][1] == 15 and got[16][1:] == (15, False) and got[None][1:] == (None, True)
    assert near_duplicates(empty).count() == 0


def test_near_duplicate_chain_links_only_similar_sets(spark):
    """A chain of texts, each similar enough to the next only, is one component; a text apart is none of it."""
    texts = [" ".join(f"a{i}" for i in range(5 * k, 5 * k + 100)) for k in range(12)] + ["b " * 3 + "c d e f g"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(frame, words=1).collect()}
    assert [got[i] for i in range(13)] == [0] * 12 + [12]


def test_components_of_a_long_path_and_odd_links(spark):
    rows = [(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "high long, low long")).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {501: 500}


def test_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    rows = encode_and_decode(docs).collect()
    assert len(rows) == len(ROWS)
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(empty).count() == 0


def test_differencing_balances_and_respects_capacity():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balanced_windows(sizes, 2), sizes)) == [14, 16]
    windows, count = packed_windows(np.array([6, 6, 6]), 10, 3)
    assert count == 3 and sorted(windows) == [0, 1, 2] and packed_windows(np.array([6, 6, 6]), 10, 2) is None


@pytest.mark.parametrize("length", [700, 1100, 1400, 1, 2047])
def test_windows_have_little_padding(length):
    lengths = [length] * min(BATCH_DOCS, BATCH_TOKENS // length)
    pieces = list(dealt_pieces(lengths, 2048))
    assert sum(p[2] for p in pieces) == sum(lengths)
    assert (max(p[3] for p in pieces) + 1) * 2048 < 1.01 * sum(lengths) + 2048


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    pieces = pack(docs.where("doc_id is null or doc_id <> 21"), capacity=64).collect()
    for doc_id, text, *_ in ROWS:
        if doc_id != 21:
            own = sorted((r.start, r.ids) for r in pieces if r.doc_id == doc_id)
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids
    for _, group in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at and 0 < r.length == len(r.ids) // 4
            at += r.length
        assert at <= 64
    assert pack(empty).count() == 0


def test_cuckoo_filters_overflow_and_forget():
    stack, keys = CuckooStack([]), [zlib.crc32(b"%d" % i).to_bytes(4, "little") * 4 for i in range(BUCKETS * SLOTS + 2000)]
    for key in keys:
        stack.add(key)
    assert len(stack.filters) > 1 and all(key in stack for key in keys)
    for key in keys:
        stack.remove(key)
    assert stack.stored() == []


def test_line_dedup_is_reversible(spark, docs, empty):
    index = LineIndex(spark, new_run_dir(spark, "lines"))
    before = {r.doc_id: r.text for r in index.cleaned(docs).collect()}
    assert before[20] == ROWS[9][1] and before[13] == ""
    index.add(docs)
    index.add(docs.where("doc_id = 20"))
    got = {r.doc_id: r for r in index.cleaned(docs).collect()}
    assert got[20].text == ROWS[9][1] and (got[21].text, got[21].n_lines, got[21].n_dropped) == ("short\nshort", 3, 1)
    assert got[5].text == NEAR and got[9].text == "" and got[None].text == LONG and got[20].doc == "x"
    index.take_out(docs.where("doc_id = 20"))
    assert {r.doc_id: r.text for r in index.cleaned(docs).collect()}[21] == ROWS[10][1]
    assert index.cleaned(empty).count() == 0


def test_line_index_gets_new_shards_when_it_outgrows_them(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    monkeypatch.setattr(line_dedup, "FEWEST_SHARDS", 1)
    index = LineIndex(spark, new_run_dir(spark, "growing-lines"))
    texts = spark.range(120).selectExpr("id doc_id", "concat('a line of its own: ', id, '\\nshared line number ', id div 2) text")
    seen = []
    for ids in "doc_id < 10", "doc_id >= 10", "doc_id < 4":
        index.add(texts.where(ids))
        seen.append(index.shards())
    assert seen[0] == 1 and seen[1] >= 12 and seen[2] == seen[1]
    assert {r.doc_id: r.n_dropped for r in index.cleaned(texts).collect()} == {i: i % 2 for i in range(120)}
    index.take_out(texts.where("doc_id = 6"))
    assert {r.doc_id: r.n_dropped for r in index.cleaned(texts).collect()} == {i: int(i % 2 and i != 7) for i in range(120)}


def _labelled(spark, n=1200):
    """Prose and junk made up for the test, with labels: junk is full of symbols."""
    rows = [(i, " ".join(f"word{(i * 7 + j * j) % 997}" + ("#*|" if i % 4 == 0 else "") for j in range(30 + i % 9)), "en") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(
        [(i, int(i % 4 != 0)) for i in range(n)] + [(n + 5, None)], "doc_id long, quality int")


def test_quality_scores_on_held_out_documents(spark, docs, empty):
    texts, labels = _labelled(spark)
    scored = score_quality(texts, labels, learn_from=F.col("doc_id") % 3 != 1).where("doc_id % 3 = 1").collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in scored]) > 0.95
    assert score_quality(docs, labels.limit(0)).where("score = 0.5").count() == len(ROWS)
    assert score_quality(empty, labels).count() == 0


def test_exact_binomial_tail():
    assert binomial_tail(2, 10, 0.3) == pytest.approx(sum(math.comb(10, k) * 0.3**k * 0.7 ** (10 - k) for k in range(3)))
    assert strictest_step({1: 10}, 0.05, 0.01) is None
    assert strictest_step({1: 900, 7: 100}, 0.05, 0.01) == 7


def test_quality_rules(spark, docs, empty):
    texts, labels = _labelled(spark, 8000)
    kept = {r.doc_id: r.kept for r in apply_rules(texts, labels).collect()}
    good = [kept[i] for i in kept if i % 4]
    assert np.mean(good) >= 0.97 and not any(kept[i] for i in kept if i % 4 == 0)
    got = {r.doc_id: r for r in apply_rules(docs, labels.limit(0)).collect()}
    assert got[3].kept and got[31].base_failed and got[13].n_words == 0 and not got[13].kept
    assert apply_rules(empty, labels).count() == 0
    assert text_counts("a b c d e x a b c d e\n\nq\nq")[:5] == (13, 13, 0, 1, 10)


def test_quality_rules_need_few_labels(spark):
    texts, labels = _labelled(spark, 1000)
    texts = texts.withColumn("lang", F.element_at(F.array(*map(F.lit, ("en", "de", "fr", "es"))), (F.floor(F.col("doc_id") / 4) % 4 + 1).cast("int")))
    kept = {r.doc_id: r.kept for r in apply_rules(texts, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in kept)


def test_balanced_shards(spark, docs, empty):
    rows = spark.createDataFrame([(i, "same" if i % 3 == 0 else f"t{i // 2}") for i in range(200)], "doc_id long, text string")
    placed = balanced_shards(rows, 7).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert {len(v) for v in slots.values()} == {28, 29} and all(v == list(range(len(v))) for v in slots.values())
    # Pairs take some of the room, so the group of 67 needs one shard more than its size alone would.
    assert len({r.shard for r in placed if r.doc_id % 3 == 0}) <= 4
    assert balanced_shards(docs, 4).count() == len(ROWS) and balanced_shards(empty, 4).count() == 0


def test_token_counts_come_from_the_cache(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    cache = new_run_dir(spark, "counts")
    want = sorted((len((t or "").encode()), len(library.encode(t or ""))) for _, t, *_ in ROWS)
    assert sorted((r.n_bytes, r.n_tokens) for r in count_tokens(docs, cache).collect()) == want
    stored = read_cache(spark, cache).count()
    assert sorted((r.n_bytes, r.n_tokens) for r in count_tokens(docs, cache).collect()) == want
    assert read_cache(spark, cache).count() == stored
    # A known text costs nothing more beside a new one.
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(77, "a new text"), (None, "without an id")], "doc_id long, text string"))
    assert count_tokens(more, cache).count() == len(ROWS) + 2
    assert read_cache(spark, cache).count() == stored + 2
    assert count_tokens(empty, cache).count() == 0


def test_near_vectors_against_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + draw.normal(size=16) * 0.12 * (i % 4)).tolist(), i % 2) for i in range(400)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None),
           (905, [1.0, 2.0], 0), (None, rows[0][1], 0), (906, [], 1)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(links, False)
    assert sum(got[i].n_links for i in range(400)) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(400))
    assert all(got[i[0]].n_links == 0 and got[i[0]].component_id == i[0] for i in odd)


def _common_direction(count: int, dimensions: int, draw: np.random.Generator) -> np.ndarray:
    """Made-up unit vectors whose mean cosine is about 0.69, as embeddings of one model often have."""
    around = draw.normal(size=(count, dimensions)) / dimensions ** 0.5
    around += np.eye(1, dimensions) * 1.5
    return around / np.linalg.norm(around, axis=1, keepdims=True)


def test_near_vectors_with_a_common_direction(spark):
    draw = np.random.default_rng(8)
    base = _common_direction(2500, 64, draw)
    # Copies of single vectors, and one vector with hundreds of near copies.
    near = np.concatenate([base[:400], np.repeat(base[:1], 600, axis=0)])
    near = near + draw.normal(size=near.shape) * 0.02
    unit = np.concatenate([base, near])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 7, "x") for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    links = unit @ unit.T >= 0.93
    np.fill_diagonal(links, False)
    smallest = np.arange(len(unit))
    for _ in range(20):
        smallest = np.minimum(smallest, np.where(links, smallest, len(unit)).min(axis=1))
    assert links.sum() > 300_000
    assert sum(r.n_links for r in got.values()) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(len(unit)))
    assert [got[i].component_id for i in range(len(unit))] == smallest.tolist()


def test_inverted_lists_hold_few_of_all_pairs():
    unit = _common_direction(20_000, 64, np.random.default_rng(3))
    near = unit[:2000] + np.random.default_rng(4).normal(size=(2000, 64)) * 0.03
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    known = ReferencePoints(unit[-4096:], ["a"] * 4096, 0.93)
    points, others = (known.nearest(x, ["a"] * len(x)) for x in (unit, near))
    assert (np.bincount(points.ravel()).astype(float) ** 2).sum() < 0.1 * len(unit) ** 2
    linked = (unit[:2000] * near).sum(axis=1) >= 0.93
    shared = (points[:2000, :, None] == others[:, None, :]).any(axis=(1, 2))
    assert linked.sum() > 1000 and shared[linked].mean() >= 0.99


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_archive_audit_finds_damage(spark, empty):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", f"<p>{i}\r\n\r\nWARC/1.1 é</p>" * (i % 5)) for i in range(300)] + [(300, None, None)],
                                  "page_id long, url string, html string").repartition(3, "page_id")
    base = new_run_dir(spark, "archives")
    write_archive(pages, f"{base}/a")
    write_archive(pages.withColumn("html", F.when(F.col("page_id") == 77, F.translate("html", "7", "8")).otherwise(F.col("html"))), f"{base}/b")
    write_archive(pages.where("page_id < 299").orderBy("page_id").coalesce(1), f"{base}/c")
    write_archive(pages.orderBy("page_id").coalesce(1), f"{base}/d")
    assert read_records(spark, f"{base}/a").count() == 301
    found = audit(spark, f"{base}/a", f"{base}/b").collect()
    assert len(found) == 301 and [r.record_id for r in found if r.status != "intact"] == ["<urn:page:77>"]
    assert {r.record_id for r in audit(spark, f"{base}/d", f"{base}/c").where("status = 'missing'").collect()} == {"<urn:page:299>", "<urn:page:300>"}
    assert audit(spark, f"{base}/c", f"{base}/d").where("status = 'unexpected'").count() == 2


def test_archive_audit_follows_records_that_moved(spark):
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html")).coalesce(1)
    base = new_run_dir(spark, "archives")
    write_archive(pages.where("page_id <> 90"), f"{base}/a")
    write_archive(pages.where("page_id <> 20").withColumn("html", F.when(F.col("page_id") == 50, "longer than before").otherwise(F.col("html"))), f"{base}/b")
    found = {r.record_id: r.status for r in audit(spark, f"{base}/a", f"{base}/b").collect()}
    assert len(found) == 100 and {k: v for k, v in found.items() if v != "intact"} == {
        "<urn:page:20>": "missing", "<urn:page:50>": "changed", "<urn:page:90>": "unexpected"}


def test_archive_audit_reads_past_damaged_bytes(spark):
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 9).alias("html")).coalesce(1)
    base = new_run_dir(spark, "archives")
    for name in "ab":
        write_archive(pages, f"{base}/{name}")
    records = {r.position: r for r in read_records(spark, f"{base}/b").collect()}
    file = next(Path(base.removeprefix("file:"), "b").glob("part-*"))
    # Damage made up for the test: flipped bytes in a record's checksum and in another's first bytes, and a lost end.
    content = bytearray(file.read_bytes())
    content[records[10].start + records[10].length - 6] ^= 255
    content[records[30].start] ^= 255
    file.write_bytes(content[:-20])
    found = audit(spark, f"{base}/a", f"{base}/b").where("status <> 'intact'").collect()
    assert sorted((r.position, r.record_id, r.status) for r in found if r.record_id) == [
        (10, "<urn:page:10>", "damaged"), (30, "<urn:page:30>", "missing"), (59, "<urn:page:59>", "damaged")]
    assert [(r.position, r.status) for r in found if not r.record_id] == [(30, "damaged")]


def test_archive_records_with_long_headers_and_bodies(spark):
    pages = spark.range(4).select(F.col("id").alias("page_id"), F.expr("repeat('u', if(id = 1, 70000, 9))").alias("url"),
                                  F.expr("repeat('b', if(id = 2, 17000000, 9))").alias("html")).coalesce(1)
    path = f"{new_run_dir(spark, 'archives')}/a"
    write_archive(pages, path)
    assert sorted(r.record_id for r in read_records(spark, path).where("digest is not null").collect()) == [f"<urn:page:{i}>" for i in range(4)]


def test_pipeline_stages_on_odd_rows(spark, docs, empty, tmp_path):
    import corpus_pipeline

    _, labels = _labelled(spark, 40)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for given in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, str(tmp_path)).columns == given.columns
        assert corpus_pipeline.packing(spark, given, str(tmp_path)).count() >= given.count()


def test_pipeline_on_the_small_corpus(spark):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert 0 < pieces.select("doc_id").distinct().count() <= 200
