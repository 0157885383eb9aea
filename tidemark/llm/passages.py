"""Passages of test sets inside training documents, found through a positional inverted index.

The index holds where each word of the test sets stands in the documents. A passage is looked up by its rarest words: their
lists of positions, moved by the words' places in the passage, must meet. What is left is compared with the document's words.
Everything is a column expression or a join, so no step needs a Python worker.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: What stands between words: ASCII other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How many of a passage's words are looked up in the index.
ANCHORS = 2


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(plain, GAP), "")


def passages(items: DataFrame, size: int = 10) -> DataFrame:
    """The distinct runs of `size` consecutive words of all items, with the items (as strings) that hold each.

    An item with fewer words is one run; an item without words or with a null text has none. Items without an id count as
    holders, but are not listed.
    """
    held = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    runs = held.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, size))).alias("run"))
    return runs.groupBy("run").agg(F.collect_set("item").alias("items")).withColumn("passage", F.monotonically_increasing_id())


def index_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The index, stored: one row (term, doc_id, position) for each place where a document has a word of `wanted` (term, word)."""
    places = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "word"))
    return stored(places.join(wanted, "word").select("term", "doc_id", "position"), "postings")


def _anchors(runs: DataFrame, wanted: DataFrame, index: DataFrame) -> DataFrame:
    """Each passage's rarest words as rows (passage, rank, term, place), rank 0 the rarest; ties go to the earlier place."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    spelled = runs.select("passage", F.posexplode("run").alias("place", "word")).join(wanted, "word").join(frequency, "term", "left")
    ranked = spelled.groupBy("passage").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))), 1, ANCHORS).alias("rarest"))
    return ranked.select("passage", F.size("rarest").alias("needed"), F.posexplode("rarest").alias("rank", "word")).select(
        "passage", "needed", "rank", "word.term", "word.place")


def _meetings(starts: DataFrame, slack: int) -> DataFrame:
    """Where the lists of a passage's anchors meet: (doc_id, passage, start), start being where the rarest word puts the passage."""
    key = ["doc_id", "passage", "start"]
    if slack == 0:
        return starts.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed")).where("n >= needed").select(key)
    # Starts at most `slack` apart lie in the same or in neighbouring cells of that width.
    cell = F.floor(F.col("start") / slack)
    first = starts.where("rank = 0").withColumn("cell", cell)
    second = starts.where("rank = 1").select("doc_id", "passage", F.col("start").alias("other"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = F.col("first.doc_id").eqNullSafe(F.col("second.doc_id")) & F.expr(
        f"first.passage = second.passage and first.cell = second.cell and abs(start - other) <= {int(slack)}")
    alone = first.where("needed = 1").select(key)
    return alone.unionByName(first.alias("first").join(second.alias("second"), near, "left_semi").select(key)).distinct()


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Each document's passages of the test items: doc_id, n_words, n_hit, items, near_items, one row per row of `docs`.

    n_hit counts the document's words that lie in an exact copy of a passage of `size` words, and `items` lists the ids of
    the copied items as sorted strings. With `slack`, near_items lists the items of which a passage's two rarest words stand
    in the document at most `slack` words away from their distance in the passage, exact copies included; without, it is null.

    A null or empty text has no words and no passages. Rows that share an id, or have none, are each judged by their own
    text, except for near_items, which they share. Empty tables give no rows or no passages. Other columns are ignored.
    """
    runs = stored(passages(items, size), "passages")
    spelled = runs.select(F.explode("run").alias("word")).distinct()
    wanted = stored(spelled.select("word", F.monotonically_increasing_id().alias("term")), "terms")
    index = index_words(docs, wanted)
    anchors = stored(_anchors(runs, wanted, index), "anchors")
    # The index is cut down to the anchors' words first: that list is short where the list of anchors may not be.
    lists = index.join(anchors.select("term").distinct(), "term", "left_semi").join(anchors, "term")
    starts = lists.select("doc_id", "passage", "needed", "rank", (F.col("position") - F.col("place")).alias("start"))
    found = _meetings(starts, slack).join(runs, "passage").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "run", "items"))).alias("found")).withColumnRenamed("doc_id", "found_id")
    own = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    # The words are an argument of the outer function, so that they are cut once and not once a passage.
    judged = own.withColumn("judged", F.transform(F.array(words(F.col("text"))), lambda own_words: F.struct(
        F.size(own_words).alias("n_words"), F.filter("found", lambda f: (f["start"] >= 0) & (
            F.slice(own_words, F.greatest(f["start"], F.lit(0)) + 1, F.size(f["run"])) == f["run"])).alias("exact")))[0])
    # Passages come by their start, so each adds the words behind the furthest end before it.
    covered = F.aggregate("judged.exact", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, f: F.struct(
        (done["n"] + F.greatest(f["start"] + F.size(f["run"]) - F.greatest(done["end"], f["start"]), F.lit(0))).alias("n"),
        F.greatest(done["end"], f["start"] + F.size(f["run"])).alias("end")), lambda done: done["n"])

    def listed(matches: str) -> Column:
        return F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda f: f["items"])))), F.array().cast("array<string>"))

    return judged.select(
        "doc_id", F.col("judged.n_words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), listed("judged.exact").alias("items"),
        (listed("found") if slack else F.lit(None).cast("array<string>")).alias("near_items"))
