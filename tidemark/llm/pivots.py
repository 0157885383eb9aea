"""Near-duplicate vectors through an index of reference points.

Every vector is described by the reference points nearest to it. Inverted lists hold, per group label and reference point,
the vectors described by it, and vectors that share a list are compared exactly. Reference points are vectors of the table
itself, seen from the middle of their label, so that vectors with a common direction spread over many lists all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import stored

#: About so many vectors are drawn to choose the reference points from, whatever the size of the table.
SAMPLE = 4096
POINTS = 2048
NEAREST = 10
#: Reference points are kept apart by this cosine at least, so that copies of one vector don't take up many of them.
APART = 0.7
#: Entries of inverted lists that are compared at once; longer lists are compared part by part, short ones together.
PART = 2000


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return _scaled(rows / np.abs(rows).max(axis=1, keepdims=True))


def _spread(vectors: np.ndarray, cosine: float, most: int) -> np.ndarray:
    """Indexes of unit vectors, taken in turn, that have a lower cosine with all those taken before."""
    kept, taken = np.empty_like(vectors[:most]), []
    for i, vector in enumerate(vectors):
        if len(taken) == most:
            break
        if not taken or (kept[:len(taken)] @ vector).max() < cosine:
            kept[len(taken)] = vector
            taken.append(i)
    return np.array(taken, np.int64)


class ReferencePoints:
    """Points chosen from sampled unit vectors of one length, and the middle of every label that the sample holds."""

    #: The middle of a label leans on the middle of all labels as if that were so many of its vectors.
    LEAN = 10

    def __init__(self, vectors: np.ndarray, labels: list[str], cosine: float):
        # Near copies count once, so a label full of them doesn't have its middle in their midst.
        distinct = _spread(vectors, cosine, len(vectors))
        vectors, labels = vectors[distinct], np.array(labels, object)[distinct]
        self.middle = vectors.mean(axis=0)
        self.middles = {label: (vectors[labels == label].sum(axis=0) + self.LEAN * self.middle) / ((labels == label).sum() + self.LEAN)
                        for label in set(labels)}
        seen = self._from_middle(vectors, labels)
        self.points = seen[_spread(seen, APART, POINTS)].astype(np.float32)

    def _from_middle(self, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _scaled(vectors - np.array([self.middles.get(label, self.middle) for label in labels]))

    def nearest(self, vectors: np.ndarray, labels: list[str]) -> np.ndarray:
        """The NEAREST reference points of each unit vector, or all where there are fewer, in ascending order."""
        cosines = self._from_middle(vectors, np.array(labels, object)).astype(np.float32) @ self.points.T
        count = min(NEAREST, len(self.points))
        return np.sort(np.argpartition(-cosines, count - 1, axis=1)[:, :count], axis=1).astype(np.int32)


def choose_points(nodes: DataFrame, cosine: float) -> dict[int, ReferencePoints]:
    """Reference points per length of vectors, from about SAMPLE rows of nodes that are drawn by their hash."""
    share = int(min(1.0, SAMPLE / max(1, nodes.count())) * 2**31)
    drawn = nodes.select("label", "vector", F.size("vector").alias("size"), F.xxhash64("vector", "label").alias("hash")).where(
        F.pmod("hash", F.lit(2**31)) < share).toArrow().sort_by("hash")
    chosen = {}
    for size in pa.compute.unique(drawn.column("size")).to_pylist():
        part = drawn.filter(pa.compute.equal(drawn.column("size"), size)).combine_chunks()
        chosen[size] = ReferencePoints(_unit(part.column("vector").combine_chunks()), part.column("label").to_pylist(), cosine)
    return chosen


def _describe(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                known = shared.value.get(int(size))
                # Vectors of a length that is too rare for the sample share one list.
                points = np.zeros((part.num_rows, 1), np.int32) if known is None else known.nearest(
                    _unit(part.column("vector")), part.column("label").to_pylist())
                yield part.append_column("points", pa.array(points.tolist(), pa.list_(pa.int32())))
    return run


def _first_shared(a: np.ndarray, b: np.ndarray, hits: np.ndarray, point: int) -> np.ndarray:
    """hits without the pairs that share an earlier reference point, since the list of that one has them."""
    rows, columns = np.flatnonzero(hits.any(axis=1)), np.flatnonzero(hits.any(axis=0))
    if not len(rows):
        return hits
    earlier = np.unique(a[rows])
    earlier = earlier[earlier < point]
    described = [np.zeros((len(x), len(earlier) + 1), np.float32) for x in (rows, columns)]
    for table, points in zip(described, (a[rows], b[columns])):
        at = np.searchsorted(earlier, points)
        at[~np.isin(points, earlier)] = len(earlier)
        np.put_along_axis(table, at, 1, axis=1)
    counts = described[0][:, :-1] @ described[1][:, :-1].T
    hits[np.ix_(rows, columns)] &= counts == 0
    return hits


def _compare(least: float):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = key[3].as_py(), key[4].as_py()
        rows = rows.combine_chunks()
        nodes, copies, part, lists = (rows.column(c).to_numpy() for c in ("node", "copies", "part", "point"))
        vectors = _unit(rows.column("vector").combine_chunks())
        points = rows.column("points").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        n_links, root = np.zeros(len(nodes), np.int64), nodes.copy()
        order = np.argsort(lists, kind="stable")
        for held in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
            a, b = held[part[held] == low], held[part[held] == high]
            hits = vectors[a] @ vectors[b].T >= least
            if low == high:
                np.fill_diagonal(hits, False)
            if not hits.any():
                continue
            hits = _first_shared(points[a], points[b], hits, int(lists[held[0]]))
            n_links[a] = hits @ copies[b]
            if low != high:
                n_links[b] = copies[a] @ hits
            while True:
                before = root[held]
                for x, y, seen in ((a, b, hits), (b, a, hits.T)):
                    root[x] = np.minimum(root[x], np.where(seen, root[y], np.iinfo(np.int64).max).min(axis=1))
                if (before == root[held]).all():
                    break
        kept = n_links > 0
        return pa.table({"node": nodes[kept], "n_links": n_links[kept], "root": root[kept]})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 cosine: float = 0.93) -> DataFrame:
    """One row per row of vectors: the id, n_links, component_id and kept.

    Two vectors of one group are linked when their cosine, in double precision, reaches `cosine`. n_links counts the
    other vectors linked directly, component_id is the smallest id reachable, and kept marks the vector that has it.
    Vectors in a null group, null or zero vectors, and vectors with null or non-finite components are linked with
    nothing, and so are rows with a null id, whose component_id is null. Vectors of different lengths are not linked.
    Equal vectors of a group are compared once and counted as often as they occur. Other columns are ignored, and an empty
    table gives no rows. The index finds nearly all links from a cosine of 0.9 on; lower thresholds lose more of them.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    nodes = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    shared = vectors.sparkSession.sparkContext.broadcast(choose_points(nodes, cosine))
    described = stored(nodes.withColumn("size", F.size("vector")).mapInArrow(
        _describe(shared), "label string, vector array<double>, node long, copies long, size int, points array<int>"), "described")
    entries = described.withColumn("point", F.explode("points"))
    lengths = stored(entries.groupBy("label", "size", "point").agg(F.count(F.lit(1)).alias("entries")), "lengths")
    # Short lists of a label are compared by one call, as many as make up a part together.
    calls = lengths.groupBy("label", "size").agg(F.ceil(F.sum("entries") / PART).alias("calls"))
    plan = lengths.where("entries > 1").join(calls, ["label", "size"]).select(
        "label", "size", "point", F.ceil(F.col("entries") / PART).cast("int").alias("parts"), F.pmod("point", "calls").cast("int").alias("call"))
    placed = entries.join(plan, ["label", "size", "point"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = stored(placed.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other").groupBy(
        "label", "size", "call", "low", "high").applyInArrow(_compare(cosine), "node long, n_links long, root long"), "found")
    labels = components(found.select(F.col("node").alias("high"), F.col("root").alias("low")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    solved = nodes.join(counts, "node", "left").join(labels, "node", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = usable.join(solved, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = given.where(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(
        "vector", lambda x: x != 0), F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
