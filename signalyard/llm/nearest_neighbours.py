"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a sample of bounded size and sent to every task; all
vectors are then put into its leaves.  A query walks down the tree best bin
first: a priority queue holds the branches not taken, the most promising of
which is opened next.  How many leaves a query visits is calibrated against
the exact neighbours of some queries, and widened until the wanted share of
these is found.

The number of leaves is bounded, so a query is sent to no more places as the
table grows; it is cheaper to compare it with thousands of vectors at once
than to send it to many small leaves.  How many vectors a query has to be
compared with depends on the data: where these form no clusters, it is a fixed
share of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.llm.tables import save, small
from signalyard.sources.tables import read_table

# Vectors that the tree is fitted on, and queries that it is calibrated with, at most.
SAMPLE = 20_000
CALIBRATION = 200
BRANCHES = 8
# A part of the sample is split while it has more vectors than this, and more than one in PARTS of all.
LEAF = 48
PARTS = 20
# Vectors of one leaf that a task holds at a time, and scores.
BLOCK = 32_768
SCORES = 1 << 21


@dataclass
class Tree:
    """Inner nodes with the centres of their branches; a branch is a node or, if negative, leaf ``-1 - branch``."""

    centres: list[np.ndarray] = field(default_factory=list)
    branches: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf in which each vector lies."""
        leaf = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            nearest = _nearest(vectors[rows], self.centres[node])
            for i, branch in enumerate(self.branches[node]):
                own = rows[nearest == i]
                if len(own) and branch < 0:
                    leaf[own] = -1 - branch
                elif len(own):
                    todo.append((branch, own))
        return leaf

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves for a query, the best bin first."""
        queue: list[tuple[float, int]] = [(0.0, 0)]
        found: list[int] = []
        while queue and len(found) < leaves:
            _, branch = heapq.heappop(queue)
            if branch < 0:
                found.append(-1 - branch)
                continue
            for score, below in zip((self.centres[branch] @ query).tolist(), self.branches[branch]):
                heapq.heappush(queue, (-score, below))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * vectors @ centres.T, axis=1)


def grow(vectors: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF, seed: int = 5) -> Tree:
    """A tree over ``vectors``: k-means splits until a part is small or of equal vectors."""
    tree, random = Tree(), np.random.Generator(np.random.PCG64(seed))
    leaf = max(leaf, len(vectors) // PARTS)

    def split(rows: np.ndarray) -> int:
        own = np.unique(vectors[rows], axis=0)
        if len(rows) <= leaf and tree.centres or len(own) < 2 and tree.centres:
            tree.leaves += 1
            return -tree.leaves
        node = len(tree.centres)
        centres = own[random.choice(len(own), min(branches, len(own)), replace=False)]
        for _ in range(12):
            near = _nearest(vectors[rows], centres)
            kept = [i for i in range(len(centres)) if (near == i).any()]
            centres = np.stack([vectors[rows[near == i]].mean(0) for i in kept])
        near = _nearest(vectors[rows], centres)
        tree.centres.append(centres)
        tree.branches.append([])
        if len(np.unique(near)) < 2:
            tree.branches[node] = [-(tree.leaves + 1 + i) for i in range(len(centres))]
            tree.leaves += len(centres)
        else:
            tree.branches[node] = [split(rows[near == i]) for i in range(len(centres))]
        return node

    split(np.arange(len(vectors)))
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _products(queries: np.ndarray, vectors: np.ndarray,
              pairs: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Inner products of all or the given pairs, added up in the order of the components: equal vectors get equal scores."""
    q, v = pairs or np.ogrid[:len(queries), :len(vectors)]
    total = np.zeros(np.broadcast_shapes(q.shape, v.shape))
    for i in range(queries.shape[1]):
        total += queries[q, i] * vectors[v, i]
    return total


def _reach(ids: np.ndarray, k: int) -> int:
    """How many of the best scores hold ``k`` that are not a query's own; an id may repeat."""
    return k + int(np.unique(ids, return_counts=True)[1].max())


def _without_late_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors without those that so many equal ones precede that they are never among the ``k`` nearest.

    ``ids`` must ascend.
    """
    rows, reach = np.ascontiguousarray(vectors), _reach(ids, k)
    order = np.argsort(rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), kind="stable")
    late, early = order[reach:], order[:-reach]
    keep = np.ones(len(ids), bool)
    keep[late[(rows[late] == rows[early]).all(1)]] = False
    return ids[keep], rows[keep]


def _candidates(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that hold the ``k`` best scores of each query, and few others."""
    score = queries @ vectors.T
    # If k groups of vectors have a score of at least x, so have k vectors.
    groups = 32 * k
    whole = len(vectors) // groups * groups
    best = score[:, :whole].reshape(len(queries), -1, groups).max(1) if whole > groups else score
    cut = min(k, best.shape[1])
    least = np.partition(best, best.shape[1] - cut, axis=1)[:, -cut]
    # A matrix product adds up in any order, so its last digits differ.
    length = np.sqrt((queries ** 2).sum(1) * (vectors ** 2).sum(1).max())
    least -= 4 * queries.shape[1] * np.finfo(float).eps * length
    return np.nonzero(score >= least[:, None])


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
          leaf: int) -> pa.RecordBatch:
    """The ``k`` nearest of ``vectors`` for each query, other than itself."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step, reach = max(1, SCORES // len(ids)), _reach(ids, k)
    for a in range(0, len(queries), step):
        q, v = _candidates(queries[a:a + step], vectors, reach)
        other = query_ids[a + q] != ids[v]
        q, v = a + q[other], v[other]
        score = _products(queries, vectors, (q, v))
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((query_ids[q[kept]], ids[v[kept]], score[kept]))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array(np.full(len(columns[0]), leaf, np.int32))],
        ["query_id", "vec_id", "score", "leaf"])


_FOUND = "query_id long, vec_id long, score double, leaf int"


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(placed: DataFrame, queries: DataFrame, tree: Tree, visits: int, k: int) -> DataFrame:
    """The ``k`` nearest of each query among the vectors of the first ``visits`` leaves it visits."""
    held = placed.sparkSession.sparkContext.broadcast(tree)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = held.value
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                lists = [tree.visit(q, visits) for q in _matrix(part.column(1))]
                rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(lists).astype(np.int32)), part.column(0).take(rows),
                     part.column(1).take(rows)], ["leaf", "query_id", "vector"])

    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    parts = small(save(parts, "leaf-sizes"))
    vectors = (placed.join(parts, "leaf")
               .select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
                       F.lit(None).cast("long").alias("query_id"), "vec_id", "vector"))
    visiting = (queries.select("vec_id", "vector").mapInArrow(walk, "leaf int, query_id long, vector array<double>")
                .join(parts, "leaf")
                .select("leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query_id",
                        F.lit(None).cast("long").alias("vec_id"), "vector"))

    # In each part of a leaf its vectors come first; the queries then pass by as a stream.
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors, own = None, [], [], None
        for batch in batches:
            leaf, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            query = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            matrix = _matrix(batch.column(4))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(query) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if key != (leaf[a], part[a]):
                    key, ids, vectors, own = (leaf[a], part[a]), [], [], None
                if not query[a]:
                    ids.append(batch.column(3).slice(a, b - a).to_numpy())
                    vectors.append(matrix[a:b])
                elif ids:
                    own = own or _without_late_copies(np.concatenate(ids), np.concatenate(vectors), k)
                    yield _best(batch.column(2).slice(a, b - a).to_numpy(), matrix[a:b], *own, k, int(leaf[a]))

    found = (vectors.union(visiting).repartition("leaf", "part")
             .sortWithinPartitions("leaf", "part", F.col("query_id").asc_nulls_first(), "vec_id")
             .mapInArrow(compare, _FOUND))
    return _top(found, k)


def _exact(placed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The true ``k`` nearest of a few queries, with their leaves, by comparison with every vector."""
    table = queries.select("vec_id", "vector").toArrow().combine_chunks()
    held = placed.sparkSession.sparkContext.broadcast(
        (table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = held.value
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                own = part.column(0).to_numpy()
                found = _best(ids, queries, own, _matrix(part.column(1)), k, 0)
                order = np.argsort(own)
                at = order[np.searchsorted(own[order], found.column(1).to_numpy())]
                yield pa.RecordBatch.from_arrays(
                    [*found.columns[:3], part.column(2).take(pa.array(at))], found.schema.names)

    return _top(placed.select("vec_id", "vector", "leaf").mapInArrow(compare, _FOUND), k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each query by inner product.

    ``vectors`` and ``queries`` have a unique ``vec_id`` and an ``embedding``.
    A query is not its own neighbour; ties go to the smaller ``vec_id``.
    Vectors that are null, all zero or hold null, NaN or infinite components
    take no part, nor do those of another length than most.  Leaves are
    visited until ``recall`` of the exact neighbours is found for the
    queries used to calibrate.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return (df.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null")
                .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .where(F.exists("vector", lambda x: x != 0)))

    own, asked = usable(vectors), usable(queries)
    length = own.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    own, asked = (x.where(F.size("vector") == length.n) for x in (own, asked))
    sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow().combine_chunks()
    tree = grow(_matrix(sample["vector"].combine_chunks()))
    held = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = held.value.leaf_of(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    placed = save(own.mapInArrow(place, "vec_id long, vector array<double>, leaf int"), "placed-vectors")
    visits = _calibrate(placed, asked, tree, k, recall)
    return _search(placed, asked, tree, visits, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _calibrate(placed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The number of leaves to visit so that ``recall`` of the exact neighbours is found."""
    some = save(queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION), "calibration")
    leaves: dict[int, list[int]] = {}
    for row in _exact(placed, some, k).select("query_id", "leaf").collect():
        leaves.setdefault(row.query_id, []).append(row.leaf)
    depths: list[int] = []
    for row in some.collect():
        place = {leaf: i for i, leaf in enumerate(tree.visit(np.array(row.vector), tree.leaves))}
        depths += [place[x] + 1 for x in leaves.get(row.vec_id, [])]
    return int(np.quantile(depths, recall, method="higher")) if depths else 1


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
