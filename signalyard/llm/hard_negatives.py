"""Hard negatives: for an anchor and a similar vector of its class, those of other classes that score nearly as high.

All vectors lie in an R-tree packed by sort-tile-recursive slabs: sorted along
the coordinate of widest spread, cut into slabs of equal size, and each slab
again along its own widest coordinate.  The upper slabs are planned on a
sample of bounded size; every vector is then put into its slab, and each task
packs the tree of the vectors it holds.  The smallest and largest value of
each coordinate in a box bound the inner products of all vectors in it.  A
search opens the box with the highest possible score first, and leaves out
boxes outside the wanted scores or strictly below the k-th best found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.llm.tables import save, small

# Vectors on which the upper slabs are planned and from which first bounds of the k-th score are taken.
SAMPLE = 8_192
# Slabs that a box is cut into, vectors in the lowest boxes, and upper slabs at most.
SLABS = 4
PAGE = 256
TILES = 4_096
# Vectors that one task holds, at least and at most.
HELD = (2_048, 65_536)
_FOUND = "query_id long, part long, vec_id long, score long"
_WINDOWS = "array<struct<part: long, low: long, high: long>>"
_MINED = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long",
          "negative_score": "long"}
_ANY = 2**62


@dataclass
class Boxes:
    """A packed tree.  Box ``i`` spans ``low[i]`` to ``high[i]`` and holds boxes ``below[i]`` or rows ``rows[i]``."""

    low: np.ndarray
    high: np.ndarray
    below: list[list[int]]
    rows: list[tuple[int, int]]

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that a vector in each box can have with ``query``."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return self.low @ up + self.high @ down, self.high @ up + self.low @ down


def pack(vectors: np.ndarray, page: int = PAGE) -> tuple[Boxes, np.ndarray]:
    """The tree over ``vectors``, and the order in which its lowest boxes hold them."""
    order: list[np.ndarray] = []
    tree = Boxes([], [], [], [])
    placed = 0

    def tile(rows: np.ndarray) -> int:
        nonlocal placed
        own, node = vectors[rows], len(tree.below)
        tree.low.append(own.min(0))
        tree.high.append(own.max(0))
        tree.below.append([])
        tree.rows.append((placed, placed + len(rows)))
        if len(rows) <= page:
            order.append(rows)
            placed += len(rows)
        else:
            axis = np.argmax(tree.high[node] - tree.low[node])
            slabs = np.array_split(rows[np.argsort(own[:, axis], kind="stable")], SLABS)
            tree.below[node] = [tile(slab) for slab in slabs]
        return node

    tile(np.arange(len(vectors)))
    return Boxes(np.stack(tree.low), np.stack(tree.high), tree.below, tree.rows), np.concatenate(order)


@dataclass
class Slabs:
    """The upper levels: where each box is cut, along which coordinate."""

    axes: list[int] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    tiles: int = 0

    @classmethod
    def plan(cls, sample: np.ndarray, tiles: int) -> Slabs:
        """Slabs with about ``tiles`` lowest ones, of equally many vectors each."""
        slabs = cls()

        def cut(rows: np.ndarray, tiles: int) -> int:
            if tiles < 2 or len(rows) < 2 * SLABS:
                slabs.tiles += 1
                return -slabs.tiles
            node, own, parts = len(slabs.axes), sample[rows], min(SLABS, tiles)
            axis = int(np.argmax(own.max(0) - own.min(0)))
            parted = np.array_split(rows[np.argsort(own[:, axis], kind="stable")], parts)
            slabs.axes.append(axis)
            slabs.cuts.append(np.array([sample[x[0], axis] for x in parted[1:]]))
            slabs.below.append([])
            slabs.below[node] = [cut(x, -(-tiles // parts)) for x in parted]
            return node

        cut(np.arange(len(sample)), tiles)
        return slabs

    def tile_of(self, vectors: np.ndarray) -> np.ndarray:
        tile = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))] if self.axes else []
        while todo:
            node, rows = todo.pop()
            slab = np.searchsorted(self.cuts[node], vectors[rows, self.axes[node]], "right")
            for i, below in enumerate(self.below[node]):
                own = rows[slab == i]
                if below < 0:
                    tile[own] = -1 - below
                elif len(own):
                    todo.append((below, own))
        return tile


@dataclass
class Held:
    """Vectors with their ids and classes, in the order of their tree."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tree: Boxes

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Held:
        tree, order = pack(vectors)
        return cls(ids[order], labels[order], vectors[order], tree)

    def best(self, query_id: int, label: int, query: np.ndarray, same: bool, k: int,
             windows: list[dict]) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``k`` best ``(-score, id)`` of the query's class, or of all others."""
        lowest, highest = self.tree.bounds(query)
        scores: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def members(box: int) -> tuple[np.ndarray, np.ndarray]:
            if box not in scores:
                rows = slice(*self.tree.rows[box])
                fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != query_id)
                scores[box] = (self.vectors[rows][fits] @ query).astype(np.int64), self.ids[rows][fits]
            return scores[box]

        found = []
        for window in windows:
            low, high = window["low"], window["high"]
            best: list[tuple[int, int]] = []
            queue = [(-min(highest[0], high), 0)]
            while queue:
                score, box = heapq.heappop(queue)
                if -score < low:
                    break
                for below in self.tree.below[box]:
                    if highest[below] >= low and lowest[below] <= high:
                        heapq.heappush(queue, (-min(highest[below], high), below))
                if not self.tree.below[box]:
                    own, ids = members(box)
                    fits = np.flatnonzero((own >= low) & (own <= high))
                    if len(fits):
                        best = heapq.nsmallest(k, best + list(zip((-own[fits]).tolist(), ids[fits].tolist())))
                        if len(best) == k:
                            low = max(low, -best[-1][0])
            found.append(best)
        return found


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Index:
    """All vectors of a table, packed for searches by inner product."""

    def __init__(self, vectors: DataFrame):
        """``vectors``: ``vec_id`` (unique), ``label`` and ``vector`` (whole numbers, equally many each)."""
        spark = vectors.sparkSession
        largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
        rows, most, length = vectors.agg(F.count("*"), largest, F.max(F.size("vector"))).first()
        # Sums of products below 2**53 are exact in floating point, which is faster.
        self.kind = "f8" if (most or 0) ** 2 * (length or 0) < 2**53 else "i8"
        held = int(np.clip(rows // (4 * spark.sparkContext.defaultParallelism), *HELD))
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
        ids, labels, matrix = self._columns(sample.to_batches()[0]) if rows else (np.zeros(0), np.zeros(0), np.zeros((0, 1)))
        slabs = Slabs.plan(matrix, min(TILES, -(-rows // held)))
        self.sample = spark.sparkContext.broadcast(Held.of(ids, labels, matrix) if rows else None)
        planned, kind = spark.sparkContext.broadcast(slabs), self.kind

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    tile = pa.array(planned.value.tile_of(_matrix(batch.column(2), kind)))
                    yield pa.RecordBatch.from_arrays([tile, *batch.columns], ["tile", "vec_id", "label", "vector"])

        self.placed = save(vectors.select("vec_id", "label", "vector").mapInArrow(
            place, "tile int, vec_id long, label long, vector array<long>"), "packed-vectors")
        # Equal vectors share a slab, however many there are; it is dealt to as many tasks as it needs.
        self.parts = small(save(self.placed.groupBy("tile").agg(
            F.ceil(F.count("*") / held).cast("int").alias("parts")), "slab-sizes"))
        self.boxes = spark.sparkContext.broadcast(self._boxes())

    def _columns(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], self.kind)

    def _boxes(self) -> tuple[np.ndarray, Boxes]:
        """The slabs that hold vectors, and the box round each."""
        def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            boxes: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                tiles, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1), "i8")
                for tile in np.unique(tiles).tolist():
                    own = matrix[tiles == tile]
                    low, high = boxes.get(tile, (own[0], own[0]))
                    boxes[tile] = [np.minimum(low, own.min(0)), np.maximum(high, own.max(0))]
            for tile, (low, high) in boxes.items():
                yield pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), pa.array([low]), pa.array([high])],
                                                 ["tile", "low", "high"])

        # One row for each slab: all its vectors' bounds meet in one task, as one row from each task before.
        partial = self.placed.select("tile", "vector").mapInArrow(span, "tile int, low array<long>, high array<long>")
        both = partial.select("tile", F.explode(F.array("low", "high")).alias("vector"))
        rows = both.repartition("tile").mapInArrow(span, "tile int, low array<long>, high array<long>").collect()
        low, high = (np.array([r[i] for r in rows], self.kind).reshape(len(rows), -1) for i in (1, 2))
        return np.array([r[0] for r in rows], np.int32), Boxes(low, high, [], [])

    def search(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """``(query_id, part, vec_id, score, rank)``: the ``k`` best of each query's windows, ties by ``vec_id``.

        ``queries`` have ``vec_id``, ``label``, ``vector`` and ``windows``
        (``part``, ``low``, ``high``).  Found are vectors of the query's own
        class if ``same``, else of all others, never the query itself.
        """
        sample, boxes, kind = self.sample, self.boxes, self.kind
        query = "vec_id long, label long, vector array<long>, windows " + _WINDOWS

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles, box = boxes.value
                matrix, out = _matrix(batch.column(2), kind), []
                lists = batch.column(3).to_pylist()
                for i, (own, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                    # The k-th best of some vectors is a lower bound of the k-th best of all.
                    known = sample.value.best(own, label, matrix[i], same, k, lists[i])
                    for window, best in zip(lists[i], known):
                        if len(best) == k:
                            window["low"] = max(window["low"], -best[-1][0])
                    lowest, highest = box.bounds(matrix[i])
                    low, high = min(w["low"] for w in lists[i]), max(w["high"] for w in lists[i])
                    hit = tiles[(highest >= low) & (lowest <= high)]
                    out.append((np.full(len(hit), i), hit))
                if out:
                    rows, hit = (np.concatenate(x) for x in zip(*out))
                    windows = pa.array(lists, batch.column(3).type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hit.astype(np.int32)), *(x.take(pa.array(rows)) for x in (*batch.columns[:3], windows))],
                        ["tile", *batch.schema.names])

        asked = (queries.where(F.size("windows") > 0).select("vec_id", "label", "vector", "windows")
                 .mapInArrow(route, "tile int, " + query).join(self.parts, "tile")
                 .select("tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "label",
                         "vector", "windows"))
        vectors = self.placed.join(self.parts, "tile").select(
            "tile", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "label", "vector",
            F.lit(None).cast(_WINDOWS).alias("windows"))

        # A task's vectors come first; the queries then pass by as a stream.
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, parts, held = None, [], None
            for batch in batches:
                tile, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                asks = batch.column(5).is_valid().to_numpy(zero_copy_only=False)
                ids, labels, matrix = batch.column(2).to_numpy(), batch.column(3).to_numpy(), _matrix(batch.column(4), kind)
                cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0) | np.diff(asks)) + 1
                for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                    if a == b:
                        continue
                    if key != (tile[a], part[a]):
                        key, parts, held = (tile[a], part[a]), [], None
                    if not asks[a]:
                        parts.append((ids[a:b], labels[a:b], matrix[a:b]))
                        continue
                    if not parts and held is None:
                        continue
                    if held is None:
                        held, parts = Held.of(*(np.concatenate(x) for x in zip(*parts))), []
                    rows = []
                    for i, windows in enumerate(batch.column(5).slice(a, b - a).to_pylist(), a):
                        for window, best in zip(windows, held.best(ids[i], labels[i], matrix[i], same, k, windows)):
                            rows += [(ids[i], window["part"], vec_id, -score) for score, vec_id in best]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["query_id", "part", "vec_id", "score"])

        found = (vectors.union(asked).repartition("tile", "part")
                 .sortWithinPartitions("tile", "part", F.col("windows").isNotNull())
                 .mapInArrow(compare, _FOUND))
        return _top(found, k)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a vector of finite components, these as whole numbers."""
    vector = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
            .where("vec_id is not null and label is not null and vector is not null")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))))


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: int = 256) -> DataFrame:
    """Hard negatives for each of the anchors' best positives.

    ``vectors`` have a unique ``vec_id``, an ``embedding`` and a ``label``;
    ``anchors`` is the condition that makes a row an anchor.  Components are
    multiplied by ``scale`` and rounded down, so that scores (inner products)
    are exact.  An anchor's positives are the ``positives`` best other rows of
    its label.  Negatives have another label and score at least ``percent`` of
    the positive, but not more; the ``negatives`` best are returned.  Ties go
    to the smaller ``vec_id``.  Rows without id, label or vector, with null,
    NaN or infinite components, or of another length than most take no part.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    own = _usable(vectors, scale)
    length = own.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in _MINED.items()))
    own = save(own.where(F.size("vector") == length.n), "whole-vectors")
    index = Index(own)
    asked = own.where(anchors)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    alike = save(index.search(asked.withColumn("windows", everything), True, positives)
                 .select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), "positives")
    least = F.ceil(F.col("positive_score").cast("decimal(20)") * percent / 100)
    windows = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("part"), least.cast("long").alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    found = index.search(asked.join(windows, "vec_id"), False, negatives)
    return (found.select(F.col("query_id").alias("anchor_id"), F.col("part").alias("positive_id"),
                         F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(alike, ["anchor_id", "positive_id"])
            .select(*_MINED))
