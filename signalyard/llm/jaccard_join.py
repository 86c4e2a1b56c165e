"""Exact Jaccard join of documents on word shingles, by pivots and regions.

Jaccard distance is a metric.  Unrelated texts lie at the largest distance
from each other, so whole documents would be poor pivots: nothing could be
ruled out by them.  The pivots are therefore single shingles, from the rarest
to the most common.  A document lies nearest to the pivots that it holds, and
its home region is that of its rarest one.  Two documents within distance
``1 - t`` differ in so few shingles that, by the triangle inequality, one of
the ``n - ceil(t * n) + 1`` rarest shingles of each is shared; a document is
replicated to the regions in this window, and no linked pair is missed.

A large region is joined again by a pivot of its own, a document from the middle
of its group of near copies.  All others are compared with it on their whole
texts, and most regions then hold one component.  The others are parted into
rings by the distance from the pivot, as wide as a link is long: a document is
replicated to the neighbouring rings only.  A ring is joined in blocks that
yield links between components, never all pairs.

All links of a document lie in its component.  They are counted there, block
against block, and only the counts leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.components import components
from signalyard.llm.shingles import shingle_sets
from signalyard.llm.tables import save, small, small_batches, text_blocks
from signalyard.sources.tables import read_table

# Shared shingles whose ranks every executor holds, 9 bytes each.
RANKED_SHINGLES = 3_000_000
# Regions of up to so many documents compare all their pairs at once.
SMALL_REGION = 40
# Documents compared with one pivot by one task.
BLOCK = 2_000
# Documents of a ring or a component that a task holds at a time.
HELD = 500


def _window(n: int, per_mille: int) -> int:
    """Number of rarest shingles of which a linked document shares one."""
    return n - -(-n * per_mille // 1000) + 1


def _sketches(docs: DataFrame, size: int, per_mille: int) -> DataFrame:
    """Each document's set size, digest of its set, and its lowest shingle hashes."""
    share = min(1.0, 1.7 * (1 - per_mille / 1000) + 0.02)
    bound = np.uint64(int(share * (2**64 - 1)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, size)
                low = [s[:max(_window(len(s), per_mille), int(np.searchsorted(s, bound)))] if len(s) else s
                       for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0] + [len(x) for x in low]), pa.int32()),
                        pa.array(np.concatenate(low).view(np.int64), pa.int64())),
                ], ["doc_id", "n", "digest", "low"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n long, digest binary, low array<long>")


def _ranks(low: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Shingles of several documents with the magnitude of their number, and whether these are all.

    If there are more than fit the stated size, those of the fewest
    documents are left out; they then rank as the rare ones, which makes
    regions larger but loses no link.
    """
    counts = save(low.select(F.explode("low").alias("s")).groupBy("s").count().where("count > 1")
                  .select("s", F.log2("count").cast("int").cast("tinyint").alias("level")), "shingle-counts")
    per_level = {r.level: r.n for r in counts.groupBy("level").agg(F.count("*").alias("n")).collect()}
    least, total = 64, 0
    for level in sorted(per_level, reverse=True):
        if total + per_level[level] > RANKED_SHINGLES:
            break
        least, total = level, total + per_level[level]
    table = counts.where(F.col("level") >= least).toArrow()
    keys = table["s"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["level"].to_numpy()[order].astype(np.uint8), least <= min(per_level, default=64)


def _regions(low: DataFrame, per_mille: int) -> DataFrame:
    """``(region, doc_id, n)``: each document in the regions of its window of pivots."""
    spark = low.sparkSession
    keys, levels, complete = _ranks(low)
    ranked = spark.sparkContext.broadcast((keys, levels))
    share = min(1.0, 1.7 * (1 - per_mille / 1000) + 0.02)
    bound = np.uint64(int(share * (2**64 - 1)))

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, levels = ranked.value
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy().view(np.uint64)
            pivots, rows = [], []
            for i, n in enumerate(batch.column(1).to_pylist()):
                own = values[ends[i]:ends[i + 1]]
                rank = np.zeros(len(own), np.uint64)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    rank = np.where(keys[at] == own, levels[at], 0).astype(np.uint64)
                # Above the bound not every document lists its shingles, so these come last for all.
                rank[own >= bound] = 63
                order = np.argsort((rank << np.uint64(58)) | (own >> np.uint64(6)), kind="stable")
                order = order[:_window(n, per_mille)]
                if complete:  # an unranked shingle is in one document only
                    order = order[(rank[order] > 0)]
                pivots.append(own[order])
                rows.append(np.full(len(order), i))
            if pivots:
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pivots).view(np.int64)), batch.column(0).take(rows),
                     batch.column(1).take(rows)], ["region", "doc_id", "n"])

    return low.select("doc_id", "n", "low").mapInArrow(window, "region long, doc_id long, n long")


def _compare(pairs: DataFrame, docs: DataFrame, size: int, per_mille: int) -> DataFrame:
    """``(a, b, distance, linked)`` for pairs of documents, on the sets of their whole texts.

    The texts of a pivot ``a`` and of those compared with it meet in one
    sorted run that is read as a stream; a pivot of very many documents is
    dealt to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = save(docs.select("doc_id", "text").join(small(ids), "doc_id", "left_semi"), "pair-texts")
    pivots = (parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
              .join(texts, F.col("a") == F.col("doc_id")).select("a", "part", F.lit(None).cast("long").alias("b"), "text"))
    others = (pairs.join(small(parts.where("parts > 1")), "a", "left")
              .withColumn("part", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).cast("int"))
              .join(texts, F.col("b") == F.col("doc_id")).select("a", "part", "b", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, held = None, []
        for batch in batches:
            out = []
            a, b = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, data, offsets in text_blocks(batch.column(3)):
                for i, own in enumerate(shingle_sets(data, offsets, size), first):
                    if b[i] is None:
                        held = held + [own] if pivot == a[i] else [own]
                        pivot = a[i]
                        continue
                    best = (1.0, False)
                    for other in held:
                        both = len(own) + len(other)
                        shared = both - len(np.union1d(own, other))
                        if both > shared:
                            best = min(best, (1 - shared / (both - shared),
                                              1000 * shared >= per_mille * (both - shared)))
                    out.append((a[i], b[i], *best))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("a", "b", "distance", "linked"), x)) for x in out],
                pa.schema([("a", pa.int64()), ("b", pa.int64()), ("distance", pa.float64()), ("linked", pa.bool_())]))

    return (pivots.union(others).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long, distance double, linked boolean"))


def _join_rings(members: DataFrame, docs: DataFrame, size: int, per_mille: int) -> DataFrame:
    """``(a, b)``: a link of each document with every other component that it is linked with.

    ``members`` has ``pivot``, ``ring``, ``doc_id`` and ``component``.  The
    documents of a ring are held in blocks; those of the same and the
    neighbouring rings pass by and are compared with a whole block at once.
    """
    texts = save(docs.select("doc_id", "text").join(small(members.select("doc_id").distinct()), "doc_id", "left_semi"),
                 "open-texts")
    blocks = small(members.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / HELD).cast("int").alias("blocks")))
    held = (members.join(blocks, ["pivot", "ring"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn("passing", F.lit(False)))
    passing = (members.withColumn("ring", F.explode(F.array(*(F.col("ring") + i for i in (-1, 0, 1)))))
               .join(blocks, ["pivot", "ring"])
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("passing", F.lit(True)))
    keys = ["pivot", "ring", "block", "passing"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, index = None, [], [], None
        for batch in batches:
            links: list[tuple[int, int]] = []
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(6))))
            for first, data, offsets in text_blocks(batch.column(6)):
                for (*now, passes, doc, component), own in zip(rows[first:], shingle_sets(data, offsets, size)):
                    if key != now:
                        key, ids, sets, index = now, [], [], None
                    if not passes:
                        ids.append((doc, component))
                        sets.append(own)
                        continue
                    if index is None:
                        index = *_index(sets), np.array(ids)
                    links += _linked(doc, component, own, *index, per_mille)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (held.unionByName(passing).join(texts, "doc_id").select(*keys, "doc_id", "component", "text")
            .repartition("pivot", "ring", "block").sortWithinPartitions(*keys)
            .mapInArrow(join, "a long, b long"))


def _near(own: np.ndarray, tokens: np.ndarray, owners: np.ndarray, lengths: np.ndarray, per_mille: int) -> np.ndarray:
    """Which documents of a block are linked with the set ``own``, read from the block's index of shingles."""
    shared = np.zeros(len(lengths), np.int64)
    for a in range(0, len(own), 1000):
        low, high = (np.searchsorted(tokens, own[a:a + 1000], side) for side in ("left", "right"))
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        shared += np.bincount(owners[at], minlength=len(lengths))
    return 1000 * shared >= per_mille * (len(own) + lengths - shared)


def _linked(doc: int, component: int, own: np.ndarray, tokens: np.ndarray, owners: np.ndarray, lengths: np.ndarray,
            ids: np.ndarray, per_mille: int) -> list[tuple[int, int]]:
    """One link of ``doc`` with each other component of a block."""
    near = _near(own, tokens, owners, lengths, per_mille) & (ids[:, 1] != component)
    _, first = np.unique(ids[near, 1], return_index=True)
    return [(doc, int(x)) for x in ids[near, 0][first]]


def _index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of a block in order, whose they are, and the sizes of the sets."""
    lengths = np.array([len(x) for x in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    return tokens[order], np.repeat(np.arange(len(sets)), lengths)[order], lengths


def _count_links(members: DataFrame, docs: DataFrame, size: int, per_mille: int) -> DataFrame:
    """``(point, links)``: the number of documents with another set that each of ``members`` is linked with.

    ``members`` has ``component``, ``doc_id`` and ``weight``, the number of
    documents that it stands for.  The documents of a block are held and
    compared with each other; those of later blocks of the component pass by.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / HELD).cast("int").alias("blocks"))
    dealt = (members.join(small(blocks), "component")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("own"))))
             .select("component", "block", (F.col("block") < F.col("own")).alias("passing"), "doc_id", "weight"))
    dealt = save(dealt, "dealt-members")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, weights, sets, index, links = None, [], [], [], None, 0

        def close() -> tuple[list[int], np.ndarray]:
            """The links of the held documents, with each other too."""
            own = index or _index(sets)
            among = [int(np.array(weights)[_near(x, *own, per_mille) & (np.array(ids) != i)].sum())
                     for i, x in zip(ids, sets)]
            return ids, links + np.array(among)

        def rows(found: list[int], n: np.ndarray | list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["point", "links"])

        for batch in batches:
            passed, numbers = [], []
            columns = list(zip(*(batch.column(i).to_pylist() for i in range(5))))
            for first, data, offsets in text_blocks(batch.column(5)):
                for (*now, passes, doc, weight), own in zip(columns[first:], shingle_sets(data, offsets, size)):
                    if key != now:
                        if sets:
                            yield rows(*close())
                        key, ids, weights, sets, index, links = now, [], [], [], None, 0
                    if not passes:
                        ids.append(doc)
                        weights.append(weight)
                        sets.append(own)
                    elif sets:
                        if index is None:
                            index = _index(sets)
                        near = _near(own, *index, per_mille) & (np.array(ids) != doc)
                        links = links + near * weight
                        passed.append(doc)
                        numbers.append(int(np.array(weights)[near].sum()))
            yield rows(passed, numbers)
        if sets:
            yield rows(*close())

    keys = ["component", "block", "passing"]
    return (docs.select("doc_id", "text").join(small(dealt), "doc_id").select(*keys, "doc_id", "weight", "text")
            .repartition("component", "block").sortWithinPartitions(*keys)
            .mapInArrow(count, "point long, links long").groupBy("point").agg(F.sum("links").alias("links")))


def _components(docs: DataFrame, size: int, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all rows, sets that several documents have, and ``(node, component)`` of linked documents."""
    spark = docs.sparkSession
    per_mille = round(similarity * 1000)
    sketches = save(_sketches(docs, size, per_mille), "sketches")
    # Documents with the same set are one point: the smallest id stands for them.
    known = sketches.where("doc_id is not null and digest is not null")
    copies = (known.groupBy("digest").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies"),
                                            F.count_distinct("doc_id").alias("weight"))
              .where("copies > 1"))
    copies = small(save(copies, "copies"))
    equal = known.select("doc_id", "digest").join(copies, "digest").select(
        F.col("doc_id").alias("a"), F.col("head").alias("b"))
    points = known.join(copies, "digest", "left").where("head is null or head = doc_id").select("doc_id", "n", "low")

    regions = save(_regions(points, per_mille), "regions")
    # The documents whose pivots most others share lie in the middle of a group of near copies.
    sizes = regions.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    regions = save(regions.join(sizes, "region"), "shared-regions")
    weights = regions.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    regions = regions.join(small(weights), "doc_id")
    middle = F.max(F.struct("weight", (-F.col("doc_id")).alias("id")))
    regions = regions.join(regions.groupBy("region").agg((-middle["id"]).alias("pivot")), "region")
    regions = save(regions.select("region", "size", "pivot", "doc_id", "n"), "centred-regions")
    large = F.col("size") > SMALL_REGION
    to_pivot = regions.where(large & (F.col("doc_id") != F.col("pivot"))).select(
        F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    few = regions.where(~large)
    in_few = (few.join(few.select("region", F.col("doc_id").alias("b"), F.col("n").alias("m")), "region")
              .where("doc_id < b").where(1000 * F.least("n", "m") >= per_mille * F.greatest("n", "m"))
              .select(F.col("doc_id").alias("a"), "b"))
    compared = save(_compare(save(to_pivot.union(in_few).distinct(), "pairs"), docs, size, per_mille), "compared")
    edges = compared.where("linked").select("a", "b")
    labels = save(components(edges), "labels")

    # What is still open: regions of several components, joined ring by ring round their pivot.
    rest = (regions.where(large & (F.col("doc_id") != F.col("pivot"))).select("region", "pivot", "doc_id")
            .join(small(labels), F.col("doc_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    apart = rest.groupBy("region").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 < c1")
    rest = rest.join(apart, "region", "left_semi").select("pivot", "doc_id", "component").distinct()
    reach = max(1 - per_mille / 1000, 1e-9)
    distances = compared.select(F.col("a").alias("pivot"), F.col("b").alias("doc_id"), "distance")
    rest = save(rest.join(small(distances), ["pivot", "doc_id"])
                .withColumn("ring", F.floor(F.col("distance") / reach)).drop("distance"), "open-documents")
    if not rest.isEmpty():
        edges = edges.union(save(_join_rings(rest, docs, size, per_mille), "ring-links"))

    edges = edges.union(equal.where("a <> b"))
    return sketches, copies, save(components(edges), "components")


def link_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``links`` and ``component_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Two
    documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is ``similarity`` (in thousandths) or more.  The
    component is the smallest ``doc_id`` reachable by links, and ``links`` the
    number of documents linked with this one.  Null and empty texts have no
    shingles and no links.  Rows that repeat a ``doc_id`` are one document with
    several texts: a link of any of them counts, once for each text.  A row
    with a null ``doc_id`` is linked with nothing.
    """
    sketches, copies, found = _components(docs, size, similarity)
    # Documents with the same set are linked with each other, and with the same others.
    heads = copies.select("digest", "head", "weight")
    same = heads.groupBy("head").agg(F.max("weight").alias("weight"))
    members = (found.join(small(same), F.col("node") == F.col("head"), "left")
               .select("component", F.col("node").alias("doc_id"), F.coalesce("weight", F.lit(1)).alias("weight")))
    copied = sketches.where("doc_id is not null").join(small(heads), "digest").where("doc_id <> head").select("doc_id")
    members = members.join(small(copied.distinct()), "doc_id", "left_anti")
    links = save(_count_links(members, docs, size, round(similarity * 1000)), "links")
    rows = (sketches.select("doc_id", "digest", F.col("n").alias("n_shingles")).join(small(heads), "digest", "left")
            .withColumn("point", F.when(F.col("doc_id").isNotNull(), F.coalesce("head", "doc_id"))))
    return (rows.join(small(links), "point", "left").join(small(found), F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("point").isNull(), 0).otherwise(
                        F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("links"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose four-word shingles agree to 85 %, by component."""
    return link_documents(read_table(spark, root, "documents"), 4, 0.85).select(
        "doc_id", "n_shingles", "component_id", "links")


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest id stays."""
    small_batches(spark)
    _, _, found = _components(docs, 5, 0.8)
    drop = found.where("component <> node").select(F.col("node").alias("doc_id"))
    return docs.join(small(drop.distinct()), "doc_id", "left_anti").select(docs.columns)
