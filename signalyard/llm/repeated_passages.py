"""Removal of word passages that an earlier document has as well.

The corpus is indexed by blocks: each text is cut into blocks of words that
do not overlap, and every block leads to the first document that has it.  A
window of ``size`` words always holds one whole block of any text it occurs
in, so all windows of block length of every document are looked up.

Hits are then extended.  Blocks that follow each other in the document and in
the one they come from form one exact repeat, known without reading the other
text.  Only windows at the ends of such repeats, and beside edits, stay open;
these are compared by hash, over all documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.shingles import windows, words
from signalyard.llm.tables import BROADCAST_ROWS, save, small, text_blocks
from signalyard.sources.tables import read_table

# How many of the most frequent blocks are never shuffled, and the rows of one block that may meet in a task.
FREQUENT = 1_000
TOGETHER = 1_000

_EXTENDED = "kind int, doc_id long, start int, more int, one long, two long"
_REPEAT, _OPEN, _SOURCE = range(3)


def _hashes(data: np.ndarray, offsets: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of ``block`` words from each word on, and each row's first word."""
    _, _, own, first = words(data, offsets, lower=False)
    return windows(own, block).view(np.int64), first


def _blocks(docs: DataFrame, size: int, block: int, step: int, once: bool = False) -> DataFrame:
    """``(doc_id, at, hash)`` of the blocks that start at every ``step``-th word of each document.

    With ``once``, texts that are read together give each block once, for the smallest ``doc_id`` that has it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, data, offsets in text_blocks(batch.column(1)):
                hashes, first = _hashes(data, offsets, block)
                count = np.diff(first)
                row = np.repeat(np.arange(len(count)), count)[:len(hashes)]
                at = np.arange(len(hashes)) - first[row]
                keep = np.flatnonzero((at + block <= count[row]) & (count[row] >= size) & (at % step == 0))
                if once:
                    keep = keep[np.lexsort((ids[row[keep] + start], hashes[keep]))]
                    keep = keep[np.diff(hashes[keep], prepend=~hashes[keep[:1]]) != 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[keep] + start]), pa.array(at[keep].astype(np.int32)), pa.array(hashes[keep])],
                    ["doc_id", "at", "hash"])

    return (docs.select("doc_id", "text").where("doc_id is not null")
            .mapInArrow(cut, "doc_id long, at int, hash long"))


def _hits(docs: DataFrame, size: int, block: int) -> DataFrame:
    """``(doc_id, hash, source, place)``: blocks that an earlier document has, and where the first one has them."""
    def first(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("hash").agg(F.min("doc_id").alias("source"), F.min_by("at", "doc_id").alias("place"))

    every, probes = _blocks(docs, size, block, block), _blocks(docs, size, block, 1).select("doc_id", "hash")
    # Copies that are read together give the index one row, not one each.
    index = _blocks(docs, size, block, block, once=True)
    top = every.agg(F.expr(f"approx_top_k(hash, {FREQUENT}, {8 * FREQUENT})").alias("top")).select(F.explode("top").alias("top"))
    top = F.broadcast(top.where(F.col("top.count") > TOGETHER).select(F.col("top.item").alias("hash")))
    # Frequent blocks are looked up where the texts are; the others meet their index by hash alone, shuffled once.
    frequent = F.broadcast(save(first(index.join(top, "hash", "left_semi")), "frequent-blocks"))
    rest = probes.join(frequent.select("hash"), "hash", "left_anti").join(first(index), "hash")
    return (probes.join(frequent, "hash").union(rest.select("hash", "doc_id", "source", "place"))
            .where("source < doc_id").select("doc_id", "hash", "source", "place"))


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents that have ``marks``, with the list of these."""
    lists = marks.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "source", "place")).alias("marks"))
    # The texts of other documents need not be shuffled.
    ids = small(marks.select("doc_id").distinct())
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").join(lists, "doc_id")


def _extend(marked: DataFrame, size: int, block: int) -> DataFrame:
    """Repeats, open windows and the sources of blocks in open windows, told apart by ``kind``.

    ``start`` and ``more`` give the first window of a repeat and how many follow.  An open window has its two
    hashes; a source is the document that has block ``one``.
    """
    def windows_of(hashes: np.ndarray, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window whether an earlier document has it for sure, whether it stays open; each block's mark."""
        keys, sources, places = marks
        n = len(hashes)
        mark = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = keys[mark] == hashes
        known = hit & (places[mark] >= 0)
        shift = places[mark] - np.arange(n)
        joined = np.zeros(n + block, bool)  # this block and the next follow each other in the source too
        joined[:n - block] = (known[:-block] & known[block:] & (sources[mark[:-block]] == sources[mark[block:]])
                              & (shift[:-block] == shift[block:]))
        count = n + block - size
        sure, held = np.zeros(count, bool), np.zeros(count, bool)
        for back in range(min(block, count)):
            pair = joined[:count - back] if back <= 2 * block - size else (
                joined[:count - back] & joined[block:block + count - back])
            sure[back:] |= pair
        for ahead in range(size - block + 1):
            held |= hit[ahead:ahead + count]
        return sure, held & ~sure, np.where(hit, mark, -1)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, data, offsets in text_blocks(batch.column(1)):
                hashes, first = _hashes(data, offsets, block)
                lists = batch.column(2).slice(start, len(offsets) - 1)
                flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                keys, sources = flat.field(0).to_numpy(), flat.field(1).fill_null(-1).to_numpy()
                places = flat.field(2).fill_null(-1).to_numpy()
                out: list[list[np.ndarray]] = []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.unique(keys[bounds[i]:bounds[i + 1]], return_index=True)
                    at = own[1] + bounds[i]
                    ahead = hashes[a:b - block + 1]
                    sure, unsure, mark = windows_of(ahead, [own[0], sources[at], places[at]])
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], sure, [0]])))
                    runs, left = edge[::2], np.flatnonzero(unsure)
                    near = np.zeros(len(ahead), bool)
                    for step in range(size - block + 1):
                        near[left + step] = True
                    asked = np.unique(mark[near & (mark >= 0)])
                    asked = asked[places[at][asked] >= 0]
                    found = {_REPEAT: (len(runs), ids[start + i], runs, edge[1::2] - runs - 1, 0, 0),
                             _OPEN: (len(left), ids[start + i], left, 0, ahead[left], ahead[left + size - block]),
                             _SOURCE: (len(asked), sources[at][asked], 0, 0, own[0][asked], 0)}
                    out += [[np.broadcast_to(x, n) for x in (kind, *columns)] for kind, (n, *columns) in found.items() if n]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([x[i] for x in out]).astype(t))
                         for i, t in enumerate((np.int32, np.int64, np.int32, np.int32, np.int64, np.int64))],
                        ["kind", "doc_id", "start", "more", "one", "two"])

    return marked.mapInArrow(extend, _EXTENDED)


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """``(doc_id, spans)``: words in windows of ``size`` words that a document with a smaller id has too.

    ``spans`` holds ordered, separate ``(start, end)`` pairs of word numbers.
    """
    block = (size + 1) // 2
    hits = save(_hits(docs, size, block), "hits")
    extended = save(_extend(_with_marks(docs, hits), size, block), "extended")
    sources = (extended.where(F.col("kind") == _SOURCE).select("doc_id", F.col("one").alias("hash")).distinct()
               .withColumns({"source": F.lit(None).cast("long"), "place": F.lit(None).cast("int")}))
    fields = ["doc_id", "start", "one", "two"]
    left = extended.where(F.col("kind") == _OPEN).select(fields)
    others = save(_extend(_with_marks(docs, sources), size, block).where(F.col("kind") == _OPEN).select(fields),
                  "source-windows")
    first = save(left.union(others).groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                 .where("n > 1"), "first-windows")
    # Windows of very many documents are looked up where these are, not brought together.
    often = F.col("n") > TOGETHER
    known = [small(first.where(x).drop("n")) for x in (often, ~often)]
    keys = ["one", "two"]
    found = left.join(known[0], keys).union(left.join(known[0], keys, "left_anti").join(known[1], keys))
    runs = (extended.where(F.col("kind") == _REPEAT).select("doc_id", "start", "more")
            .union(found.where("first < doc_id").select("doc_id", "start", F.lit(0))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(1).to_pylist():
                own: list[dict] = []
                for run in runs:
                    end = run["start"] + run["more"] + size
                    if own and run["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], end)
                    else:
                        own.append({"start": run["start"], "end": end})
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return (runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "more"))))
            .mapInArrow(merge, "doc_id long, spans array<struct<start: int, end: int>>"))


def remove_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Each document without the words of passages that a document with a smaller ``doc_id`` has.

    Words are separated by spaces, tabs and line ends.  A word goes if one of the windows of ``size`` words round
    it also starts in an earlier document; windows are judged on the input.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the words left, joined by single spaces).  ``doc_id`` must be unique; rows where
    it is null stay whole and take no part.  Null and empty texts have no words.
    """
    gone = save(repeated_spans(docs, size), "spans")
    total = gone.agg(F.sum(F.size("spans"))).first()[0] or 0
    joined = docs.select("doc_id", "text").join(F.broadcast(gone) if total <= BROADCAST_ROWS else gone, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1)):
                starts, ends, _, first = words(data, offsets, lower=False)
                keep = np.ones(len(starts), bool)
                for a, spans in zip(first.tolist(), batch.column(2).slice(start, len(offsets) - 1).to_pylist()):
                    for span in spans or ():
                        keep[a + span["start"]:a + span["end"]] = False
                text, kept = data.tobytes(), []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    own = keep[a:b]
                    kept.append(b" ".join([text[x:y] for x, y in zip(starts[a:b][own].tolist(), ends[a:b][own].tolist())]))
                removed = np.append(0, np.cumsum(~keep))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(kept)), pa.array(np.diff(first)),
                     pa.array(removed[first[1:]] - removed[first[:-1]]), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def without_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier document has."""
    cut = remove_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
