"""Benchmark items that occur in documents, also with other names and numbers.

Texts become templates: numbers, names (capitalised words) and units after
numbers give way to typed placeholders.  Windows of template words are joined
by hash.  Along one alignment of an item with a document, each value that a
placeholder stood for must map to one value of the document and back; a
re-worded question with new parameters passes, a chance match does not.

Which words are names shows by their capitals only.  Windows of the words as
they stand, whatever their case, are joined as well, so that a copy in
capitals or in small letters is found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.shingles import _VALUES, mix, powers, windows
from signalyard.llm.tables import save, small, small_batches, text_blocks
from signalyard.sources.tables import read_table

# Units that are placeholders when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "foot", "yards", "miles", "mile", "g", "mg", "kg",
         "grams", "pounds", "lb", "lbs", "ounces", "oz", "tons", "ml", "l", "litres", "liters", "gallons", "s", "ms",
         "seconds", "minutes", "min", "hours", "hour", "h", "days", "day", "weeks", "months", "years", "year",
         "percent", "dollars", "dollar", "cents", "euros", "euro", "degrees", "mph", "kmh", "watts", "volts")
# Window hashes of benchmark items held by each task at a time, 8 bytes each.
HELD_WINDOWS = 4_000_000

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0x1357, 0x2468, 0x3579))
# Keeps windows of plain words apart from templates without placeholders.
_PLAIN = np.uint64(0x5BD1E995A3C59AC3)
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of all words, and each row's first word."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside, digit = _WORD[data], _DIGIT[data]
    # A point or comma between two digits is part of a number.
    inside[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def _templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, template hashes and placeholder flags of all words, and each row's first word."""
    starts, ends, hashes, rows = _words(data, offsets)
    if not len(starts):
        return starts, ends, hashes, np.zeros(0, bool), rows
    first = data[starts]
    number = _DIGIT[first]
    # Capitals of ASCII, and of Latin-1 as UTF-8 writes them.
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(hashes[1:], _unit_hashes())
    hashes = np.where(unit, _UNIT, np.where(number, _NUMBER, np.where(name, _NAME, hashes)))
    return starts, ends, hashes, number | name | unit, rows


def _unit_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.append(np.flatnonzero(text == 32), len(text))
    starts = np.append(0, ends[:-1] + 1)
    up, down = powers(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[text] * up[:len(text)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_windows(texts: DataFrame, key: str, size: int, only: np.ndarray | None = None) -> DataFrame:
    """``(key, plain, at, window, values)``: hashed windows of ``size`` words, as templates and as plain words.

    ``values`` are the words behind the placeholders, lower-cased.  Templates
    in which fewer than half of the words are literal are left out; plain
    windows have all words, without regard to case, and no values.  A text
    shorter than ``size`` words has no window.  With ``only`` (sorted
    hashes), other windows are left out as well.
    """
    held = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def inside(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's row, and whether it ends in that row and is wanted."""
        row = np.searchsorted(first, np.arange(len(found)), "right") - 1
        keep = np.arange(len(found)) + size <= first[row + 1]
        if held is not None:
            near = np.minimum(np.searchsorted(held.value, found), len(held.value) - 1)
            keep &= held.value[near] == found
        return row, keep

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1)):
                def rows(plain: bool, found: np.ndarray, row: np.ndarray, first: np.ndarray, at: np.ndarray,
                         values: list[list[str]], start: int = start) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row[at] + start)), pa.array(np.full(len(at), plain)),
                         pa.array(at - first[row[at]]), pa.array(found[at].view(np.int64)),
                         pa.array(values, pa.list_(pa.string()))], [key, "plain", "at", "window", "values"])

                starts, ends, hashes, slot, first = _templates(data, offsets)
                found = windows(hashes, size)
                row, keep = inside(found, first)
                slots = np.concatenate([[0], np.cumsum(slot)])
                at = np.flatnonzero(keep & (2 * (slots[size:] - slots[:-size])[:len(found)] <= size))
                yield rows(False, found, row, first, at, [
                    [data[starts[j]:ends[j]].tobytes().decode("utf-8", "replace").lower()
                     for j in range(i, i + size) if slot[j]] for i in at.tolist()])

                # The same rows as one block, whose length in bytes may differ.
                folded = batch.column(2).slice(start, len(offsets) - 1)
                *_, hashes, first = _words(*next(text_blocks(folded, 1 << 40))[1:])
                found = windows(hashes, size) ^ _PLAIN
                row, keep = inside(found, first)
                at = np.flatnonzero(keep)
                yield rows(True, found, row, first, at, [[]] * len(at))

    # By way of capitals, letters that have several small forms or none of their own become equal too.
    return texts.select(key, "text", F.lower(F.upper("text")).alias("folded")).mapInArrow(
        cut, f"{key} long, plain boolean, at long, window long, values array<string>")


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 8, share: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  An item is contained when ``share`` or more of its template
    windows occur in the document with consistent values, or as many of its
    windows of plain words in any case.  ``matched`` and ``total`` count
    templates where these suffice, else plain windows.  ``same_values`` tells
    whether the matched windows hold the item's own values.  Null and empty
    texts, and those shorter than a window, match nothing; rows with a null
    id are left out, and rows that repeat an id count as one text.
    """
    own = save(text_windows(items.where("item_id is not null"), "item_id", size), "item-windows")
    totals = own.groupBy("item_id", "plain").agg(F.countDistinct("at").alias("total"))
    # The items' windows are read in parts of a fixed size, one scan of the documents for each.
    parts = -(-own.count() // HELD_WINDOWS)
    hits = None
    for part in range(parts):
        table = own.select("window").distinct().where(F.pmod("window", F.lit(parts)) == part).toArrow()
        held = np.sort(table["window"].to_numpy().view(np.uint64))
        if len(held):
            found = text_windows(docs.where("doc_id is not null"), "doc_id", size, held)
            hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = text_windows(docs.limit(0), "doc_id", size)
    pairs = hits.join(small(own.withColumnsRenamed({"at": "item_at", "values": "item_values"})), ["plain", "window"])
    aligned = (pairs.withColumn("shift", F.col("at") - F.col("item_at"))
               .groupBy("doc_id", "item_id", "plain", "shift")
               .agg(F.collect_set("item_at").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("values", "item_values")))).alias("map")))
    one_to_one = ((F.size(F.array_distinct("map.values")) == F.size("map"))
                  & (F.size(F.array_distinct("map.item_values")) == F.size("map")))
    return (aligned.where(one_to_one)
            .groupBy("doc_id", "item_id", "plain")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("matched"),
                 F.bool_and(F.forall("map", lambda x: x["values"] == x["item_values"])).alias("same_values"))
            .join(small(totals), ["item_id", "plain"])
            .where(F.col("matched") >= share * F.col("total"))
            .groupBy("doc_id", "item_id")
            .agg(F.min(F.struct("plain", "matched", "total", "same_values")).alias("best"))
            .select("doc_id", "item_id", "best.matched", "best.total", "best.same_values"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, one row for each pair."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    small_batches(spark)
    leaks = find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(small(save(leaks, "leaking-documents")), "doc_id", "left_anti").select(docs.columns)
