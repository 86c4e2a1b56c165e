"""Removal of byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: of its windows of half that
length the one with the smallest hash, the leftmost on ties.  Equal strings
have equal anchors at the same place.  Neighbouring starts with the same
anchor form a run, about one for a quarter of ``length`` bytes of text.

Runs meet by the hash of their anchor.  A run whose whole stretch of text
occurs again is repeated throughout.  Where the same anchor stands in
different stretches (at the border of a shared passage, beside an edit), one
text of each kind is compared start by start: in one task where these are few,
else by counting the hashes of all their strings.  The work thus follows the
length of the corpus, however many copies a passage has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.shingles import mix, powers
from signalyard.llm.tables import BROADCAST_ROWS, save, small, text_blocks
from signalyard.sources.tables import read_table

_VALUES = np.random.Generator(np.random.PCG64(771)).integers(1, 2**64, (2, 256), np.uint64)
# Stretches of text around one anchor that a task compares by itself.
GROUP = 1_000
_PIECE = 1 << 21


def _prefix_sums(data: np.ndarray, which: int) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[which][data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def _anchors(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive keys, the leftmost on ties."""
    n = len(keys)
    # The position in the low bits breaks ties; a piece of text is shorter than 2**24 bytes.
    keys = (keys & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.uint64(2**64 - 1))
    padded[:n] = keys
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    return (best & np.uint64(0xFFFFFF)).astype(np.int64)


def _runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of further starts, anchor hash and two hashes of the stretch of each run."""
    half = length // 2
    width = length - half + 1
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = _prefix_sums(data, 0)
    at = np.arange(n - half + 1)
    seeds = mix((sums[half:] - sums[:-half]) * powers(n + 1)[1][:n - half + 1])
    anchors = _anchors(seeds, width)
    row = np.searchsorted(offsets, at[:len(anchors)], "right") - 1
    valid = at[:len(anchors)] + length <= offsets[row + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new & valid)
    stop = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    other = _prefix_sums(data, 1)
    one, two = _hashes(sums, first, stop + length), _hashes(other, first, stop + length)
    place = (anchors[first] - first).astype(np.uint64)
    return row[first], first, stop - first, seeds[anchors[first]], one + place, two


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1)):
                # A very long text is cut into pieces that overlap by all but one byte of a string.
                for a in range(0, max(1, len(data) - length + 1), _PIECE):
                    piece = data[a:a + _PIECE + length - 1]
                    borders = np.clip(offsets - a, 0, len(piece)) if len(data) > len(piece) else offsets
                    row, first, more, seed, one, two = _runs_of(piece, borders, length)
                    if len(row):
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(row + start)), pa.array(first + a - offsets[row]),
                            pa.array(more.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (seed, one, two)),
                        ], ["doc_id", "first", "more", "seed", "one", "two"])

    return (docs.select("doc_id", "text").where("doc_id is not null")
            .mapInArrow(find, "doc_id long, first long, more int, seed long, one long, two long"))


def _stretches(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The text of each of ``runs`` (columns as given, and ``text`` in bytes)."""
    fields = ["first", "more", "seed", "single"]
    per_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("runs"))
    ids = small(runs.select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").join(per_doc, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(start, len(offsets) - 1)
                flat = lists.flatten()
                first, more = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                at = offsets[row] + first
                text = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), *(flat.field(i) for i in range(4)),
                     pa.array([text[a:b] for a, b in zip(at.tolist(), (at + more + length).tolist())], pa.binary())],
                    ["doc_id", *fields, "text"])

    return texts.mapInArrow(cut, "doc_id long, first long, more int, seed long, single boolean, text binary")


def _strings(texts: list[bytes], more: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, place in it and two hashes of every string that starts in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = more.astype(np.int64) + 1
    bases = np.concatenate([[0], np.cumsum(counts + length - 1)[:-1]])
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(bases, counts) + step
    one, two = (np.zeros(len(starts), np.uint64) for _ in range(2))
    # Hashes are taken stretch by stretch in pieces, to keep the tables of powers small.
    for a in range(0, len(texts), 1000):
        lo, hi = bases[a], bases[a + 1000] if a + 1000 < len(texts) else len(data)
        own = slice(*np.searchsorted(starts, [lo, hi]))
        for which, out in ((0, one), (1, two)):
            out[own] = _hashes(_prefix_sums(data[lo:hi], which), starts[own] - lo, starts[own] - lo + length)
    return np.repeat(np.arange(len(texts)), counts), step, one, two


def _count_strings(stretches: DataFrame, length: int) -> DataFrame:
    """As :func:`_compare`, for anchors of any number of stretches: no task needs all of one anchor's."""
    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                owner, step, one, two = _strings(part.column(5).to_pylist(), part.column(2).to_numpy(), length)
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), pa.array(part.column(1).to_numpy()[owner] + step),
                     part.column(4).take(rows), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    ["doc_id", "first", "single", "one", "two"])

    strings = save(stretches.mapInArrow(
        list_strings, "doc_id long, first long, single boolean, one long, two long"), "strings")
    keys = ["one", "two"]
    repeated = save(strings.groupBy(keys).count().where("count > 1"), "repeated-strings")
    # The few strings of very many copies are looked up where the copies are, not brought together.
    often = small(repeated.where(F.col("count") > GROUP).select(keys))
    rest = small(repeated.where(F.col("count") <= GROUP).select(keys))
    own = strings.where("single")
    found = own.join(often, keys, "left_semi").union(
        own.join(often, keys, "left_anti").join(rest, keys, "left_semi"))
    return found.select("doc_id", "first", F.lit(0).alias("more"))


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """``(doc_id, first, more)``: starts whose string occurs in another stretch with the same anchor."""
    def repeated(group: list[tuple]) -> Iterator[tuple]:
        owner, step, keys, other = _strings([x[3] for x in group], np.array([x[2] for x in group]), length)
        keys ^= other * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        hit = np.zeros(len(keys), bool)
        hit[order[1:][same]] = True
        hit[order[:-1][same]] = True
        single = np.array([x[4] for x in group])
        hit &= single[owner]
        on = np.flatnonzero(hit)
        if len(on):
            breaks = np.flatnonzero((np.diff(on) != 1) | (np.diff(owner[on]) != 0)) + 1
            for a, b in zip(np.append(0, breaks), np.append(breaks, len(on))):
                x = group[owner[on[a]]]
                yield x[0], x[1] + int(step[on[a]]), int(b - a - 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("more", pa.int32())])

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t.type) for i, t in enumerate(schema)], schema=schema)

        key, group, out = None, [], []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(6)]
            for doc, first, more, seed, single, text in zip(*columns):
                if key != seed:
                    if len(group) > 1:
                        out.extend(repeated(group))
                    key, group = seed, []
                group.append((doc, first, more, text, single))
            if out:
                yield emit(out)
                out = []
        if len(group) > 1:
            out.extend(repeated(group))
        yield emit(out)

    return (stretches.repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(compare, "doc_id long, first long, more int"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, spans)``: the bytes covered by strings that also start elsewhere.

    Texts are taken as UTF-8; a string is never matched across documents,
    but may repeat within one.  ``spans`` holds ordered, separate
    ``(start, end)`` pairs.  Documents without any, null and short texts have
    no row.  ``doc_id`` must be unique; rows where it is null are left out.
    """
    runs = save(_runs(docs, length), "runs")
    shared = runs.groupBy("seed").count().where("count > 1").select("seed")
    runs = save(runs.join(shared, "seed", "left_semi"), "shared-runs")
    kinds = save(runs.groupBy("seed", "one", "two").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "more")).alias("at")), "stretches")
    mixed = (kinds.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
             .select("seed", (F.col("kinds") > GROUP).alias("many")))
    whole = runs.join(kinds.where("copies > 1").select("seed", "one", "two"), ["seed", "one", "two"], "left_semi")
    to_compare = save(kinds.join(mixed, "seed").select(
        "at.*", "seed", "many", (F.col("copies") == 1).alias("single")), "mixed")
    found = whole.select("doc_id", "first", "more").union(
        _compare(_stretches(docs, to_compare.where("not many"), length), length))
    many = to_compare.where("many")
    if not many.isEmpty():
        found = found.union(_count_strings(_stretches(docs, many, length), length))
    starts = F.array_sort(F.collect_list(F.struct("first", "more")))

    # Neighbouring and overlapping runs of starts join into spans.
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(1).to_pylist():
                own: list[dict] = []
                for run in runs:
                    start, end = run["first"], run["first"] + run["more"] + length
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], end)
                    else:
                        own.append({"start": start, "end": end})
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return found.groupBy("doc_id").agg(starts.alias("runs")).mapInArrow(
        merge, "doc_id long, spans array<struct<start: long, end: long>>")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's remaining bytes once its repeated strings are cut out.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (see :func:`repeated_spans`)
    and ``kept`` (binary, as a cut may part a character).
    """
    spans = save(repeated_spans(docs, length), "spans")
    total = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    joined = docs.select("doc_id", "text").join(F.broadcast(spans) if total <= BROADCAST_ROWS else spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1)):
                spans = batch.column(2).slice(start, len(offsets) - 1)
                kept = []
                for a, b, own in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans.to_pylist()):
                    text, at, parts = data[a:b].tobytes(), 0, []
                    for span in own or ():
                        parts.append(text[at:span["start"]])
                        at = span["end"]
                    kept.append(b"".join([*parts, text[at:]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(kept)), pa.array(np.diff(offsets)), spans,
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
