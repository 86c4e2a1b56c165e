"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text spell the same bytes.  Where a token of each
ends at the same byte, the text falls into groups; tokens whose bytes overlap
are linked.  Tables of token ends are made with Arrow's list and cumulative
functions for whole blocks of texts and joined on document and end: an outer
join has one row for each link, and a row with both sides ends a group.

How often a pair of tokens is linked is counted block by block and merged by
Spark.  The most frequent pairs are sent to every task; links of rarer ones
meet their counts by a join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.sentence_pieces import read_model
from signalyard.llm.tables import save, small, small_batches
from signalyard.sources.tables import read_table

# Pairs whose counts every task holds.
MOST = 1_000_000
# Tokens that are aligned at a time, and counted pairs that a task holds before it passes them on.
_TOKENS, _PAIRS = 200_000, 500_000
# Longer texts are encoded part by part.
_PART = 50_000
# How a byte-level model splits a text before merging; no part holds a space after another character.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=\w) (?=\w)")


def byte_signs() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}


class Tokenizers:
    """A byte-level and a SentencePiece merge model, with the bytes of all their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        signs, vocabulary = byte_signs(), json.loads(byte_level)
        special = {x["content"] for x in vocabulary["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelt = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelt[i] = token
        ids = range(self.second.get_piece_size())
        own = [bytes([int(x[3:-1], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode()
               for i, x in zip(ids, map(self.second.id_to_piece, ids))]
        self.bytes = [pa.array(x, pa.large_binary()) for x in (spelt, own)]

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Both models' tokens of each text with a space before it; none where they don't spell just that."""
        parts, counts = [], []
        for text in texts:
            own, at = [], 0
            while len(text) - at > _PART and (border := _BORDER.search(text, at + _PART)):
                own.append(text[at:border.start()])
                at = border.end()
            if text:
                own.append(text[at:])
            parts += own
            counts.append(len(own))
        first = [self.first.encode_to_numpy(" " + x, disallowed_special=()) for x in parts]
        second = self.second.encode(parts, num_threads=1)
        whole = np.append(0, np.cumsum(counts))
        columns = []
        for lists in (first, second):
            ends = np.append(0, np.cumsum([len(x) for x in lists]))[whole]
            flat = np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat)))
        wanted = pa.array([(" " + x).encode() if x else b"" for x in texts], pa.large_binary())
        same = np.ones(len(texts), bool)
        for column, spelt in zip(columns, self.bytes):
            joined = spelt.take(column.flatten())
            borders = pc.take(pa.array(np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1]), column.offsets)
            joined = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, borders.buffers()[1], joined.buffers()[2]])
            same &= pc.equal(joined, wanted).to_numpy(zero_copy_only=False)
        if not same.all():
            columns = [pc.if_else(pa.array(same), x, pa.scalar([], x.type)) for x in columns]
        return columns[0], columns[1]


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """Where each token ends: its document's place and the byte in one key, and its own place ``name``."""
    flat, owner = tokens.flatten(), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(pc.take(sizes, flat))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), pc.subtract(tokens.offsets, tokens.offsets[0]))
    end = pc.subtract(total, pc.take(before, owner))
    return pa.table({"end": pc.add(pc.shift_left(owner.cast(pa.int64()), pa.scalar(32, pa.int64())), end),
                     name: pa.array(np.arange(len(flat)))})


def _links(first: pa.ListArray, second: pa.ListArray, sizes: list[pa.Array]) -> pa.Table:
    """One row for each link, in order: its document's place, both tokens' places, and whether it ends a group."""
    both = _ends(first, sizes[0], "a").join(
        _ends(second, sizes[1], "b"), "end", join_type="full outer", use_threads=False).combine_chunks().sort_by("end")
    a, b = both["a"], both["b"]
    # A document's last tokens end together, so that the next end of each side is in the same document.
    return pa.table({"row": pc.shift_right(both["end"], pa.scalar(32, pa.int64())), "a": pc.fill_null_backward(a),
                     "b": pc.fill_null_backward(b), "last": pc.and_(pc.is_valid(a), pc.is_valid(b))})


def _blocks(batch: pa.RecordBatch, columns: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``_TOKENS`` tokens."""
    size = np.cumsum(sum(pc.list_value_length(batch.column(i)).to_numpy() for i in columns))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _TOKENS, "right")))
        yield batch.slice(at, end - at)
        at = end


def tokenize(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``(doc_id, a, b)``: each text's tokens by a byte-level model and by a SentencePiece model."""
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizers(*models.value)
        for batch in batches:
            texts = batch.column(1)
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + 2 * _TOKENS, "right")))
                part = pc.fill_null(texts.slice(at, end - at), "").to_pylist()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at), *own.encode(part)], ["doc_id", "a", "b"])
                at = end

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, a array<int>, b array<int>")


class Aligner:
    """Counts and lookups of linked tokens over tokenized documents."""

    def __init__(self, tokens: DataFrame, byte_level: bytes, pieces: bytes):
        self.tokens = tokens
        sizes = [pc.binary_length(x) for x in _tokenizers(byte_level, pieces).bytes]
        self.sizes = tokens.sparkSession.sparkContext.broadcast(sizes)

    def pair_counts(self) -> DataFrame:
        """``(a, b, links)``: how many links there are between each pair of token ids."""
        sizes = self.sizes

        def merged(parts: list[pa.Table]) -> pa.Table:
            return pa.concat_tables(parts).group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(
                ["a", "b", "links"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.Table] = []
            for batch in batches:
                for block in _blocks(batch, (0, 1)):
                    a, b = block.columns
                    links = _links(a, b, sizes.value)
                    ids = pa.table({"a": pc.take(a.flatten(), links["a"]), "b": pc.take(b.flatten(), links["b"])})
                    held.append(ids.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                                .rename_columns(["a", "b", "links"]))
                    if sum(map(len, held)) > _PAIRS:
                        held = [merged(held)]
                        if len(held[0]) > _PAIRS // 2:
                            yield from held.pop().to_batches()
            if held:
                yield from merged(held).to_batches()

        return (self.tokens.select("a", "b").mapInArrow(count, "a int, b int, links long")
                .groupBy("a", "b").agg(F.sum("links").alias("links")))

    def align(self) -> DataFrame:
        """Groups and links of every document; see :func:`align`."""
        spark, sizes = self.tokens.sparkSession, self.sizes
        pairs = save(self.pair_counts(), "linked-tokens")
        highest = pairs.groupBy("b").agg(F.max("links").alias("most"))
        pairs = save(pairs.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")),
                     "ranked-pairs")
        frequent = pairs.orderBy(F.desc("links"), "a", "b").limit(MOST).toArrow().combine_chunks()
        keys = _keys(frequent["a"], frequent["b"])
        order = np.argsort(keys)
        counts = spark.sparkContext.broadcast(
            (keys[order], frequent["links"].to_numpy()[order], frequent["best"].to_numpy()[order]))

        def known(a: pa.Array, b: pa.Array, links: pa.Table) -> tuple[np.ndarray, ...]:
            """The pair of each link, its place among the frequent ones, and whether it is one of them."""
            own = _keys(pc.take(a.flatten(), links["a"]), pc.take(b.flatten(), links["b"]))
            place = np.minimum(np.searchsorted(counts.value[0], own), max(len(counts.value[0]) - 1, 0))
            return own, place, counts.value[0][place] == own if len(own) else np.zeros(0, bool)

        def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _blocks(batch, (1, 2)):
                    links = _links(block.column(1), block.column(2), sizes.value)
                    own, _, found = known(block.column(1), block.column(2), links)
                    yield pa.RecordBatch.from_arrays(
                        [pc.take(block.column(0), pa.array(links["row"].to_numpy()[~found])),
                         pa.array((own[~found] >> 32).astype(np.int32)), pa.array((own[~found] & 0xFFFFFFFF).astype(np.int32))],
                        ["doc_id", "a", "b"])

        tokens = self.tokens.select("doc_id", "a", "b", F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("sum"))
        if len(keys) == MOST:
            others = self.tokens.select("doc_id", "a", "b").mapInArrow(rare, "doc_id long, a int, b int").join(pairs, ["a", "b"])
            sums = small(save(others.groupBy("doc_id").agg(
                F.count_if("best").alias("best"), F.sum("links").alias("sum")), "rare-links"))
            tokens = self.tokens.join(sums, "doc_id", "left").select(
                "doc_id", "a", "b", F.coalesce("best", F.lit(0)).alias("best"), F.coalesce("sum", F.lit(0)).alias("sum"))

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _blocks(batch, (1, 2)):
                    a, b = block.column(1), block.column(2)
                    links = _links(a, b, sizes.value)
                    _, place, found = known(a, b, links)
                    rows, row = block.num_rows, links["row"].to_numpy()
                    last = links["last"].to_numpy()
                    per_row = [np.append(0, np.cumsum(x)) for x in (
                        np.where(found, counts.value[2][place], 0), np.where(found, counts.value[1][place], 0), last)]
                    border = np.searchsorted(row, np.arange(rows + 1))
                    best, total, groups = (x[border] for x in per_row)
                    sides = [_joined(_joined_ids(x), links[name].to_numpy()[last] + 1, ",") for x, name in ((a, "a"), (b, "b"))]
                    text = _joined(pc.binary_join_element_wise(*sides, "|"), groups[1:], ";")
                    yield pa.RecordBatch.from_arrays(
                        [block.column(0), *(pc.list_value_length(x).cast(pa.int64()) for x in (a, b)), pa.array(np.diff(groups)),
                         pa.array(np.diff(border)), pc.add(block.column(3), pa.array(np.diff(best))),
                         pc.add(block.column(4), pa.array(np.diff(total))), text],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

        return tokens.mapInArrow(describe, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                           "count_sum long, groups string")


def _keys(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    return (a.to_numpy().astype(np.int64) << 32) | b.to_numpy()


def _joined_ids(tokens: pa.ListArray) -> pa.Array:
    return tokens.flatten().cast(pa.string())


def _joined(texts: pa.Array, ends: np.ndarray, between: str) -> pa.Array:
    """``texts`` joined up to each of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), texts), between)


def align(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """How the tokens of two models lie over each other in every text.

    ``byte_level`` is a byte-level model (JSON) and ``pieces`` a SentencePiece
    merge model with byte fallback.  Each text is read with a space before it;
    the names of special tokens are ordinary text.  Texts that are null, empty
    or not spelt exactly by both models' tokens have none.

    Returns for each row ``doc_id, n_a, n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent one of its
    second token over all texts, ties included), ``count_sum`` (how often the
    links' pairs are linked over all texts, added up) and ``groups``, as
    ``a1,a2|b1;a3|b2,b3``.  ``doc_id`` should be unique.
    """
    return Aligner(save(tokenize(docs, byte_level, pieces), "tokens"), byte_level, pieces).align()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece model lie over each other in every document."""
    small_batches(spark)
    found = align(read_table(spark, root, "documents"), read_model(name="byte_bpe_50k.json"), read_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
