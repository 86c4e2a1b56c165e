"""SentencePiece encoding and decoding of texts of any length.

A text is encoded as the pieces with the largest sum of scores, the unigram
way.  A long text
is cut into chunks.  The state at a border is how many characters the piece
across it reaches into the next chunk.  Each chunk yields its transfer
matrix: the best score from every state at its start to every state at its
end.  Matrices combine in the (max, +) semiring, which is associative; once
the states at all borders are known, each chunk is traced back on its own.
Where no piece of the vocabulary can lie across a border, the matrix is of
size one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from signalyard.llm.tables import save, small_batches
from signalyard.sources.tables import read_table

CHUNK = 100_000
# The library adds scores in single precision, which is exact enough over short stretches only.
_STRETCH, _LONGEST_STRETCH = 300, 2_000
_SPACE = "▁"

def _score_by_rank(pieces: list) -> None:
    """Scores for the pieces of a merge model, whose own ones are only an order.

    The piece of rank ``r`` gets the log-probability of that rank under
    Zipf's law, in steps of 1/256: their sums are then exact in single
    precision, and equal ways through a text are told apart alike everywhere.
    """
    total = np.log((1 / np.arange(1, len(pieces) + 1)).sum())
    for rank, piece in enumerate(sorted(pieces, key=lambda x: -x.score), 1):
        piece.score = float(np.round((-np.log(rank) - total) * 256) / 256)


class Pieces:
    """The vocabulary of a model, for encoding parts of texts."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            _score_by_rank([x for x in proto.pieces if x.type == x.NORMAL])
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        proto.normalizer_spec.add_dummy_prefix = False  # a chunk isn't always the start of a text
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.longest = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - 10
        # No piece may hold a space after another character, else words are no safe borders.
        self.safe = not any(_SPACE in piece.lstrip(_SPACE) for piece in self.scores)
        self.bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        known = {" ", *"".join(self.scores)} - {_SPACE}
        self.foreign = re.compile(f"([^{re.escape(''.join(sorted(known)))}]+)")

    def encode(self, text: str) -> list[int]:
        """The best pieces of ``text``.

        Characters outside the vocabulary, and the model's own sign for a
        space, are spelt in bytes.
        """
        stretches: list[str] = []
        spelt: dict[int, list[int]] = {}
        # Characters that no piece has come from the split at odd places.
        for i, part in enumerate(self.foreign.split(text)):
            if i % 2:
                spelt[len(stretches)] = [self.bytes[x] for x in part.encode()]
                stretches.append("")
                continue
            a = 0
            while a < len(part):
                b = self.border(part, min(a + _STRETCH, len(part)), _STRETCH - 1)
                if not self.is_safe(part, b):
                    b = next((x for x in _spaces(part, b) if self.is_safe(part, x)), len(part))
                stretches.append(part[a:b])
                a = b
        ids = self.model.encode(stretches, num_threads=1)
        for i, x in enumerate(stretches):
            if len(x) > _LONGEST_STRETCH:
                ids[i] = self._best_way(x)
        for i, x in spelt.items():
            ids[i] = x
        return list(chain.from_iterable(ids))

    def is_safe(self, text: str, at: int) -> bool:
        """Whether no piece can lie across the border before character ``at``."""
        return at in (0, len(text)) or self.safe and text[at] == " " and text[at - 1] != " "

    def _best_way(self, text: str) -> list[int]:
        """The best pieces of a long run without borders, in double precision."""
        text = text.replace(" ", _SPACE)
        best, back = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        for i in range(len(text)):
            for j in range(i + 1, min(i + self.longest, len(text)) + 1):
                score = self.scores.get(text[i:j], self.unknown if j == i + 1 else None)
                if score is not None and best[i] + score > best[j]:
                    best[j], back[j] = best[i] + score, i
        ids: list[int] = []
        at = len(text)
        while at:
            piece = text[back[at]:at]
            own = [self.model.piece_to_id(piece)] if piece in self.scores else self.model.encode(piece)
            ids += reversed(own)
            at = back[at]
        return ids[::-1]

    def border(self, text: str, at: int, back: int) -> int:
        """A safe border in the last ``back`` characters before ``at`` if there is one, else ``at``."""
        while self.safe and at < len(text):
            space = text.rfind(" ", at - back, at)
            if space <= at - back:
                break
            if text[space - 1] != " ":
                return space
            back, at = back - (at - space), space
        return at

    def transfer(self, text: str, size: int, entries: int, exits: int) -> np.ndarray:
        """Best scores of the first ``size`` characters of ``text``, which continues after them."""
        text = text.replace(" ", _SPACE)
        matrix = np.full((entries, exits), -np.inf)
        for entry in range(min(entries, len(text) + 1)):
            best = np.full(len(text) + 1, -np.inf)
            best[entry] = 0
            for i in range(entry, size):
                if best[i] == -np.inf:
                    continue
                for j in range(i + 1, min(i + self.longest, len(text)) + 1):
                    score = self.scores.get(text[i:j], self.unknown if j == i + 1 else None)
                    if score is not None and best[i] + score > best[j]:
                        best[j] = best[i] + score
            reach = best[size:size + exits]
            matrix[entry, :len(reach)] = reach
        return matrix


def _spaces(text: str, at: int) -> Iterator[int]:
    while (at := text.find(" ", at)) >= 0:
        yield at
        at += 1


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the start of each chunk and at the end, on the best way through all."""
    ahead = [np.zeros(1)]
    for matrix in matrices:
        ahead.append((ahead[-1][:, None] + matrix).max(0))
    states = [0]
    for matrix, before in zip(reversed(matrices), reversed(ahead[:-1])):
        states.append(int(np.argmax(before + matrix[:, states[-1]])))
    return states[::-1]


def encode(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, pieces)`` for every row of ``docs``: the ids of its pieces.

    ``model`` is a serialized model with byte fallback.  Its pieces are
    chosen by the largest sum of scores, also if it was made for merging
    pairs; the ids can then differ from those of merging, but decode to the
    same text.  A space is put before the text.  Null texts give null,
    empty ones no pieces.  Rows are taken one by one, so an id may repeat.
    """
    spark = docs.sparkSession
    whole = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= chunk)

    def one_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                texts = batch.column(1).slice(a, 500).to_pylist()
                ids = [None if x is None else pieces.encode(" " + x) if x else [] for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, 500), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "pieces"])

    encoded = whole.mapInArrow(one_chunk, "doc_id long, pieces array<int>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for doc, row, text in zip(*(x.to_pylist() for x in batch.columns)):
                text, a, no = " " + text, 0, 0
                while a < len(text):
                    b = pieces.border(text, min(a + chunk, len(text)), chunk // 2)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc], pa.int64()), "row": [row], "no": pa.array([no], pa.int32()),
                        "size": pa.array([b - a], pa.int32()), "text": [text[a:b + pieces.longest - 1]],
                        "safe_start": [pieces.is_safe(text, a)], "safe_end": [pieces.is_safe(text, b)]})
                    a, no = b, no + 1

    long = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
            .where(F.length("text") > chunk))
    chunks = save(long.mapInArrow(cut, "doc_id long, row long, no int, size int, text string, safe_start boolean, "
                                       "safe_end boolean"), "chunks")
    if chunks.isEmpty():
        return encoded

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for row in batch.to_pylist():
                shape = [1 if row[x] else pieces.longest for x in ("safe_start", "safe_end")]
                # Between two safe borders there is one way in and out, whatever its score.
                matrix = np.zeros((1, 1)) if shape == [1, 1] else pieces.transfer(row["text"], row["size"], *shape)
                yield pa.RecordBatch.from_pydict({
                    "row": [row["row"]], "no": pa.array([row["no"]], pa.int32()),
                    "entries": pa.array([shape[0]], pa.int32()), "scores": [matrix.ravel()]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                states = border_states([np.array(x["scores"]).reshape(x["entries"], -1) for x in row["all"]])
                yield pa.RecordBatch.from_pydict({
                    "row": [row["row"]] * (len(states) - 1), "no": pa.array(range(len(states) - 1), pa.int32()),
                    "entry": pa.array(states[:-1], pa.int32()), "exit": pa.array(states[1:], pa.int32())})

    states = (chunks.repartition("row", "no").mapInArrow(transfer, "row long, no int, entries int, scores array<double>")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("no", "entries", "scores"))).alias("all"))
              .mapInArrow(trace, "row long, no int, entry int, exit int"))

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for row in batch.to_pylist():
                ids = pieces.encode(row["text"][row["entry"]:row["size"] + row["exit"]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([row["doc_id"]], pa.int64()), "row": [row["row"]],
                    "no": pa.array([row["no"]], pa.int32()), "part": pa.array([ids], pa.list_(pa.int32()))})

    parts = chunks.join(states, ["row", "no"]).select("doc_id", "row", "no", "size", "text", "entry", "exit")
    joined = (parts.mapInArrow(backtrace, "doc_id long, row long, no int, part array<int>")
              .groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct("no", "part"))).alias("parts"))
              .select("doc_id", F.flatten("parts.part").alias("pieces")))
    return encoded.unionByName(joined)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, text)`` from the result of :func:`encode`; null pieces give null."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                ids = batch.column(1).slice(a, 500).to_pylist()
                texts = [None if x is None else pieces.model.decode(x)[1:] for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, 500), pa.array(texts, pa.string())],
                                                 ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(restore, "doc_id long, text string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids."""
    return _counted(read_table(spark, root, "documents"))


def encode_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` as piece ids, with their number."""
    small_batches(spark)
    return _counted(docs)


def _counted(docs: DataFrame) -> DataFrame:
    return encode(docs, read_model()).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")
