"""Conversations as training windows of a limited number of tokens.

Prefix sums of the turns' tokens choose the windows: each takes the turns
that start in its stretch of the conversation, so that a turn is never cut
and windows are found without going through a conversation in order.  A
window repeats the system turn and the last few tokens' worth of turns before
it; what is repeated lies outside its loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_CONTROL = r"(\|(?:im_start|im_end|endoftext)\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
# Turns whose running sums one task adds up at a time.
_BLOCK = 512


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string; :func:`unescape` takes it out again."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def approximate_tokens(text: Column) -> Column:
    """A quarter of the characters, and four tokens for the marks round a turn."""
    return F.ceil(F.length(text) / 4) + 4


def _with_starts(turns: DataFrame) -> DataFrame:
    """``turns`` with the number of tokens before each, summed up in blocks of turns."""
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / _BLOCK), F.lit(-(2**60))))
    ahead = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("total"))
              .withColumn("before", F.coalesce(F.sum("total").over(ahead), F.lit(0))))
    inside = (Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (turns.withColumn("end", F.sum("tokens").over(inside)).join(blocks, ["conv_id", "block"])
            .withColumn("start", F.col("before") + F.col("end") - F.col("tokens")).drop("before", "end", "total", "block"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``text``,
    ``new_from`` (where the turns begin that no window before held) and
    ``loss`` (the spans of new assistant texts), in characters.  A window
    takes the turns that start within ``budget - history`` tokens, whole, so
    it can be longer by its last turn and the system turn.  ``tokens`` counts a turn's
    tokens, at least one.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated
    rows are turns of their own.  Null roles and texts are empty.
    """
    stretch = budget - history
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("tokens", approximate_tokens(F.col("text")) if tokens is None else F.greatest(tokens, F.lit(1)))
    own = _with_starts(own).withColumn("window", F.floor(F.col("start") / stretch))
    system = own.where("start = 0 and role = 'system'").select("conv_id", "start", "role", "text")
    fields = ["conv_id", "window", "start", "role", "text"]
    again = own.where((F.col("start") >= (F.col("window") + 1) * stretch - history)
                      & ~((F.col("start") == 0) & (F.col("role") == "system")))
    later = own.where("window > 0").select("conv_id", "window").distinct()
    rows = (own.select(*fields, F.lit(True).alias("new"))
            .union(again.withColumn("window", F.col("window") + 1).select(*fields, F.lit(False)))
            .union(later.join(system, "conv_id").select(*fields, F.lit(False))))
    grouped = rows.groupBy("conv_id", "window").agg(
        F.min(F.when(F.col("new"), F.col("start"))).alias("first"),
        F.array_sort(F.collect_list(F.struct("start", "role", "text", "new"))).alias("turns"))
    grouped = grouped.where("first is not null").select(
        "conv_id", "window",
        F.filter("turns", lambda x: x["new"] | (x["start"] == 0) | (x["start"] >= F.col("first") - history)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, news, losses = [], [], []
            for i in range(batch.num_rows):
                parts, at, new_from, loss = [], 0, None, []
                for turn in batch.column(2)[i].as_py():
                    head, text = f"<|im_start|>{_role(turn['role'])}\n", escape(turn["text"])
                    if turn["new"] and new_from is None:
                        new_from = at
                    if turn["new"] and turn["role"] == "assistant":
                        loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
                    parts += [head, text, "<|im_end|>\n"]
                    at += len(head) + len(text) + 11
                texts.append("".join(parts))
                news.append(new_from)
                losses.append(loss)
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(news, pa.int64()),
                 pa.array(losses, spans)], ["conv_id", "window", "text", "new_from", "loss"])

    return grouped.mapInArrow(
        write, "conv_id long, window long, text string, new_from long, loss array<struct<start: long, end: long>>")


def read_turns(text: str, start: int = 0) -> list[tuple[str, str]]:
    """The roles and texts of a window's turns from character ``start`` on."""
    return [(_role_back(role), unescape(text)) for role, text in _TURN.findall(text, start)]


def summarise(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    ``turns_sha256`` is over the role, a line break, the text and a line
    break of each turn; ``loss_sha256`` over all text under the loss mask.
    The windows of a conversation pass by in order, so one of any length
    takes little memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None

        def done() -> tuple:
            conv, turns, all_, chars, loss, formatted, count = state
            return conv, turns, all_.hexdigest(), chars, loss.hexdigest(), formatted, count

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    if state is not None:
                        out.append(done())
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in read_turns(row["text"], row["new_from"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["text"])
                state[6] += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(done(), schema)], schema=schema)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long, n_windows long"))
