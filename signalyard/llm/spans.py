"""Matches of patterns in texts with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: bigint, end: bigint, kind: string, text: string>"


def find(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost matches that do not overlap, as an array of ``SPAN``.

    Positions count code points, the end is exclusive.  Matches that ``keep``
    refuses are dropped afterwards, so text inside them is not tried again.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["text"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["text"].alias("text"))
        own = F.array(span) if keep is None else F.when(keep(pair["text"]), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], own).alias("spans"))

    # The text after the last match has no match beside it.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("text")), lambda x: x["text"].isNotNull())
    nothing = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans")), add,
                        lambda seen: seen["spans"])
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), spans).otherwise(nothing)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, joined by commas, by start and then in the order of ``kinds``."""
    order = F.array(*(F.lit(x) for x in kinds))
    own = F.filter(spans, lambda x: F.array_contains(order, x["kind"]))
    keyed = F.transform(own, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("place"), x["end"].alias("end"),
        x["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def apart(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps none of ``others``."""
    return ~F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
