"""Label-set expressions for labelled series stored as ``MAP<STRING,STRING>``.

Maps cannot be join keys, window partitions or ``distinct`` keys in
Spark, so a series is identified by ``series_key``: its labels as
``key=value`` pairs sorted by key and joined by commas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(labels: Column) -> Column:
    pairs = F.array_sort(F.map_entries(labels))
    return F.array_join(F.transform(
        pairs, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",")


LABELS_TYPE = "map<string,string>"


def labels_text(labels: Column) -> Column:
    """The label map as JSON with entries sorted by key: a string that can be
    a grouping key (maps cannot), turned back by ``labels_from_text``."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


def labels_from_text(text: Column) -> Column:
    return F.from_json(text, LABELS_TYPE)


def label(labels: Column, name: str) -> Column:
    """A label's value; a missing label reads as the empty string."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def full_match(value: Column, regex: str) -> Column:
    """The regular expression matches the whole value."""
    return value.rlike(rf"\A(?:{regex})\z")


Matcher = tuple[str, str, str]


def matcher(labels: Column, m: Matcher) -> Column:
    """One label test: ``=``, ``!=``, ``=~`` (whole-value regex) or ``!~``."""
    name, op, value = m
    v = label(labels, name)
    if op == "=":
        return v == F.lit(value)
    if op == "!=":
        return v != F.lit(value)
    if op == "=~":
        return full_match(v, value)
    if op == "!~":
        return ~full_match(v, value)
    raise ValueError(f"unknown label matcher {op!r}")


def all_match(labels: Column, matchers: Sequence[Matcher]) -> Column:
    out = F.lit(True)
    for m in matchers:
        out = out & matcher(labels, m)
    return out
