"""Small operators over keyed tables: lookups, prefix filters, the first
row under an order, inverted tables and bag unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(table: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (an equality pushed to the scan)."""
    return table.filter(F.col(key) == F.lit(value))


def by_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` exactly (case-sensitive,
    no trimming); nulls never match.  Pushed to Parquet as a string
    prefix filter."""
    return df.filter(F.col(column).startswith(prefix))


def first_row(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The first row in the caller's order; each task keeps one candidate."""
    return df.orderBy(*order).limit(1)


def rekey(df: DataFrame, mapping: dict[str, str], keys: Sequence[str]) -> DataFrame:
    """An inverted table: columns renamed by ``mapping`` (old -> new), rows
    with null keys dropped, one row per new key."""
    out = df.select(*[F.col(old).alias(new) for old, new in mapping.items()])
    for k in keys:
        out = out.filter(F.col(k).isNotNull())
    return out.dropDuplicates(list(keys))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return a.unionByName(b)
