"""Restarts and replays: no lost and no doubled counts."""

from __future__ import annotations

import os

import pytest

from signalyard.operators import posts as P
from signalyard.sinks.versioned import VersionedTable


@pytest.fixture(scope="module")
def odd():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, "odd")


def expected_counts(spark, odd):
    msgs = spark.read.parquet(f"{odd}/post_messages.parquet")
    return {r.hashtag: r["count"] for r in P.count_hashtags(P.extract_hashtags(msgs)).collect()}


def test_versioned_table_replaces_by_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k string, v bigint", ["k"])
    table.merge(0, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"))
    table.merge(1, spark.createDataFrame([("b", 5)], "k string, v bigint"))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 5)]
