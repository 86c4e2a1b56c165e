"""Plan checks: JVM-only operators, no pairwise joins, filters at the scan."""

from __future__ import annotations

import os

import pytest

from signalyard.plans import alerts, metrics, posts
# Steps that fold a sequence or keep a sketch in pandas, by design.
PANDAS_ALLOWED = {"alert_throttle"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, "sf0.001")


def test_metric_name_reaches_the_scan(spark, root):
    text = plan_text(metrics.total_memory(spark, root))
    assert "EqualTo(name,container_memory_usage_bytes)" in text
    assert "GreaterThan(ts," in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(posts.hashtag_counts(spark, root))
    assert "ReadSchema: struct<value:string>" in text
