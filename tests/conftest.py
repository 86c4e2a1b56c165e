"""Shared fixtures.  TEST_DATA_DIR names the folder that holds the sf0.001,
sf0.01 and sf0.1 table folders (and the small ``odd`` folder beside
them)."""

from __future__ import annotations

import os
import sys

import duckdb
import pytest

from signalyard.session import build_session

sys.path.insert(0, os.path.dirname(__file__))

TABLES = ["post_messages", "log_lines", "metric_samples", "scrape_targets", "jmx_readings",
          "carbon_lines", "workloads", "rule_checks", "vehicle_reports", "route_points",
          "route_infos", "spans", "forwarded_records"]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "signalyard-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def tables(request):
    """(folder, duckdb connection with every table as a view)."""
    from compare import register_views
    root = os.path.join(data_dir(), request.param)
    con = duckdb.connect()
    register_views(con, root, TABLES)
    return root, con
