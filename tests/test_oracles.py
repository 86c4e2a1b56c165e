"""Each query against a brute-force DuckDB statement of what it returns,
on the small tables with nulls and repeated rows, and on sf0.001."""

from __future__ import annotations

import pytest

from compare import diff
from signalyard.plans import carbon, fleet, metrics, posts, traces

ORACLES = [
    (posts, ["hashtag_counts", "hashtag_top25", "hashtag_min_count", "hashtag_totals_table",
             "post_archive", "hashtag_weights", "post_rejects", "posts_by_author",
             "posts_by_phrase", "posts_by_location", "post_selection", "hashtag_batch_files",
             "hashtag_popularity", "captured_hashtag_ranking"]),
    (metrics, ["series_select", "series_sample_at", "counter_rate", "series_aggregate",
               "series_combine", "series_or", "series_or_default", "label_values",
               "series_summary", "series_filter_value", "status_map", "availability_status",
               "running_containers", "total_memory", "cpu_per_pod", "total_cpu", "pod_gauges",
               "topic_bytes_in", "request_timeouts", "live_workers"]),
    (fleet, ["vehicle_latest", "vehicle_tile_index", "vehicle_clusters", "vehicle_track",
             "tile_positions", "route_paths", "stop_routes", "route_export_csv",
             "route_prefix_lookup", "earliest_report", "vehicle_ingest", "stop_visits"]),
    (traces, ["service_links", "operation_latency"]),
    (carbon, ["carbon_ingest", "carbon_policy", "carbon_downsample", "carbon_trim_retention",
              "request_stream_sums", "carbon_rejects"]),
]

CASES = [(m, q) for m, qs in ORACLES for q in qs]


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_oracle(spark, tables, module, query):
    root, con = tables
    got = getattr(module, query)(spark, root).collect()
    want = con.execute(getattr(module, query.upper() + "_SQL")).fetchall()
    problem = diff(got, want)
    assert problem is None, problem


def test_broker_dashboard_matches_its_measures(spark, tables):
    root, con = tables
    got = metrics.service_report(spark, root, "broker").select("measure", "series", "t", "value").collect()
    problem = diff(got, con.execute(metrics.BROKER_DASHBOARD_SQL).fetchall())
    assert problem is None, problem
