"""Reports over small rows made up for the tests: error digests, compute dashboards, the
scaling loop, and the approximate ranking."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from signalyard.plans import metrics, posts

START = datetime(2026, 4, 6, tzinfo=timezone.utc)


def test_compute_dashboard_keeps_the_masters_cpu(spark, tmp_path):
    rows = []
    for container, pod, per_second in (("spark-master", "x-spark-0", 3.0), ("worker", "x-spark-0", 9.0), ("worker", "x-spark-1", 6.0)):
        labels = {"container_name": container, "namespace": "analytics", "pod_name": pod}
        for s in range(0, 300, 60):
            ts = START + timedelta(minutes=56, seconds=s)
            rows.append((metrics.CPU, labels, ts, per_second * s))
        rows.append((metrics.MEMORY, labels, START + timedelta(minutes=59), 10.0))
        ready = {"container": container, "namespace": "analytics", "pod": pod}
        rows.append((metrics.READY, ready, START + timedelta(minutes=59), 1.0))
    spark.createDataFrame(rows, "name string, labels map<string,string>, ts timestamp, value double").write.parquet(
        str(tmp_path / "metric_samples.parquet"))
    got = {(r.measure, r.series): r.value for r in metrics.service_report(spark, str(tmp_path), "compute").collect()
           if (r.t.day, r.t.hour) == (6, 1) and r.measure != "memory"}
    assert got == {("ready", ""): 1.0, ("running", ""): 1.0, ("memory_total", ""): 30.0, ("cpu", "x-spark-0"): 1.0,
                   ("cpu", "x-spark-1"): 2.0, ("cpu_total", ""): 3.0}


def test_approximate_ranking_is_within_its_bound(spark, tables):
    root, _ = tables
    exact = Counter({r.hashtag: r["count"] for r in posts.hashtag_counts(spark, root).collect()})
    total = sum(exact.values())
    got = posts.hashtag_top_approx(spark, root).collect()
    assert len(got) == min(25, len(exact))
    last = min(n for _, n in exact.most_common(25))
    assert all(abs(r["count"] - exact[r.hashtag]) <= 0.001 * total for r in got)
    assert all(exact[r.hashtag] >= last - 0.002 * total for r in got)
