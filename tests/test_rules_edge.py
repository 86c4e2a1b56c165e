"""Notification timers and bean naming on rows built here."""

from __future__ import annotations

from datetime import datetime, timedelta

from signalyard.operators.alerts import throttle
from signalyard.operators.beans import name_beans

T0 = datetime(2026, 4, 6, 0, 0, 0)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_notification_timers(spark):
    # Made-up alert readings for one group.
    readings = [("g", "a", at(0), True), ("g", "b", at(60), True), ("g", "b", at(400), True),
                ("g", "a", at(4 * 3600), True), ("g", "a", at(5 * 3600), False),
                ("g", "b", at(5 * 3600), False), ("g", "x", at(6 * 3600), False)]
    alerts = spark.createDataFrame(readings, "group_key string, alert string, ts timestamp, firing boolean")
    got = [((r.notified_at - T0).total_seconds(), r.kind, r.alerts)
           for r in throttle(alerts).orderBy("notified_at").collect()]
    # First after 10 s; the change (b joins) at the next 5-minute tick;
    # unchanged, re-sent once 3 h have passed, on the tick grid; resolved at
    # the first tick after both stop.
    assert got == [(10.0, "firing", "a"), (310.0, "firing", "a,b"),
                   (310.0 + 36 * 300, "repeat", "a,b"), (10.0 + 60 * 300, "resolved", "")]


def test_bean_rules(spark):
    # Made-up bean names in the exporters' formats.
    beans = spark.createDataFrame([
        ("kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=t1><>Count",),
        ("metrics<name=master.aliveWorkers><>Value",),
        ("org.apache.cassandra.metrics<type=ClientRequest, scope=Read, name=Timeouts><>Count",),
        ("java.lang<type=Memory><>HeapMemoryUsage",)], "bean string")
    got = {r.bean.split("<")[0]: (r.name, dict(r.labels)) for r in name_beans(beans).collect()}
    assert got == {
        "kafka.server": ("kafka_server_brokertopicmetrics_bytesin_total", {"topic": "t1"}),
        "metrics": ("spark_master_aliveWorkers", {}),
        "org.apache.cassandra.metrics": ("cassandra_clientrequest_timeouts", {"clientrequest": "Read"}),
    }


def test_streaming_timers_match_batch(spark, tmp_path):
    from signalyard.operators.alerts import throttle_stream
    # Made-up alert readings for two groups.
    readings = [("g", "a", at(0), True), ("g", "b", at(60), True), ("h", "x", at(30), True),
                ("g", "b", at(400), True), ("h", "x", at(900), False),
                ("g", "a", at(4 * 3600), True), ("g", "a", at(5 * 3600), False),
                ("g", "b", at(5 * 3600), False), ("g", "z", at(6 * 3600), False)]
    schema = "group_key string, alert string, ts timestamp, firing boolean"
    src = str(tmp_path / "alerts")
    spark.createDataFrame(readings, schema).write.parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    out = str(tmp_path / "out")
    q = (throttle_stream(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.group_key, r.notified_at, r.kind, r.alerts)
                 for r in spark.read.parquet(out).collect())
    want = sorted((r.group_key, r.notified_at, r.kind, r.alerts)
                  for r in throttle(spark.createDataFrame(readings, schema)).collect()
                  if r.notified_at < at(6 * 3600))
    assert got == want
    assert len(got) >= 5
