"""Edge cases of the log operators on lines built here."""

from __future__ import annotations

from datetime import datetime

# Made-up log lines, one or two per service layout.
SAMPLES = [
    ("kafka-connector", "[2024-01-02 03:04:05,678] INFO task started", "INFO", "task started"),
    ("rabbitmq", "=ERROR REPORT==== 2-Jan-2024::03:04:05 ===link down", "ERROR", "link down"),
    ("redis", "7:M 02 Jan 03:04:05.678 * ready", None, "ready"),
    ("zookeeper", "2024-01-02 03:04:05,678 [myid:2] - WARN  [main:Peer@10] - slow sync", "WARN", "slow sync"),
    ("zookeeper", "2024-01-02 03:04:05,678 [myid:2] - ERROR [main:Peer@10] - lost quorum", "ERROR", "lost quorum"),
    ("grafana", 't=2024-01-02T03:04:05+0000 lvl=info msg="listening"', "info", "listening"),
    ("prometheus", 'time="2024-01-02T03:04:05Z" level=info msg="loaded"', "info", "loaded"),
    ("kafka", "[2024-01-02 03:04:05,678] INFO [Controller 1]: elected (kafka.Controller)", "INFO", "elected"),
    ("zeppelin", "INFO [2024-01-02 03:04:05,678] ({main} Server.java[run]:12) - up", "INFO", "up"),
    ("spark", "[WARN] 2024-01-02 03:04:05,678 Master run - worker lost", "WARN", "Master run - worker lost"),
    ("cassandra", "INFO  [main] 2024-01-02 03:04:05,678 flushed", "INFO", "flushed"),
    ("mariadb", "240102 3:04:05 ready", None, "ready"),
    ("mariadb", "[Note] ready", "Note", "ready"),
    ("mongodb", "2024-01-02T03:04:05.678+0000 I NETWORK  [conn1] closed", "I", "closed"),
    ("fission", '{"log": "hello", "stream": "stdout", "time": "2024-01-02T03:04:05Z"}', None, "hello"),
    ("vernemq", "2024-01-02 03:04:05.678 [info] client joined", "info", "client joined"),
    ("other", "Current line only for check", None, "Current line only for check"),
]


def lines(spark, rows, log_host):
    ts = datetime(2024, 1, 2)
    return spark.createDataFrame(
        [("f", i + 1, "h", log_host, ts, m) for i, m in enumerate(rows)],
        "file string, line_no long, host string, log_host string, ts timestamp, message string")


def test_read_logs_numbers_lines_in_file_order(spark, tmp_path):
    from signalyard.sources.logs import read_logs
    folder = tmp_path / "logs"
    folder.mkdir()
    # Made up for the test: two small service log files.
    (folder / "a.log").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    (folder / "b.log").write_text("first\nsecond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits per file
    try:
        got = read_logs(spark, {str(folder / "*.log"): "svc"}).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file.rsplit("/", 1)[-1], []).append((r.line_no, r.message))
    assert sorted(by_file["a.log"]) == [(i, f"line {i}") for i in range(1, 2001)]
    assert sorted(by_file["b.log"]) == [(1, "first"), (2, "second")]
    assert {r.log_host for r in got} == {"svc"}
