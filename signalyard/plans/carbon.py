"""Plain-text metric queries over ``carbon_lines``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import carbon as C
from signalyard.session import scratch_path
from signalyard.sources.tables import read_table

TRIM_AS_OF = datetime(2026, 4, 20, tzinfo=timezone.utc)
STATS_TIERS = "10s:1d,1m:7d,10m:1y"


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "carbon_lines", ["received_at", "sender", "line"])


def points(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_points(C.parse_lines(lines(spark, root)))


def carbon_ingest(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Valid points, one per path and time.  The invalid lines are appended
    to ``rejects`` (by default a fresh shared folder) with their ``received_at``."""
    parsed = C.parse_lines(lines(spark, root))
    (parsed.filter(~F.col("valid")).select("received_at", "sender", "line")
     .write.mode("append").parquet(rejects or scratch_path(spark, "carbon-rejects")))
    return C.latest_points(parsed).select("path", "ts", "value", "received_at")


def carbon_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_lines(lines(spark, root)).filter(~F.col("valid")).select(
        "received_at", "sender", "line")


def policies(pts: DataFrame) -> DataFrame:
    """Policy of each distinct path: the rule chain runs once per path, not
    once per point, and is joined back on the path."""
    return C.assign_policy(pts.select("path").distinct())


def carbon_policy(spark: SparkSession, root: str) -> DataFrame:
    return policies(points(spark, root)).select("path", "retentions", "method", "fill")


def carbon_downsample(spark: SparkSession, root: str) -> DataFrame:
    pts = points(spark, root)
    stats = policies(pts).filter(F.col("retentions") == STATS_TIERS)
    return C.downsample(pts.join(stats, "path"))


def carbon_trim_retention(spark: SparkSession, root: str) -> DataFrame:
    pts = points(spark, root)
    lifetimes = policies(pts).select(
        "path", C.finest_lifetime(F.col("retentions")).alias("lifetime"))
    return C.trim_retention(pts.join(lifetimes, "path"), TRIM_AS_OF).select("path", "ts", "value")


# ----------------------------------------------------------- DuckDB oracles

CARBON_INGEST_SQL = r"""
WITH t AS (SELECT received_at, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS l FROM carbon_lines),
f AS (SELECT received_at, l, regexp_split_to_array(l, '[ \t]+') AS a FROM t),
v AS (SELECT received_at, a[1] AS path, TRY_CAST(a[2] AS DOUBLE) AS value,
             floor(TRY_CAST(a[3] AS DOUBLE)) AS secs, a
      FROM f WHERE l <> '' AND len(a) = 3
        AND regexp_full_match(a[2], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
        AND regexp_full_match(a[3], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')),
ok AS (SELECT * FROM v WHERE secs BETWEEN 946684800 AND 4102444800 AND NOT isnan(value)
        AND NOT isinf(value))
SELECT path, to_timestamp(secs::BIGINT) AS ts, arg_max(value, (received_at, value)) AS value,
       max(received_at) AS received_at
FROM ok GROUP BY path, secs
"""

CARBON_POLICY_SQL = f"""
SELECT DISTINCT path,
  CASE WHEN regexp_matches(path, '^carbon\\.') THEN '60s:90d'
       WHEN regexp_matches(path, '^stats.*') THEN '10s:1d,1m:7d,10m:1y' ELSE '60s:1d' END AS retentions,
  CASE WHEN regexp_matches(path, '\\.min$') THEN 'min' WHEN regexp_matches(path, '\\.max$') THEN 'max'
       WHEN regexp_matches(path, '\\.count$') THEN 'max' ELSE 'average' END AS method,
  CASE WHEN regexp_matches(path, '\\.min$') THEN 0.1 WHEN regexp_matches(path, '\\.max$') THEN 0.1
       WHEN regexp_matches(path, '\\.count$') THEN 0.0 ELSE 0.5 END AS fill
FROM ({CARBON_INGEST_SQL})
"""

CARBON_TRIM_RETENTION_SQL = f"""
SELECT i.path, i.ts, i.value FROM ({CARBON_INGEST_SQL}) i JOIN ({CARBON_POLICY_SQL}) p USING (path)
WHERE i.ts > TIMESTAMPTZ '2026-04-20 00:00:00+00' - CASE p.retentions WHEN '60s:90d' THEN INTERVAL 90 DAY
  ELSE INTERVAL 1 DAY END
"""

CARBON_DOWNSAMPLE_SQL = f"""
WITH p AS (SELECT i.*, pol.method, pol.fill FROM ({CARBON_INGEST_SQL}) i JOIN ({CARBON_POLICY_SQL}) pol USING (path)
           WHERE pol.retentions = '10s:1d,1m:7d,10m:1y'),
t10 AS (SELECT path, method, fill, to_timestamp((epoch(ts)::BIGINT // 10) * 10) AS b,
               arg_max(value, (received_at, ts)) AS value FROM p GROUP BY path, method, fill, b),
t60 AS (SELECT path, method, fill, b,
               CASE method WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) ELSE avg(value) END AS value
        FROM (SELECT path, method, fill, value, to_timestamp((epoch(b)::BIGINT // 60) * 60) AS b FROM t10)
        GROUP BY path, method, fill, b HAVING count(*) / 6.0 >= fill),
t600 AS (SELECT path, method, fill, b,
               CASE method WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) ELSE avg(value) END AS value
        FROM (SELECT path, method, fill, value, to_timestamp((epoch(b)::BIGINT // 600) * 600) AS b FROM t60)
        GROUP BY path, method, fill, b HAVING count(*) / 10.0 >= fill)
SELECT path, 10 AS tier, b AS bucket_start, value FROM t10
UNION ALL SELECT path, 60, b, value FROM t60
UNION ALL SELECT path, 600, b, value FROM t600
"""


def request_stream_sums(spark: SparkSession, root: str, out: str | None = None, every: str | None = None) -> DataFrame:
    """Streams the plain-text lines and keeps per-environment request sums in
    10-second buckets.  Below ``out``, ``table`` holds the sums of all lines
    and ``emitted`` what was sent on as ``<env>.requests`` as time passed."""
    from signalyard.session import scratch_path
    from signalyard.streaming.carbon import run_request_sums
    from signalyard.streaming.sources import read_table_stream
    base = out or scratch_path(spark, "request-sums")
    table = run_request_sums(read_table_stream(spark, root, "carbon_lines"), f"{base}/table", f"{base}/checkpoint",
                             every=every, emitted=f"{base}/emitted")
    return table.read().select("env", "bucket_start", "value", "lines")


REQUEST_STREAM_SUMS_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS l FROM carbon_lines),
f AS (SELECT l, regexp_split_to_array(l, '[ \t]+') AS a FROM t),
v AS (SELECT a[1] AS path, TRY_CAST(a[2] AS DOUBLE) AS value, floor(TRY_CAST(a[3] AS DOUBLE)) AS secs
      FROM f WHERE l <> '' AND len(a) = 3
        AND regexp_full_match(a[2], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
        AND regexp_full_match(a[3], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?'))
SELECT regexp_extract(path, '^([^.]+)\.requests$', 1) AS env,
       to_timestamp((secs::BIGINT // 10) * 10) AS bucket_start, sum(value) AS value, count(*) AS lines
FROM v WHERE secs BETWEEN 946684800 AND 4102444800 AND NOT isnan(value) AND NOT isinf(value)
  AND regexp_full_match(path, '[^.]+\.requests')
GROUP BY ALL
"""

CARBON_REJECTS_SQL = r"""
WITH t AS (SELECT received_at, sender, line,
                  regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS l FROM carbon_lines),
f AS (SELECT *, regexp_split_to_array(l, '[ \t]+') AS a FROM t),
v AS (SELECT *, l <> '' AND len(a) = 3
        AND regexp_full_match(a[2], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
        AND regexp_full_match(a[3], '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
        AND coalesce(floor(TRY_CAST(a[3] AS DOUBLE)) BETWEEN 946684800 AND 4102444800, false)
        AND NOT isnan(TRY_CAST(a[2] AS DOUBLE)) AND NOT isinf(TRY_CAST(a[2] AS DOUBLE)) AS ok FROM f)
SELECT received_at, sender, line FROM v WHERE NOT coalesce(ok, false)
"""
