"""Trace queries over ``spans``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import traces as T
from signalyard.sources.tables import read_table


def service_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily service links; written as one dependency table per day below
    ``out`` (a rerun replaces the days it covers)."""
    from signalyard.session import scratch_path
    result = T.service_links(read_table(spark, root, "spans"))
    target = out or scratch_path(spark, "service-links")
    (result.repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
    return spark.read.schema(result.schema).parquet(target).select(
        "day", "parent", "child", "calls", "errors")


def operation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, errors and latency percentiles of each service operation."""
    return T.operation_latency(read_table(spark, root, "spans"))


OPERATION_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT * FROM spans WHERE service IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, lower(service) AS service, name AS operation, count(*) AS calls,
       count(*) FILTER (WHERE error) AS errors,
       quantile_disc(duration_us, 0.5) AS p50_us, quantile_disc(duration_us, 0.95) AS p95_us,
       quantile_disc(duration_us, 0.99) AS p99_us, max(duration_us) AS max_us
FROM s GROUP BY ALL
"""

SERVICE_LINKS_SQL = """
WITH s AS (SELECT DISTINCT trace_id, span_id, parent_id, lower(service) AS service, name, ts,
                  duration_us, kind, error FROM spans),
p AS (SELECT s.trace_id, s.span_id, CAST(s.ts AS DATE) AS day, s.service AS child,
             par.service AS parent, s.error
      FROM s JOIN s AS par ON par.trace_id = s.trace_id AND par.span_id = s.parent_id
      WHERE s.service IS NOT NULL AND par.service IS NOT NULL)
SELECT day, parent, child, count(DISTINCT (trace_id, span_id)) AS calls,
       count(DISTINCT (trace_id, span_id)) FILTER (WHERE error) AS errors
FROM p GROUP BY ALL
"""
