"""Raw log files and plain-text metric files.

The text source gives lines without their position in the file.  Line
numbers are rebuilt without moving a whole file into one task: an id taken
at the scan (before any shuffle) increases along each file split, splits
are ordered by their start offset, and per-file offsets come from a small
table of line counts per (file, split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``file`` and 1-based ``line_no`` to a text scan (``value``)."""
    scanned = lines.select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"))
    splits = scanned.groupBy("file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (scanned.join(offsets.select("file", "_split", "_off", "_first"), ["file", "_split"])
            .withColumn("line_no", F.col("_off") + F.col("_id") - F.col("_first") + 1)
            .drop("_split", "_id", "_off", "_first"))


def read_logs(spark: SparkSession, services: dict[str, str], host: str | None = None) -> DataFrame:
    """Log lines from rotated (closed) files: ``services`` maps a path glob
    to the service name stamped on its lines as ``log_host``.  Output has
    ``file, line_no, host, log_host, ts, message`` like ``log_lines``;
    ``ts`` is the time the lines were read."""
    parts = []
    for glob, service in services.items():
        parts.append(number_lines(spark.read.text(glob)).withColumn("log_host", F.lit(service)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("file", "line_no", F.lit(host).cast("string").alias("host"), "log_host",
                      F.current_timestamp().alias("ts"), F.col("value").alias("message"))


def read_path_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text metric lines (``path value epoch_seconds``) with the time
    they were loaded, ready for ``operators.carbon.parse_lines``."""
    return spark.read.text(path).select(
        F.current_timestamp().alias("received_at"), F.lit(None).cast("string").alias("sender"),
        F.col("value").alias("line"))
