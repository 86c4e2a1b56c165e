"""Streaming sums of ``<env>.requests`` lines in 10-second buckets.

Every line counts, however late: each micro-batch appends its partial sums
to a change log keyed by (env, bucket), and reads add them up.

A bucket is sent on once the newest event time seen passes its end by the
lateness allowance (50 s), and again whenever a later line changes it.  What a
micro-batch sends goes to a folder of its own, so that a repeated one replaces
itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.carbon import parse_lines, request_sums
from signalyard.sinks.changelog import ChangeLogTable
from signalyard.sources import files
from signalyard.streaming.sources import run_stream

SCHEMA = "env string, bucket_start timestamp, value double, lines bigint"


_EMITTED = "path string, bucket_start timestamp, value double, lines bigint"


class Emission:
    """What has been sent on, below ``path``: one folder of rows and one of the event time for each batch."""

    def __init__(self, spark: SparkSession, path: str, bucket_seconds: int, allowed_lateness: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.wait = bucket_seconds + allowed_lateness

    def _newest(self, before: int) -> int | None:
        """The newest event time of the batches before one, in microseconds."""
        if not files.exists(self.spark, f"{self.path}/clock"):
            return None
        clock = self.spark.read.schema("newest long, batch long").parquet(f"{self.path}/clock")
        return clock.where(F.col("batch") < before).agg(F.max("newest")).first()[0]

    def send(self, batch_id: int, points: DataFrame, changed: DataFrame, table: ChangeLogTable) -> None:
        """Sends the buckets that are due since the batch before, and those due earlier that ``changed``."""
        before = self._newest(batch_id)
        newest = points.agg(F.max(F.unix_micros("ts"))).first()[0]
        if newest is None:
            return
        self.spark.createDataFrame([(newest,)], "newest long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/clock/batch={batch_id}")
        newest = max(newest, before or newest)
        due = F.unix_micros("bucket_start") + self.wait * 1_000_000
        sums = table.read().where(due <= newest)
        rows = sums if before is None else sums.where(due > before).union(
            sums.where(due <= before).join(changed.select(*table.keys), table.keys, "left_semi"))
        (rows.select(F.concat("env", F.lit(".requests")).alias("path"), "bucket_start", "value", "lines")
         .write.mode("overwrite").parquet(f"{self.path}/sent/batch={batch_id}"))

    def read(self) -> DataFrame:
        """Everything sent, with the batch that sent it: a bucket's last row is its present sum."""
        if not files.exists(self.spark, f"{self.path}/sent"):
            return self.spark.createDataFrame([], f"{_EMITTED}, batch long")
        return self.spark.read.schema(f"{_EMITTED}, batch long").parquet(f"{self.path}/sent")


def run_request_sums(stream: DataFrame, table_path: str, checkpoint: str,
                     bucket_seconds: int = 10, compact_every: int = 100,
                     every: str | None = None, emitted: str | None = None, allowed_lateness: int = 50) -> ChangeLogTable:
    """Sums a stream of metric lines; with ``emitted``, buckets are also sent on to that folder as they fall due."""
    spark = stream.sparkSession
    table = ChangeLogTable(spark, table_path, SCHEMA, ["env", "bucket_start"], mode="sum")
    table.ensure()
    emission = Emission(spark, emitted, bucket_seconds, allowed_lateness) if emitted else None

    def each(batch: DataFrame, batch_id: int) -> None:
        points = parse_lines(batch)
        sums = request_sums(points, bucket_seconds).select("env", "bucket_start", "value", "lines")
        table.merge(batch_id, sums)
        if emission:
            emission.send(batch_id, points.where(F.col("valid") & F.col("path").rlike(r"^[^.]+\.requests$")), sums, table)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact()
    run_stream(stream.writeStream.foreachBatch(each), checkpoint, every)
    table.compact()
    return table
