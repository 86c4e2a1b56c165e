"""Daily slices of tagged log records, from open to closed.

A record belongs to the slice of its route and the day of its own time.  The
slice stays open until the route's wait has passed after the end of that day,
by the clock of arrivals.  Records that arrive later are still stored in it,
flagged ``late``.

Each micro-batch writes its records into folders of its own in the slices they
belong to, so that a repeated batch replaces itself.  When the newest arrival
passes a slice's closing time, the slice gets a ``_CLOSED`` file: from then on
only late records can follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.logs import route_by_tag
from signalyard.sources import files
from signalyard.streaming.sources import run_stream

CLOSED = "_CLOSED"
SLICE = ["route", "slice"]
_SUMMARY = "route string, slice string, closes_at timestamp, records long, late long, newest timestamp"


def assign_slices(records: DataFrame, routes: Sequence[tuple[str, str]], waits: Mapping[str, int]) -> DataFrame:
    """Adds ``route``, ``slice`` (yyyyMMdd), ``closes_at`` and ``late``.

    ``records`` have ``tag``, ``time`` and ``received_at``; ``waits`` gives
    the seconds that each route waits.  A record that arrives exactly at the
    closing time is not late.
    """
    wait = F.element_at(F.create_map(*(F.lit(x) for pair in waits.items() for x in pair)), F.col("route"))
    day_end = F.date_add(F.to_date("time"), 1).cast("timestamp")
    return (route_by_tag(records, routes)
            .withColumn("slice", F.date_format("time", "yyyyMMdd"))
            .withColumn("closes_at", F.timestamp_micros(F.unix_micros(day_end) + wait * 1_000_000))
            .withColumn("late", F.col("received_at") > F.col("closes_at")))


class SliceStore:
    """Slices below ``path``: ``records/route=/slice=/batch=`` and one summary for each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, batch_id: int, sliced: DataFrame) -> None:
        """Stores one batch, then marks the slices that it closes."""
        (sliced.withColumn("batch", F.lit(batch_id)).hint("rebalance", *SLICE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*SLICE, "batch").parquet(f"{self.path}/records"))
        stored = self.spark.read.schema(sliced.withColumn("batch", F.lit(0)).schema).parquet(f"{self.path}/records")
        (stored.where(F.col("batch") == batch_id).groupBy(*SLICE, "closes_at")
         .agg(F.count("*").alias("records"), F.count_if("late").alias("late"), F.max("received_at").alias("newest"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/summaries/batch={batch_id}"))
        # One row for each route and day.
        for row in self.status().where("closed").select(*SLICE).collect():
            marker = f"{self.path}/records/route={row.route}/slice={row.slice}/{CLOSED}"
            if not files.exists(self.spark, marker):
                files.touch(self.spark, marker)

    def status(self) -> DataFrame:
        """``route, slice, closes_at, records, late, closed`` of every slice."""
        parts = self.spark.read.schema(_SUMMARY).parquet(f"{self.path}/summaries")
        clock = parts.agg(F.max("newest")).first()[0]
        return (parts.groupBy(*SLICE, "closes_at").agg(F.sum("records").alias("records"), F.sum("late").alias("late"))
                .withColumn("closed", F.lit(clock) > F.col("closes_at")))

    def closed(self) -> list[tuple[str, str]]:
        """Route and day of the slices that carry the mark."""
        fs, _ = files._fs(self.spark, self.path)
        found = fs.globStatus(files.hpath(self.spark, f"{self.path}/records/route=*/slice=*/{CLOSED}")) or []
        folders = [str(x.getPath().getParent()).split("/")[-2:] for x in found]
        return sorted((route.split("=", 1)[1], day.split("=", 1)[1]) for route, day in folders)


def run_slices(stream: DataFrame, path: str, checkpoint: str, routes: Sequence[tuple[str, str]],
               waits: Mapping[str, int], every: str | None = None) -> SliceStore:
    """Stores a stream of tagged records in slices and closes these in time."""
    store = SliceStore(stream.sparkSession, path)

    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.write(batch_id, assign_slices(batch, routes, waits))
    run_stream(stream.writeStream.foreachBatch(each), checkpoint, every)
    return store
