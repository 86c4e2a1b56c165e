"""The fleet job: vehicle reports streamed into the keyed position table
(key ``id, time``) and its map-tile index (newest first per tile and time
bucket), both partitioned by day.

A micro-batch writes only its own rows, as changes beside the position table.
Once enough of them have gathered, they are merged into the days they touch.
``positions`` reads the table together with the changes still to be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.fleet import REPORT_COLUMNS, index_by_tile, latest_by_key
from signalyard.sinks.partitioned import merge_partitions
from signalyard.sources import files
from signalyard.streaming.sources import run_stream

ORDER = ["received_at", "seconds_since_report"]


def ingest_batch(reports: DataFrame, vehicles: str, by_tile: str, zoom: int = 15,
                 bucket_seconds: int = 60) -> None:
    """Merges one batch of reports.  Replaying a batch changes nothing: the
    report received last (then the larger seconds_since_report) wins per
    key whatever the order of merges."""
    latest = latest_by_key(reports, ["id", "time"], ORDER, REPORT_COLUMNS + ["received_at"])
    rows = index_by_tile(latest, zoom, bucket_seconds).withColumn("day", F.to_date("time"))
    merged = merge_partitions(rows, vehicles, ["id", "time"], ORDER, "day")
    tiles = merged.filter(F.col("tile_id").isNotNull())
    (tiles.hint("rebalance", "day")
     .sortWithinPartitions("day", "tile_id", "time_id", F.col("time").desc(), "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(by_tile))


MERGED = "_MERGED"


def _changes(spark: SparkSession, vehicles: str) -> list[str]:
    """Folders of the micro-batches not merged yet.  Writing one anew removes its mark."""
    base = f"{vehicles.rstrip('/')}-changes"
    merged = {folder.rsplit("/", 1)[1] for folder in files.committed_dirs(spark, base, "batch", MERGED)}
    return [f"{base}/{name}" for name in sorted(set(files.list_dirs(spark, base)) - merged)]


def append_changes(reports: DataFrame, batch_id: int, vehicles: str, zoom: int = 15, bucket_seconds: int = 60) -> None:
    """Stores one micro-batch as changes; a repeated one replaces itself."""
    latest = latest_by_key(reports, ["id", "time"], ORDER, REPORT_COLUMNS + ["received_at"])
    (index_by_tile(latest, zoom, bucket_seconds).withColumn("day", F.to_date("time"))
     .write.mode("overwrite").parquet(f"{vehicles.rstrip('/')}-changes/batch-{batch_id}"))


def merge_changes(spark: SparkSession, vehicles: str, by_tile: str, zoom: int = 15, bucket_seconds: int = 60,
                  least_rows: int = 1) -> bool:
    """Merges the stored changes into both tables if there are ``least_rows``
    of them.  Merging the same changes again, after a failure, alters nothing."""
    folders = _changes(spark, vehicles)
    if not folders:
        return False
    rows = spark.read.parquet(*folders)
    if rows.count() < least_rows:
        return False
    ingest_batch(rows.drop("tile_id", "time_id", "day"), vehicles, by_tile, zoom, bucket_seconds)
    for folder in folders:
        files.touch(spark, f"{folder}/{MERGED}")
    return True


def positions(spark: SparkSession, vehicles: str) -> DataFrame:
    """The position table as of the last micro-batch, whether merged or not."""
    folders = _changes(spark, vehicles)
    parts = [spark.read.parquet(vehicles)] if files.exists(spark, vehicles) else []
    if not folders:
        return parts[0]
    changes = spark.read.parquet(*folders)
    rows = parts[0].unionByName(changes) if parts else changes
    return latest_by_key(rows, ["id", "time"], ORDER, changes.columns)


def run_ingest(stream: DataFrame, vehicles: str, by_tile: str, checkpoint: str,
               zoom: int = 15, bucket_seconds: int = 60, every: str | None = None,
               merge_rows: int = 5_000_000) -> None:
    """Runs the job; changes are merged whenever ``merge_rows`` have gathered, and at the end."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, vehicles, zoom, bucket_seconds)
        merge_changes(spark, vehicles, by_tile, zoom, bucket_seconds, merge_rows)
    run_stream(stream.writeStream.foreachBatch(each), checkpoint, every)
    merge_changes(spark, vehicles, by_tile, zoom, bucket_seconds)
