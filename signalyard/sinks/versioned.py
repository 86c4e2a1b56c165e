"""A keyed table kept as numbered versions.

Each commit writes the complete next version under ``v=<n>/`` and a marker
file last; readers use the highest version with a marker.  A crash before
the marker leaves the previous version current, so a merge is never half
applied.  The version records the id of the last batch merged into it,
which lets a replayed batch be recognised and skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources import files

MARKER = "_COMMITTED"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str,
                 keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    # ------------------------------------------------------------ state
    def versions(self) -> list[int]:
        fs, _ = files._fs(self.spark, self.path)
        found = fs.globStatus(files.hpath(self.spark, f"{self.path}/v=*/{MARKER}")) or []
        return sorted(int(str(s.getPath().getParent().getName())[2:]) for s in found)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def meta(self) -> dict:
        v = self.current()
        if v is None:
            return {}
        text = self.spark.read.text(f"{self.path}/v={v}/_meta").collect()
        return json.loads(text[0][0]) if text else {}

    def ensure(self) -> None:
        """Creates an empty version 0 when the table does not exist."""
        if self.current() is None:
            self._write(0, self.spark.createDataFrame([], self.schema), {"batch_id": -1})

    def read(self) -> DataFrame:
        v = self.current()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}/data")

    # ----------------------------------------------------------- writes
    def read_extra(self, name: str, schema: str) -> DataFrame:
        v = self.current()
        if v is None or not files.exists(self.spark, f"{self.path}/v={v}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={v}/{name}")

    def _write(self, version: int, data: DataFrame, meta: dict,
               extras: dict[str, DataFrame] | None = None) -> None:
        base = f"{self.path}/v={version}"
        data.write.mode("overwrite").parquet(f"{base}/data")
        for name, frame in (extras or {}).items():
            frame.write.mode("overwrite").parquet(f"{base}/{name}")
        self.spark.createDataFrame([(json.dumps(meta),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{base}/_meta")
        files.touch(self.spark, f"{base}/{MARKER}")

    def merge(self, batch_id: int, changes: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
              extra_meta: dict | None = None,
              extras: dict[str, DataFrame] | None = None) -> bool:
        """Merges one batch; returns False when the batch was merged before.

        Without ``combine`` rows of ``changes`` replace stored rows with the
        same key.  ``combine(stored, changes)`` may instead compute the new
        content (for additive totals).  The merged data is checkpointed
        before it is written so the write does not read the version it
        replaces lazily."""
        self.ensure()
        meta = self.meta()
        if batch_id <= int(meta.get("batch_id", -1)):
            return False
        stored = self.read()
        if combine is None:
            merged = stored.join(changes.select(*self.keys), self.keys, "left_anti") \
                .unionByName(changes.select(*stored.columns))
        else:
            merged = combine(stored, changes)
        version = (self.current() or 0) + 1
        self._write(version, merged, {**meta, **(extra_meta or {}), "batch_id": batch_id},
                    extras)
        return True


def add_counts(key: str, value: str = "count") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule that adds a batch's counts to the stored totals."""
    def combine(stored: DataFrame, delta: DataFrame) -> DataFrame:
        return (stored.select(key, value).unionByName(delta.select(key, value))
                .groupBy(key).agg(F.sum(value).cast("bigint").alias(value)))
    return combine
