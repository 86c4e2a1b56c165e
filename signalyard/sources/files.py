"""File-system helpers on the Hadoop API, so they work for any store the
cluster is configured for (local, HDFS, object stores).

Only metadata goes through the driver here: listings, markers, renames.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def hpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (empty when it is missing)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed_dirs(spark: SparkSession, root: str, prefix: str,
                   marker: str = "_SUCCESS") -> list[str]:
    """Full paths of sub-folders named ``<prefix>-...`` that hold a marker.

    Uses one glob for the markers rather than a call per folder."""
    fs, _ = _fs(spark, root)
    pattern = hpath(spark, f"{root.rstrip('/')}/{prefix}-*/{marker}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(s.getPath().toString().rsplit("/", 1)[0] for s in found)


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """For reads of thousands of small folders: Spark lists them with a few
    tasks for each core.  By default it starts a task for each folder, up to
    10,000, which takes longer than the listing."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    return bool(fs.rename(s, hpath(spark, dst)))


def publish_all(spark: SparkSession, moves: Iterable[tuple[str, str]], root: str, marker: str) -> None:
    """Marks finished folders and moves each to its target, both in the file
    system of ``root``.  A target that exists already is kept as it is."""
    fs, _ = _fs(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def publish(move: tuple[str, str]) -> None:
        src, dst = move
        target = path(dst)
        if not fs.exists(target):
            fs.create(path(f"{src}/{marker}"), True).close()
            fs.rename(path(src), target)
    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(publish, moves):
            pass


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))
