"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Full scan of one table.  Selecting ``columns`` here lets the scan
    read only those columns; later filters are pushed down by Catalyst."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
