"""Catalog tables and small sinks: create/drop, console preview, CSV
export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.fleet import csv_lines


def ensure_table(spark: SparkSession, name: str, schema: str, location: str | None = None,
                 partitioned_by: Sequence[str] = ()) -> None:
    """Creates the table (and its namespace) when absent."""
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts}{loc}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def preview(df: DataFrame, n: int = 10) -> None:
    """Prints the first rows; on a stream, echoes every micro-batch."""
    if df.isStreaming:
        df.writeStream.format("console").option("numRows", n).start()
    else:
        df.show(n, truncate=False)


def export_csv(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Writes the chosen columns as headerless CSV lines (fields quoted only
    when needed) and returns the lines."""
    lines = csv_lines(df, columns)
    lines.write.mode("overwrite").text(path)
    return lines
