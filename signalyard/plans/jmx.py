"""Bean-naming queries over ``jmx_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.beans import beans_to_series
from signalyard.sources.tables import read_table


def jmx_bean_naming(spark: SparkSession, root: str) -> DataFrame:
    """Readings as named, labelled series: ``jvm, name, labels,
    series_key, type, ts, value``; beans no rule names are dropped."""
    readings = read_table(spark, root, "jmx_readings", ["jvm", "bean", "ts", "value"])
    return beans_to_series(readings).select("jvm", "name", "labels", "series_key", "type", "ts", "value")
