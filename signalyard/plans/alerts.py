"""Alert notification queries over ``metric_samples``.

The alert is "container not ready": a readiness series whose value is 0
or NaN fires, one alert per series, grouped by namespace; notifications
use the monitoring chart's timers (10 s, 5 min, 3 h)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.labels import label, series_key
from signalyard.operators.alerts import throttle
from signalyard.sources.tables import read_table

GROUP_WAIT = 10
GROUP_INTERVAL = 300
REPEAT_INTERVAL = 3 * 3600


def not_ready_alerts(spark: SparkSession, root: str) -> DataFrame:
    samples = (read_table(spark, root, "metric_samples", ["name", "labels", "ts", "value"])
               .filter(F.col("name") == "kube_pod_container_status_ready"))
    keyed = samples.withColumn("alert", series_key(F.col("labels"))) \
        .dropDuplicates(["alert", "ts", "value"])
    return keyed.select(label(F.col("labels"), "namespace").alias("group_key"), "alert", "ts",
                        (F.isnan("value") | (F.col("value") == 0)).alias("firing"))


def alert_throttle(spark: SparkSession, root: str) -> DataFrame:
    return throttle(not_ready_alerts(spark, root), GROUP_WAIT, GROUP_INTERVAL, REPEAT_INTERVAL)
