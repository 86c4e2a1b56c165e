"""Service dependency links and operation latencies from spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_links(spans: DataFrame) -> DataFrame:
    """Daily links between services: each child span joined to the spans of
    its trace whose ``span_id`` is its ``parent_id``.  ``calls`` counts the
    distinct child spans of a (day, parent, child) pair and ``errors`` those
    that failed.

    The join key is (trace_id, span_id), nearly unique on the parent side,
    so a trace with very many spans does not make one hot join key."""
    s = spans.dropDuplicates().withColumn("service", F.lower("service"))
    children = (s.filter(F.col("parent_id").isNotNull() & F.col("service").isNotNull())
                .select("trace_id", "parent_id", F.col("span_id").alias("child_span"),
                        F.col("service").alias("child"), F.to_date("ts").alias("day"), "error"))
    parents = (s.filter(F.col("service").isNotNull())
               .select("trace_id", F.col("span_id").alias("parent_id"),
                       F.col("service").alias("parent")).distinct())
    pairs = children.join(parents, ["trace_id", "parent_id"])
    per_span = (pairs.groupBy("day", "parent", "child", "trace_id", "child_span")
                .agg(F.max(F.col("error").cast("int")).alias("failed")))
    return per_span.groupBy("day", "parent", "child").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("failed").cast("bigint").alias("errors"))


def operation_latency(spans: DataFrame, percentiles: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """Daily calls, errors and exact duration percentiles (``p50_us`` ...,
    ``max_us``) of each service operation.

    Durations are counted per value and per logarithmic bucket.  The few
    buckets of an operation tell which of them holds a percentile, and only
    that bucket's values are ordered, so a busy operation is never sorted
    as a whole."""
    keys = ["day", "service", "operation"]
    s = spans.dropDuplicates().filter(F.col("service").isNotNull()).select(
        F.to_date("ts").alias("day"), F.lower("service").alias("service"), F.col("name").alias("operation"),
        "error", F.col("duration_us").cast("bigint").alias("us"))
    totals = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.coalesce("error", F.lit(False))).alias("errors"),
        F.max("us").alias("max_us"))
    size = F.floor(F.log2(F.abs("us") + 1.0) * 32) * F.signum(F.col("us").cast("double")).cast("bigint")
    values = (s.filter(F.col("us").isNotNull()).withColumn("bucket", size)
              .groupBy(*keys, "bucket", "us").agg(F.count(F.lit(1)).alias("n")))
    ordered = Window.partitionBy(*keys).orderBy("bucket")
    buckets = (values.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
               .withColumn("upto", F.sum("n").over(ordered))
               .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
               .withColumn("p", F.explode(F.array(*map(F.lit, percentiles))))
               # The rank of the percentile, rounded up in whole numbers.
               .withColumn("rank", F.expr("(total * p + 99) div 100"))
               .filter("upto - n < rank and rank <= upto")
               .select(*keys, "bucket", "p", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    same = [F.col(f"v.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "bucket"]]
    inside = Window.partitionBy(*keys, "p").orderBy("us")
    found = (values.alias("v").join(buckets.alias("b"), same)
             .select(*(f"v.{k}" for k in keys), "p", "rank", "us", "n")
             .withColumn("upto", F.sum("n").over(inside)).filter("rank <= upto")
             .groupBy(*keys).agg(*(F.min(F.when(F.col("p") == p, F.col("us"))).alias(f"p{p}_us") for p in percentiles)))
    same = [F.col(f"t.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return totals.alias("t").join(found.alias("f"), same, "left").select(
        *(f"t.{k}" for k in keys), "calls", "errors", *(f"p{p}_us" for p in percentiles), "max_us")
