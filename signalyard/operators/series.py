"""Labelled time-series operators: selection, step-grid reads, counter
rates, aggregation across series, binary operations and set operations.

A *sample* frame has ``name, labels, ts, value``.  A *vector* frame (the
result of reading series on a step grid) has ``name, series_key, labels,
t, value``: one value per series and step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.labels import (Matcher, all_match, full_match, label, labels_from_text,
                                        labels_text, series_key)


@dataclass(frozen=True)
class Grid:
    """Evaluation steps ``start, start + step, ..., end`` (inclusive)."""

    start: datetime
    end: datetime
    step: timedelta

    @property
    def step_us(self) -> int:
        return int(self.step.total_seconds() * 1_000_000)

    @property
    def start_us(self) -> int:
        return _micros(self.start)

    @property
    def end_us(self) -> int:
        return _micros(self.end)

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per step.  The grid is a handful of rows per step count,
        generated in parallel by ``range``."""
        n = (self.end_us - self.start_us) // self.step_us + 1
        return spark.range(n).select(
            F.timestamp_micros(F.lit(self.start_us) + F.col("id") * F.lit(self.step_us)).alias("t"))


def _micros(d: datetime) -> int:
    from datetime import timezone
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return int(d.timestamp() * 1_000_000)


def select_series(samples: DataFrame, name: str | Sequence[str],
                  matchers: Sequence[Matcher] = ()) -> DataFrame:
    """Samples of the named metric(s) whose labels pass every matcher, with
    repeated rows taken once.

    The name test is on a top-level column, so it reaches the Parquet scan
    as a pushed filter; label tests run on the map after the scan."""
    names = [name] if isinstance(name, str) else list(name)
    picked = samples.filter(F.col("name").isin(names) if len(names) > 1
                            else F.col("name") == names[0])
    picked = picked.filter(all_match(F.col("labels"), matchers))
    keyed = picked.select("name", series_key(F.col("labels")).alias("series_key"),
                          labels_text(F.col("labels")).alias("labels_json"), "ts", "value")
    # Every column is a key, so the dedup is a hash aggregate (a map value
    # carried through it would force a sort-based one).
    return keyed.distinct().withColumn("labels", labels_from_text(F.col("labels_json")))


def _with_labels_json(samples: DataFrame) -> DataFrame:
    if "labels_json" in samples.columns:
        return samples
    return samples.withColumn("labels_json", labels_text(F.col("labels")))


def _in_range(grid: Grid, window_us: int) -> Column:
    """Samples that can matter for the grid: ``start - window < ts <= end``.
    A plain comparison on ``ts``, so Parquet skips row groups outside it."""
    lo = F.timestamp_micros(F.lit(grid.start_us - window_us))
    hi = F.timestamp_micros(F.lit(grid.end_us))
    return (F.col("ts") > lo) & (F.col("ts") <= hi)


def _first_step_at_or_after(ts_us: Column, grid: Grid) -> Column:
    """Micros of the first grid step >= ts."""
    off = ts_us - F.lit(grid.start_us)
    k = F.when(off <= 0, F.lit(0)).otherwise(
        F.floor((off + F.lit(grid.step_us - 1)) / F.lit(grid.step_us)))
    return F.lit(grid.start_us) + k.cast("long") * F.lit(grid.step_us)


def _steps_covered(lo_us: Column, hi_us: Column, grid: Grid) -> Column:
    """Array of grid steps (micros) in ``[lo, hi)``, clipped to the grid."""
    first = _first_step_at_or_after(lo_us, grid)
    last_excl = F.least(hi_us, F.lit(grid.end_us + 1))
    count = F.greatest(F.lit(0), F.ceil((last_excl - first) / F.lit(grid.step_us)))
    return F.when(count > 0, F.sequence(
        first, first + (count - 1) * F.lit(grid.step_us), F.lit(grid.step_us)))


def sample_at(samples: DataFrame, grid: Grid,
              lookback: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each series read at every grid step ``t``: the newest sample with
    ``t - lookback < ts <= t``.  Steps without such a sample give no row.

    When the lookback is not longer than the step, a sample can be the
    answer for at most one step (the first one at or after it), so this is
    a filter plus a partially aggregated ``max_by``: no sort and no fan-out.
    Longer lookbacks use each sample's successor to bound the steps it
    answers, which keeps the fan-out to the gap between samples."""
    lb = int(lookback.total_seconds() * 1_000_000)
    ts_us = F.unix_micros("ts")
    keys = ["name", "series_key", "labels_json"]
    # One value per series and time (the larger when a time repeats), so the
    # newest sample is a plain max_by over the time: a hash aggregate.
    samples = (_with_labels_json(samples).filter(_in_range(grid, lb))
               .groupBy(*keys, "ts").agg(F.max("value").alias("value")))
    if lb <= grid.step_us:
        t_us = _first_step_at_or_after(ts_us, grid)
        cand = (samples.withColumn("_t", t_us)
                .filter((F.col("_t") <= F.lit(grid.end_us))
                        & (F.col("_t") - F.lit(lb) < ts_us)))
    else:
        w = Window.partitionBy(*keys).orderBy("ts", "value")
        with_next = samples.withColumn("_next", F.lead(ts_us).over(w))
        hi = F.least(F.coalesce(F.col("_next"), ts_us + F.lit(lb)), ts_us + F.lit(lb))
        cand = with_next.withColumn("_t", F.explode(_steps_covered(ts_us, hi, grid)))
    newest = F.max_by("value", F.unix_micros("ts"))
    return (cand.groupBy(*keys, "_t").agg(newest.alias("value"))
            .select("name", "series_key", labels_from_text(F.col("labels_json")).alias("labels"),
                    F.timestamp_micros("_t").alias("t"), "value"))


def _growth(before: Column, after: Column) -> Column:
    """How far a counter grew between two samples; after a reset it starts from 0."""
    return F.when(after >= before, after - before).otherwise(after)


def counter_rate(samples: DataFrame, grid: Grid,
                 window: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Per-second growth of counters over ``(t - window, t]`` at each step.

    Consecutive samples form pairs; a pair adds ``cur - prev``, or ``cur``
    when the counter fell (a reset).  The rate divides the summed increase by
    the time between the first and last sample in the window; at least two
    samples are needed.  No extrapolation to the window edges.

    Time is cut into blocks as long as the window, so a window is the end of
    one block and the start of the next.  Sums from each sample to both ends
    of its block are made once, and a step reads one sample of either block:
    the work doesn't grow with the number of windows that a sample is in, and
    a long series is spread over tasks."""
    w_us = int(window.total_seconds() * 1_000_000)
    keys = ["name", "series_key", "labels_json"]
    ts, step = F.col("ts_us"), _first_step_at_or_after(F.col("ts_us"), grid)
    near = (_with_labels_json(samples).filter(_in_range(grid, w_us))
            .select(*keys, F.unix_micros("ts").alias("ts_us"), "value")
            .filter((step < ts + F.lit(w_us)) & (step <= F.lit(grid.end_us)))
            .withColumn("_end", F.ceil((ts - F.lit(grid.start_us)) / F.lit(w_us)) * F.lit(w_us) + F.lit(grid.start_us)))
    up = Window.partitionBy(*keys, "_end").orderBy("ts_us", "value")
    down = Window.partitionBy(*keys, "_end").orderBy(F.desc("ts_us"), F.desc("value"))
    sums = (near.withColumns({"_prev": F.lag("ts_us").over(up), "_next": F.lead("ts_us").over(up),
                              "_in": _growth(F.lag("value").over(up), F.col("value")),
                              "_out": _growth(F.col("value"), F.lead("value").over(up))})
            .withColumns({"_in": F.sum(F.when(F.col("_prev").isNotNull(), F.col("_in"))).over(up),
                          "_first": F.first("ts_us").over(up), "_first_v": F.first("value").over(up),
                          "_out": F.sum("_out").over(down),
                          "_last": F.first("ts_us").over(down), "_last_v": F.first("value").over(down)}))
    after = F.col("_end") + 1
    # The newest sample of a step's own block, and the oldest one that its window holds of the block before.
    own = F.struct(_steps_covered(ts, F.least("_next", after), grid).alias("steps"), F.col("_in").alias("part"),
                   F.col("_first").alias("first_us"), ts.alias("last_us"), F.lit(None).cast("double").alias("left"),
                   F.col("_first_v").alias("right"), F.col("_prev").isNotNull().alias("paired"))
    earlier = F.struct(_steps_covered(F.greatest(F.col("_prev") + F.lit(w_us), after), ts + F.lit(w_us), grid).alias("steps"),
                       F.col("_out").alias("part"), ts.alias("first_us"), F.col("_last").alias("last_us"),
                       F.col("_last_v").alias("left"), F.lit(None).cast("double").alias("right"),
                       F.col("_next").isNotNull().alias("paired"))
    agg = (sums.select(*keys, F.inline(F.array(own, earlier))).withColumn("_t", F.explode("steps"))
           .groupBy(*keys, "_t").agg(
               F.sum("part").alias("part"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
               F.max("left").alias("left"), F.max("right").alias("right"), F.max("paired").alias("paired"),
               F.count("*").alias("blocks"))
           .filter(F.col("paired") | (F.col("blocks") == 2)))
    between = F.when(F.col("blocks") == 2, _growth(F.col("left"), F.col("right")))
    agg = agg.withColumn("increase", F.coalesce("part", F.lit(0.0)) + F.coalesce(between, F.lit(0.0)))
    secs = (F.col("last_us") - F.col("first_us")) / F.lit(1_000_000.0)
    return agg.select("name", "series_key", labels_from_text(F.col("labels_json")).alias("labels"),
                      F.timestamp_micros("_t").alias("t"),
                      "increase", F.try_divide(F.col("increase"), secs).alias("rate"))


def filter_value(vector: DataFrame, op: str, x: float) -> DataFrame:
    """Keeps step values passing ``value <op> x``.  NaN never passes (Spark
    orders NaN above every number, so it is excluded explicitly)."""
    v = F.col("value")
    tests = {"==": v == x, "!=": v != x, ">": v > x, ">=": v >= x,
             "<": v < x, "<=": v <= x}
    return vector.filter(~F.isnan(v) & tests[op])


def by_labels(vector: DataFrame, by: Sequence[str]) -> list[Column]:
    return [label(F.col("labels"), b).alias(b) for b in by]


def aggregate_series(vector: DataFrame, fn: str, by: Sequence[str] = ()) -> DataFrame:
    """``sum``, ``count``, ``avg``, ``min`` or ``max`` across series at each
    step, overall or by label values (a missing label groups as '')."""
    aggs = {"sum": F.sum("value"), "count": F.count("value").cast("double"),
            "avg": F.avg("value"), "min": F.min("value"), "max": F.max("value")}
    return (vector.groupBy("t", *by_labels(vector, by))
            .agg(aggs[fn].alias("value"), F.count(F.lit(1)).alias("series")))


def combine_series(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """Arithmetic between series with the same label set at the same step
    (one-to-one; unmatched series give nothing).  Division by zero gives
    null."""
    l = left.select("series_key", "t", F.col("value").alias("_l"), "labels")
    r = right.select("series_key", "t", F.col("value").alias("_r"))
    ops = {"/": F.try_divide(F.col("_l"), F.col("_r")), "*": F.col("_l") * F.col("_r"),
           "+": F.col("_l") + F.col("_r"), "-": F.col("_l") - F.col("_r")}
    if op == "/":
        ops["/"] = F.when(F.col("_r") == 0, F.lit(None).cast("double")).otherwise(
            F.col("_l") / F.col("_r"))
    return l.join(r, ["series_key", "t"]).select(
        "series_key", "labels", "t", ops[op].alias("value"))


def series_or(left: DataFrame, right: DataFrame) -> DataFrame:
    """All of ``left`` plus the ``right`` series whose label set has no left
    value at that step; the metric name is not compared."""
    cols = ["series_key", "labels", "t", "value"]
    lft = left.select(*cols).withColumn("side", F.lit("left"))
    rgt = (right.select(*cols)
           .join(left.select("series_key", "t"), ["series_key", "t"], "left_anti")
           .withColumn("side", F.lit("right")))
    return lft.unionByName(rgt)


def or_default(per_step: DataFrame, grid: DataFrame, value: float | int = 0,
               column: str = "value") -> DataFrame:
    """Supplies ``value`` at grid steps where ``per_step`` has no row."""
    return (grid.join(per_step, "t", "left")
            .withColumn(column, F.coalesce(F.col(column), F.lit(value))))


def label_values(samples: DataFrame, name: str, lbl: str, regex: str = ".*") -> DataFrame:
    """Distinct values of a label among the samples, narrowed by a
    whole-value regex; series without the label give nothing."""
    v = F.try_element_at(F.col("labels"), F.lit(lbl))
    return (samples.select(v.alias("value")).filter(F.col("value").isNotNull())
            .filter(full_match(F.col("value"), regex)).distinct())


def summarize_series(vector: DataFrame) -> DataFrame:
    """Average, maximum and latest value of each series over its steps,
    ignoring NaN."""
    ok = ~F.isnan("value")
    v = F.when(ok, F.col("value"))
    return vector.groupBy("series_key").agg(
        F.avg(v).alias("avg"), F.max(v).alias("max"),
        F.max_by(v, F.when(ok, F.col("t"))).alias("current"))


def map_status(vector: DataFrame, column: str = "value") -> DataFrame:
    """DOWN for 0 or NaN, UP for 1 to 100, null otherwise."""
    v = F.col(column)
    status = (F.when(F.isnan(v) | (v == 0), F.lit("DOWN"))
              .when(v.between(1, 100), F.lit("UP")))
    return vector.withColumn("status", status)
