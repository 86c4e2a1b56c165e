"""Plain-text metric points: parsing, storage policies, roll-up tiers and
retention."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.time import floor_time

NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
# Valid point times, in epoch seconds: 2000-01-01 to 2100-01-01 UTC.
MIN_EPOCH = 946684800
MAX_EPOCH = 4102444800


def parse_lines(lines: DataFrame) -> DataFrame:
    """Splits ``path value epoch_seconds`` lines.  Adds ``valid`` and, for
    valid lines, ``path``, ``ts`` (fractions of a second floored) and
    ``value``.  Invalid: not exactly three fields, a value that is not a
    finite decimal number, or a time outside 2000-2100 (which rejects
    millisecond times)."""
    # One anchored pattern splits the trimmed line into exactly three
    # fields; the output columns do not embed the validity test, so plans
    # that filter and group on them stay small.
    three = r"^([^ \t]+)[ \t]+([^ \t]+)[ \t]+([^ \t]+)\z"
    t = F.trim(F.col("line"), F.lit(" \t\r\n"))
    vs = F.regexp_extract(t, three, 2)
    ss = F.regexp_extract(t, three, 3)
    value = vs.try_cast("double")
    secs = F.floor(ss.try_cast("double"))
    in_range = secs.between(MIN_EPOCH, MAX_EPOCH)
    valid = (t.rlike(three) & vs.rlike(rf"^{NUMBER}\z") & ss.rlike(rf"^{NUMBER}\z") & in_range
             & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))))
    return lines.withColumns({
        "valid": F.coalesce(valid, F.lit(False)),
        "path": F.regexp_extract(t, three, 1),
        "ts": F.timestamp_seconds(F.when(in_range, secs).cast("long")),
        "value": value})


def latest_points(parsed: DataFrame) -> DataFrame:
    """One point per (path, ts): the line received last wins, then the
    larger value."""
    winner = F.max_by(F.struct("value", "received_at"), F.struct("received_at", "value"))
    return (parsed.filter("valid").groupBy("path", "ts").agg(winner.alias("_w"))
            .select("path", "ts", "_w.value", "_w.received_at"))


@dataclass(frozen=True)
class Policy:
    pattern: str
    value: str


# Storage schemas, first match wins; the catch-all goes last so that stats
# paths get their three tiers.
RETENTIONS = [Policy(r"^carbon\.", "60s:90d"),
              Policy(r"^stats.*", "10s:1d,1m:7d,10m:1y"),
              Policy(r".*", "60s:1d")]
# Roll-up methods with their minimum fill, first match wins.  Counts roll
# up with max as configured; pass a rule with "sum" to add them instead.
ROLLUPS = [(r"\.min$", "min", 0.1), (r"\.max$", "max", 0.1),
           (r"\.count$", "max", 0.0), (r".*", "average", 0.5)]


def assign_policy(paths: DataFrame, retentions: Sequence[Policy] = RETENTIONS,
                  rollups=ROLLUPS) -> DataFrame:
    """Adds ``retentions``, ``method`` and ``fill`` by the first matching
    pattern (case-sensitive regex searches)."""
    ret = None
    for p in retentions:
        cond = F.col("path").rlike(p.pattern)
        ret = F.when(cond, F.lit(p.value)) if ret is None else ret.when(cond, F.lit(p.value))
    method = fill = None
    for rx, m, f in rollups:
        cond = F.col("path").rlike(rx)
        method = F.when(cond, F.lit(m)) if method is None else method.when(cond, F.lit(m))
        fill = F.when(cond, F.lit(f)) if fill is None else fill.when(cond, F.lit(f))
    return paths.withColumns({"retentions": ret, "method": method, "fill": fill.cast("double")})


_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800, "y": 31536000}


def duration_seconds(text: Column) -> Column:
    """Seconds in a duration such as ``90d`` or ``10s``."""
    n = F.regexp_extract(text, r"^(\d+)", 1).cast("long")
    unit = F.regexp_extract(text, r"([smhdwy])$", 1)
    mult = None
    for u, secs in _UNIT_SECONDS.items():
        mult = F.when(unit == u, F.lit(secs)) if mult is None else mult.when(unit == u, F.lit(secs))
    return n * mult


def finest_lifetime(retentions: Column) -> Column:
    """Lifetime of the first (finest) tier, in seconds."""
    first = F.split(retentions, ",").getItem(0)
    return duration_seconds(F.split(first, ":").getItem(1))


def trim_retention(points: DataFrame, as_of: datetime) -> DataFrame:
    """Drops points at or before ``as_of`` minus their finest tier's
    lifetime (``lifetime`` column, in seconds)."""
    cutoff = F.unix_seconds(F.lit(as_of)) - F.col("lifetime")
    return points.filter(F.unix_seconds("ts") > cutoff)


def roll_up(tier: DataFrame, width_seconds: int, slots: int) -> DataFrame:
    """Buckets of ``width_seconds`` from the tier below, which has ``slots``
    slots per bucket.  A bucket exists when filled / slots reaches the
    path's fill (and at least one slot is filled); its value is the path's
    method (``average``, ``min``, ``max`` or ``sum``) over the filled
    slots."""
    b = tier.withColumn("bucket_start", floor_time(F.col("bucket_start"), width_seconds))
    agg = b.groupBy("path", "method", "fill", "bucket_start").agg(
        F.avg("value").alias("_avg"), F.min("value").alias("_min"),
        F.max("value").alias("_max"), F.sum("value").alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    value = (F.when(F.col("method") == "min", F.col("_min"))
             .when(F.col("method") == "max", F.col("_max"))
             .when(F.col("method") == "sum", F.col("_sum")).otherwise(F.col("_avg")))
    return (agg.filter((F.col("_n") > 0) & (F.col("_n") / F.lit(slots) >= F.col("fill")))
            .select("path", "method", "fill", "bucket_start", value.alias("value")))


def downsample(points: DataFrame, tiers: Sequence[int] = (10, 60, 600)) -> DataFrame:
    """Rolls points up through the tiers; each tier reads the one before.
    The finest tier keeps, per slot, the point received last (then the
    later time).  ``points`` has ``path, ts, value, received_at, method,
    fill``."""
    first = tiers[0]
    slot = F.max_by(F.col("value"), F.struct("received_at", "ts"))
    base = (points.withColumn("bucket_start", floor_time(F.col("ts"), first))
            .groupBy("path", "method", "fill", "bucket_start").agg(slot.alias("value")))
    out = [base.withColumn("tier", F.lit(first))]
    current = base
    for prev, width in zip(tiers, tiers[1:]):
        current = roll_up(current, width, width // prev)
        out.append(current.withColumn("tier", F.lit(width)))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.select("path", F.col("tier").cast("int").alias("tier"), "bucket_start", "value")


def request_sums(parsed: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Per environment and bucket: sum and number of ``<env>.requests``
    lines (every line counts, repeats included)."""
    env = F.regexp_extract(F.col("path"), r"^([^.]+)\.requests$", 1)
    return (parsed.filter(F.col("valid") & F.col("path").rlike(r"^[^.]+\.requests$"))
            .withColumn("env", env)
            .withColumn("bucket_start", floor_time(F.col("ts"), bucket_seconds))
            .groupBy("env", "bucket_start")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("lines")))
