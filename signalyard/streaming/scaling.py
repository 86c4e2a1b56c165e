"""The scaling loop, live: rules are evaluated as samples arrive and replica
counts carried on from the rounds stored before.

Below one folder the job keeps what it needs between micro-batches: the
samples of the rules' metrics by hour, which rules fired in which round, and
the decisions.  A micro-batch evaluates the rounds that became due and those
whose windows its samples fall into.  Where a late sample changes whether a
rule fires, the workload's decisions are made anew from that round on: a
``reset`` voids the ones before.  Every micro-batch writes folders of its own
and its firing rules last, so that a repeated one replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.autoscale import replay
from signalyard.sinks.changelog import ChangeLogTable
from signalyard.sources import files
from signalyard.streaming.sources import run_stream

KEYS = ["namespace", "workload"]
COMPACT_EVERY = 100
_SAMPLES = "name string, labels map<string, string>, ts timestamp, value double, hour long, batch long"
_DECISIONS = "round_no long, namespace string, workload string, replicas_before int, replicas_after int, batch long"
_RESETS = "namespace string, workload string, since long, batch long"


class ScalingLoop:
    """``policies``: ``namespace, workload, start, lo, hi``.  ``evaluate(first, last, rounds, samples)`` gives
    ``round_no, namespace, workload, up, down`` for those of ``rounds`` (between ``first`` and ``last``) in which a rule
    fires.  Rounds ``0`` to ``rounds - 1`` lie ``seconds`` apart from ``epoch``; ``window`` is the longest of any rule."""

    def __init__(self, spark: SparkSession, path: str, policies: DataFrame, metrics: list[str],
                 evaluate: Callable[[int, int, DataFrame, DataFrame], DataFrame], epoch: datetime, seconds: int, rounds: int,
                 window: timedelta):
        self.spark, self.path = spark, path.rstrip("/")
        self.policies, self.metrics, self.evaluate = policies, metrics, evaluate
        self.epoch, self.seconds, self.rounds, self.window = epoch, seconds, rounds, window
        self.fired = ChangeLogTable(spark, f"{self.path}/fired", "round_no long, namespace string, workload string, "
                                    "up boolean, down boolean", ["round_no", *KEYS])
        self.fired.ensure()

    def _stored(self, name: str, schema: str, before: int) -> DataFrame:
        if not files.exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").where(F.col("batch") < before)

    def _round(self, ts: datetime) -> int:
        """The last round that started at ``ts`` or before."""
        return (ts - self.epoch) // timedelta(seconds=self.seconds)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch_id}")

    def step(self, batch_id: int, samples: DataFrame, last: bool = False) -> None:
        """Takes in a batch of samples and decides the rounds up to the newest one, or with ``last`` also later ones."""
        if batch_id <= self.fired.last_batch():
            return
        own = (samples.where(F.col("name").isin(self.metrics)).select("name", "labels", "ts", "value")
               .withColumns({"hour": F.floor(F.unix_seconds("ts") / 3600), "batch": F.lit(batch_id).cast("long")}))
        (own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch")
         .parquet(f"{self.path}/samples"))
        stored = self._stored("samples", _SAMPLES, batch_id + 1)
        own = stored.where(F.col("batch") == batch_id)
        done = self._stored("rounds", "through long, batch long", batch_id).agg(F.max("through")).first()[0]
        done = -1 if done is None else done
        newest = own.agg(F.max("ts")).first()[0]
        through = self.rounds - 1 if last else max(done, min(self._round(newest.astimezone()), self.rounds - 1) if newest else -1)

        # A sample counts in the rounds of one window length from its time on.
        start = F.unix_micros("ts") - int(self.epoch.timestamp() * 1_000_000)
        first = F.ceil(start / (self.seconds * 1_000_000))
        span = int(self.window.total_seconds()) // self.seconds
        touched = (own.select(first.alias("first")).distinct()
                   .select(F.explode(F.sequence("first", F.col("first") + span)).alias("round_no")))
        # Samples taken in before reach no further than a window past the last round decided.
        left = self.spark.range(done + 1, max(done, min(through, done + 1 + span)) + 1).withColumnRenamed("id", "round_no")
        due = (left.union(touched)
               .where(F.col("round_no").between(0, through)).distinct())
        self._write(due, "due", batch_id)
        due = self.spark.read.schema("round_no long").parquet(f"{self.path}/due/batch={batch_id}")
        ends = due.agg(F.min("round_no"), F.max("round_no")).first()
        if ends[0] is not None:
            low, high = (self.epoch + timedelta(seconds=self.seconds * x) for x in ends)
            near = stored.where(F.col("hour").between(int((low - self.window).timestamp()) // 3600, int(high.timestamp()) // 3600))
            changed = self._decide(batch_id, due, self.evaluate(*ends, due, near.select("name", "labels", "ts", "value")))
        self._write(self.spark.range(1).select(F.lit(through).cast("long").alias("through")), "rounds", batch_id)
        if ends[0] is not None:
            self.fired.merge(batch_id, changed)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.fired.compact()

    def _decide(self, batch_id: int, due: DataFrame, fires: DataFrame) -> DataFrame:
        """Writes the decisions that follow from the rules that fire now, and returns what changed in these."""
        key = ["round_no", *KEYS]
        known = self.fired.read().join(due, "round_no", "left_semi").withColumnsRenamed({"up": "was_up", "down": "was_down"})
        flags = [F.coalesce(x, F.lit(False)).alias(x) for x in ("up", "down", "was_up", "was_down")]
        changed = (fires.join(known, key, "full").select(*key, *flags)
                   .where("up <> was_up or down <> was_down").select(*key, "up", "down"))
        self._write(changed, "changed", batch_id)
        changed = self.spark.read.schema(changed.schema).parquet(f"{self.path}/changed/batch={batch_id}")
        since = changed.groupBy(*KEYS).agg(F.min("round_no").alias("since"))
        before = (self.decisions(batch_id).join(since, KEYS).where("round_no < since")
                  .groupBy(*KEYS).agg(F.max_by("replicas_after", "round_no").alias("carried")))
        now = self.fired.read().join(changed, key, "left_anti").union(changed).where("up or down")
        steps = (now.join(since, KEYS).where("round_no >= since").join(self.policies, KEYS).join(before, KEYS, "left")
                 .withColumn("start", F.coalesce("carried", "start")))
        self._write(replay(steps).where("replicas_before <> replicas_after"), "decisions", batch_id)
        self._write(since, "resets", batch_id)
        return changed

    def decisions(self, before: int = 2**62) -> DataFrame:
        """The rounds that changed a count, by the batches ``before`` one: of each round, what the last batch that
        decided it says."""
        rows = self._stored("decisions", _DECISIONS, before)
        resets = self._stored("resets", _RESETS, before).withColumnRenamed("batch", "reset")
        owner = (rows.join(resets, KEYS).where("since <= round_no").groupBy(*rows.columns).agg(F.max("reset").alias("owner")))
        return owner.where("owner = batch").drop("owner", "batch")


def run_scaling_loop(stream: DataFrame, loop: ScalingLoop, checkpoint: str, every: str | None = None) -> DataFrame:
    """Feeds a stream of metric samples to ``loop``, live with ``every``.

    Without it, all that is available is read, and the rounds after the last
    sample that it still counts in are decided as well."""
    def each(batch: DataFrame, batch_id: int) -> None:
        loop.step(batch_id, batch, last=not every)
    run_stream(stream.writeStream.foreachBatch(each), checkpoint, every)
    return loop.decisions()
