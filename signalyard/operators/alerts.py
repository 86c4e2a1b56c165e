"""Alert notifications throttled per group.

A group's first notification goes out ``group_wait`` after its first
alert fires; after that the group is evaluated every ``group_interval``:
a changed set of firing alerts is notified, an unchanged non-empty set is
re-sent once ``repeat_interval`` has passed since the last notification,
and a group whose alerts all resolved gets one resolved notification and
goes quiet until an alert fires again.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.scan import blocked_lag

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTIFY_SCHEMA = ("group_key string, notified_at timestamp, kind string, "
                 "firing_alerts int, alerts string")
STATE_SCHEMA = "state string"


class Notifier:
    """The timers of one group.  ``apply`` feeds readings in time order;
    ``advance`` evaluates the ticks before a time.  Notifications collect
    in ``out`` as (time, kind, alerts)."""

    def __init__(self, wait: float, interval: float, repeat: float, saved: str | None = None):
        self.wait, self.interval, self.repeat = wait, interval, repeat
        s = json.loads(saved) if saved else {}
        self.firing = set(s.get("firing", []))
        self.sent = None if s.get("sent") is None else frozenset(s["sent"])
        self.sent_at = s.get("sent_at")
        self.next_tick = s.get("next_tick")
        self.out: list[tuple[float, str, frozenset]] = []

    def save(self) -> str:
        return json.dumps({"firing": sorted(self.firing),
                           "sent": None if self.sent is None else sorted(self.sent),
                           "sent_at": self.sent_at, "next_tick": self.next_tick})

    def advance(self, until: float, inclusive: bool = False) -> None:
        while self.next_tick is not None and (
                self.next_tick <= until if inclusive else self.next_tick < until):
            tick = self.next_tick
            cur = frozenset(self.firing)
            if cur != (self.sent or frozenset()):
                self.out.append((tick, "firing" if cur else "resolved", cur))
                self.sent, self.sent_at = cur, tick
            elif cur and tick - self.sent_at >= self.repeat:
                self.out.append((tick, "repeat", cur))
                self.sent_at = tick
            if not cur:
                self.next_tick, self.sent = None, None
                break
            # Skip ticks that cannot notify: nothing changes before `until`,
            # and the repeat falls due at a known tick.
            target = min(until, self.sent_at + self.repeat)
            steps = max(1, int(-(-(target - tick) // self.interval)))
            self.next_tick = tick + steps * self.interval

    def apply(self, ts: float, alert: str, firing: bool) -> None:
        self.advance(ts)
        if firing:
            self.firing.add(alert)
        else:
            self.firing.discard(alert)
        if self.next_tick is None and self.firing:
            self.next_tick = ts + self.wait

    def frame(self, group_key: str) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame({
            "group_key": [group_key] * len(out),
            "notified_at": pd.to_datetime([round(t * 1_000_000) for t, _, _ in out], unit="us",
                                          utc=True),
            "kind": [k for _, k, _ in out],
            "firing_alerts": [len(s) for _, _, s in out],
            "alerts": [",".join(sorted(s)) for _, _, s in out]})


def _seconds(ts: pd.Series):
    stamps = pd.to_datetime(ts, utc=True)
    return ((stamps - pd.Timestamp(0, tz="UTC")).dt.total_seconds()).to_numpy()


def transitions(alerts: DataFrame) -> DataFrame:
    """Only the rows where an alert starts or stops firing (``group_key,
    alert, ts, firing``).  Repeated readings of an unchanged state carry no
    information for the notifier, so the grouped step sees far fewer rows."""
    day = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000))
    with_prev = blocked_lag(alerts.withColumn("_f", F.col("firing")), ["group_key", "alert"],
                            ["ts"], day, ["_f"], "prev")
    return (with_prev.withColumnRenamed("prev_f", "_prev").drop("_f")
            .filter((F.col("_prev").isNull() & F.col("firing"))
                    | (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("firing"))))
            .drop("_prev"))


def throttle(alerts: DataFrame, group_wait: int = 10, group_interval: int = 300,
             repeat_interval: int = 3 * 3600) -> DataFrame:
    """Notifications per group from alert readings (``group_key, alert, ts,
    firing``) up to the time of the last reading.  The timers are sequential
    per group, so each group's state changes are folded in one pandas
    call."""
    last = alerts.agg(F.max("ts")).collect()[0][0]
    until = last.timestamp() if last is not None else 0.0
    wait, interval, repeat = float(group_wait), float(group_interval), float(repeat_interval)

    def run(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values(["ts", "alert"], kind="mergesort")
        n = Notifier(wait, interval, repeat)
        for t, a, f in zip(_seconds(events["ts"]), events["alert"], events["firing"]):
            n.apply(float(t), a, bool(f))
        n.advance(until, inclusive=True)
        return n.frame(key[0])

    return (transitions(alerts).select("group_key", "alert", "ts", "firing")
            .groupBy("group_key").applyInPandas(run, NOTIFY_SCHEMA))


def throttle_stream(alerts: DataFrame, group_wait: int = 10, group_interval: int = 300,
                    repeat_interval: int = 3 * 3600, delay: str = "0 seconds") -> DataFrame:
    """Streaming form: the group's timers live in state, and a tick due
    with no new reading fires from an event-time timeout once the watermark
    (event time minus ``delay``) passes it."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    wait, interval, repeat = float(group_wait), float(group_interval), float(repeat_interval)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        n = Notifier(wait, interval, repeat, state.get[0] if state.exists else None)
        watermark = state.getCurrentWatermarkMs() / 1000.0
        if state.hasTimedOut:
            n.advance(watermark, inclusive=True)
        else:
            events = pd.concat(list(batches))
            events = events.sort_values(["ts", "alert"], kind="mergesort")
            for t, a, f in zip(_seconds(events["ts"]), events["alert"], events["firing"]):
                n.apply(float(t), a, bool(f))
        state.update((n.save(),))
        if n.next_tick is not None:
            state.setTimeoutTimestamp(int(max(n.next_tick, watermark + 0.001) * 1000))
        yield n.frame(key[0])

    return (alerts.withWatermark("ts", delay).groupBy("group_key")
            .applyInPandasWithState(run, NOTIFY_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
