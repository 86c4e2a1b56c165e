"""Edge cases of the series, relabel, roll-up and scaling operators."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from signalyard.operators import carbon as C
from signalyard.operators import series as S

T0 = datetime(2026, 4, 6, tzinfo=timezone.utc)


def samples(spark, points, name="m"):
    from signalyard.functions.labels import series_key
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(name, {"pod": "p"}, T0 + timedelta(seconds=s), float(v)) for s, v in points],
                               "name string, labels map<string,string>, ts timestamp, value double")
    return df.withColumn("series_key", series_key(F.col("labels")))


def test_counter_rate_counts_through_resets(spark):
    pts = [(0, 10), (60, 20), (120, 5), (180, 15), (240, 25)]
    for step in (timedelta(minutes=4), timedelta(seconds=30)):
        grid = S.Grid(T0 + timedelta(seconds=240), T0 + timedelta(seconds=240), step)
        row = S.counter_rate(samples(spark, pts), grid).collect()[0]
        assert row.increase == 35 and abs(row.rate - 35 / 240) < 1e-12


@pytest.mark.parametrize("step, window", [(30, 300), (7, 60), (60, 60), (300, 60), (45, 100)])
def test_counter_rate_equals_a_plain_count_of_each_window(spark, step, window):
    rng = random.Random(step)
    points = [(rng.randrange(1500), rng.choice([rng.randrange(50), 9, float("nan")] + [rng.randrange(50)] * 9)) for _ in range(150)]
    points = [p for p in {*points, (400, 1), (400, 3)} if not 700 < p[0] < 1000]
    points.sort(key=lambda p: (p[0], p[1] != p[1], p[1]))
    start, end = 100, 1400
    grid = S.Grid(T0 + timedelta(seconds=start), T0 + timedelta(seconds=end), timedelta(seconds=step))
    want = {}
    for t in range(start, end + 1, step):
        held = [p for p in points if t - window < p[0] <= t]
        if len(held) > 1:
            grown = sum(b - a if b >= a or b != b else b for (_, a), (_, b) in zip(held, held[1:]))
            want[t] = (grown, grown / (held[-1][0] - held[0][0]) if held[-1][0] > held[0][0] else None)
    got = {int((r.t - T0.replace(tzinfo=None)).total_seconds()): (r.increase, r.rate)
           for r in S.counter_rate(samples(spark, points), grid, timedelta(seconds=window)).collect()}
    assert got.keys() == want.keys()
    for t, pair in want.items():
        assert got[t] == pytest.approx(pair, nan_ok=True), t


def test_lookback_is_open_at_five_minutes(spark):
    for step in (timedelta(seconds=299), timedelta(seconds=1)):
        grid = S.Grid(T0, T0 + timedelta(seconds=300), step)
        got = sorted(int((r.t - T0.replace(tzinfo=None)).total_seconds())
                     for r in S.sample_at(samples(spark, [(0, 1)]), grid).collect())
        assert 299 in got and 300 not in got and max(got) == 299


def test_filter_value_drops_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (2.0,)], "value double")
    assert S.filter_value(df, ">", 0).count() == 2


def label_string_py(m):
    return ",".join(f"{k}={v}" for k, v in sorted(m.items()))


def test_downsample_fill(spark):
    rows = [("stats.a", T0 + timedelta(seconds=s), float(v), T0, "average", 0.5)
            for s, v in [(0, 2), (10, 4), (20, 6)]]
    rows += [("stats.b", T0 + timedelta(seconds=s), 1.0, T0, "average", 0.5) for s in (0, 10)]
    pts = spark.createDataFrame(rows, "path string, ts timestamp, value double, received_at timestamp, "
                                      "method string, fill double")
    got = {(r.path, r.tier): r.value for r in C.downsample(pts).collect() if r.tier == 60}
    assert got == {("stats.a", 60): 4.0}


def test_rollup_sum(spark):
    rows = [("stats_counts.a", T0 + timedelta(seconds=s), float(v), T0, "sum", 0.0)
            for s, v in [(0, 2), (10, 4), (30, 6)]]
    pts = spark.createDataFrame(rows, "path string, ts timestamp, value double, received_at timestamp, "
                                      "method string, fill double")
    got = {r.tier: r.value for r in C.downsample(pts).collect() if r.tier != 10}
    assert got == {60: 12.0, 600: 12.0}


def test_carbon_line_validation(spark):
    # Made-up metric lines, several deliberately malformed.
    lines = spark.createDataFrame([(x,) for x in [
        "a.b 1.5 1775433600", "  a.b\t2  1775433600.9 ", "a.b nan 1775433600", "a.b - 1775433600",
        "a.b 1 1775433600000", "a.b 1", "", "a.b 1 2 3"]], "line string")
    got = [(r.valid, r.value) for r in C.parse_lines(lines).collect()]
    assert [v for v, _ in got] == [True, True, False, False, False, False, False, False]
