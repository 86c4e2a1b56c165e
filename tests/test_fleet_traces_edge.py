"""Edge cases of the fleet and trace operators."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from signalyard.functions.geo import tile_id
from signalyard.operators import fleet as V
from signalyard.operators.traces import service_links


def python_tile(lon, lat, z):
    if lon is None or lat is None or abs(lat) > 85.0511:
        return None
    n = 2 ** z
    x = math.floor((lon + 180) / 360 * n)
    y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * n)
    return f"{z}/{x}/{y}"


def test_tiles_match_the_formula(spark):
    pts = [(-118.25, 34.05), (0.0, 0.0), (-180.0, 85.05), (179.99, -85.0), (10.0, 86.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [r.t for r in df.select(tile_id(F.col("lon"), F.col("lat"), 15).alias("t")).collect()]
    assert got == [python_tile(lo, la, 15) for lo, la in pts]


def test_csv_lines_quote_when_needed(spark):
    df = spark.createDataFrame([("1", 'a "b"'), ("2", "x, y"), ("3", None), ("4", "  pad ")],
                               "id string, display_name string")
    got = sorted(r.line for r in V.csv_lines(df, ["id", "display_name"]).collect())
    assert got == ['1,"a ""b"""', '2,"x, y"', "3,", "4,  pad "]


def test_last_write_wins_per_key(spark):
    t = datetime(2026, 4, 6, 10)
    rows = [("v", t, 1.0, 1.0, 1, "r", "x", 5, datetime(2026, 4, 6, 10, 0, 5)),
            ("v", t, 2.0, 2.0, 1, "r", "x", 9, datetime(2026, 4, 6, 10, 0, 5)),
            ("v", t, 3.0, 3.0, 1, "r", "x", 1, datetime(2026, 4, 6, 10, 0, 1))]
    df = spark.createDataFrame(rows, "id string, time timestamp, longitude double, latitude double, "
                                     "heading int, route_id string, run_id string, "
                                     "seconds_since_report int, received_at timestamp")
    assert [r.longitude for r in V.store_positions(df).collect()] == [2.0]


def test_service_links_example(spark):
    t = datetime(2026, 4, 6, 10)
    # Made-up spans: a root, two children (one failed, one repeated), an orphan.
    rows = [("t", "1", None, "web", t, False), ("t", "2", "1", "db", t, False),
            ("t", "3", "1", "DB", t, True), ("t", "3", "1", "DB", t, True),
            ("t", "4", "9", "db", t, False)]
    spans = spark.createDataFrame(rows, "trace_id string, span_id string, parent_id string, "
                                        "service string, ts timestamp, error boolean")
    got = [(r.parent, r.child, r.calls, r.errors) for r in service_links(spans).collect()]
    assert got == [("web", "db", 2, 1)]


def test_clusters_of_a_deep_zoom_level(spark):
    """Made-up positions: a moves to where b is, c is a street away, d has no place."""
    t = datetime(2026, 4, 6, 10)
    rows = [("a", t, 13.0, 52.0), ("a", t.replace(minute=2), 13.4, 52.5), ("b", t.replace(minute=1), 13.4, 52.5),
            ("c", t, 13.41, 52.5), ("d", t, None, 52.5), ("b", t.replace(minute=7), 13.4, 52.5)]
    positions = spark.createDataFrame(rows, "id string, time timestamp, longitude double, latitude double")
    clusters, members = V.cluster_vehicles(positions, zoom=20)
    (found,) = clusters.collect()
    assert (found.amount, round(found.longitude, 9), round(found.latitude, 9)) == (2, 13.4, 52.5)
    _, x, y = (int(part) for part in found.tile_id.split("/"))
    assert found.id == x * 2 ** 20 + y > 2 ** 31
    assert sorted((m.id, m.pos_id, m.vehicle_id) for m in members.collect()) == [(found.id, 1, "a"), (found.id, 2, "b")]
